"""Logistic regression by Newton passes over collapsed cells, many models per pass.

Rows with equal features are collapsed into cells ``(features..., n, s)``: n
rows, s of them with outcome 1. The log-likelihood, gradient and Hessian of a
logit depend on rows only through such cells, so every Newton step is one
aggregate over the cells, grouped by model. Many models (subgroups, penalty
strengths, folds, bootstrap replicates) advance in the same pass; the Spark
driver only solves p × p systems.

Penalties follow the summed-loss convention: minimise
``−loglik + l1·Σ|βⱼ| + (l2/2)·Σβⱼ²`` over slopes, the intercept (column 0) free.
An L1 penalty is handled by coordinate descent on each Newton quadratic
(proximal Newton, as in Friedman, Hastie and Tibshirani 2010), with step
halving whenever the objective fails to fall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.session import collect_small


@dataclass
class LogitModel:
    """State and result of one model."""

    mask: np.ndarray  # columns in the model
    l1: float = 0.0
    l2: float = 0.0
    beta: np.ndarray | None = None
    objective: float = math.inf
    loglik: float = math.nan
    hessian: np.ndarray | None = None
    n: float = 0.0
    s: float = 0.0
    converged: bool = False
    iterations: int = 0
    history: list = field(default_factory=list)


def _softplus(x: F.Column) -> F.Column:
    return F.when(x > 0, x + F.log1p(F.exp(-x))).otherwise(F.log1p(F.exp(x)))


def _pass(cells: DataFrame, features: Sequence[str], n_col: str, s_col: str, coefs: dict[int, np.ndarray]) -> dict[int, dict]:
    """One aggregate: log-likelihood, gradient and Hessian of each model at its coefficients."""
    p = len(features)
    spark = cells.sparkSession
    # The coefficient table is joined rather than inlined as literals, so the
    # generated code is the same in every pass and is compiled once.
    table = pd.DataFrame({"_model": [int(m) for m in coefs]})
    for j in range(p):
        table[f"_b{j}"] = [float(coefs[m][j]) for m in coefs]
    joined = cells.join(F.broadcast(spark.createDataFrame(table)), "_model")
    bcols = [F.col(f"_b{j}") for j in range(p)]
    eta = F.lit(0.0)
    for j, f in enumerate(features):
        eta = eta + bcols[j] * F.col(f)
    base = joined.select(
        "_model",
        F.col(n_col).cast("double").alias("_n"),
        F.col(s_col).cast("double").alias("_s"),
        eta.alias("_eta"),
        *[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)],
    ).withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta"))))
    w = F.col("_n") * F.col("_p") * (F.lit(1.0) - F.col("_p"))
    resid = F.col("_s") - F.col("_n") * F.col("_p")
    aggs = [
        F.sum(F.col("_s") * F.col("_eta") - F.col("_n") * _softplus(F.col("_eta"))).alias("_ll"),
        F.sum("_n").alias("_sn"),
        F.sum("_s").alias("_ss"),
    ]
    for i in range(p):
        aggs.append(F.sum(resid * F.col(f"_x{i}")).alias(f"_g{i}"))
        for j in range(i, p):
            aggs.append(F.sum(w * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_h{i}_{j}"))
    out = {}
    for r in collect_small(base.groupBy("_model").agg(*aggs)):
        h = np.zeros((p, p))
        g = np.zeros(p)
        for i in range(p):
            g[i] = r[f"_g{i}"]
            for j in range(i, p):
                h[i, j] = h[j, i] = r[f"_h{i}_{j}"]
        out[int(r["_model"])] = {"ll": float(r["_ll"]), "g": g, "h": h, "n": float(r["_sn"]), "s": float(r["_ss"])}
    return out


def _penalty(m: LogitModel, beta: np.ndarray) -> float:
    slopes = beta[1:]
    return m.l1 * float(np.abs(slopes).sum()) + 0.5 * m.l2 * float((slopes**2).sum())


def _l1_batch(h: np.ndarray, g: np.ndarray, beta: np.ndarray, l1: np.ndarray, l2: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Proximal Newton step for many models at once.

    Minimises ½(b−β)'H(b−β) − g'(b−β) + (l2/2)Σb² + l1·Σ|b| over slopes (column
    0 is the free intercept) by cyclic coordinate descent, vectorised across
    models: arrays are (models, p, p), (models, p) and (models,).
    """
    b = beta.copy()
    m, p = beta.shape
    diag = np.einsum("mii->mi", h)
    for _ in range(1000):
        max_change = np.zeros(m)
        for a in range(p):
            d = b - beta
            r = -g[:, a] + np.einsum("mj,mj->m", h[:, a, :], d) - diag[:, a] * d[:, a]
            if a == 0:
                safe = np.where(diag[:, 0] > 0, diag[:, 0], 1.0)
                new = np.where(diag[:, 0] > 0, beta[:, 0] - r / safe, b[:, 0])
            else:
                z = diag[:, a] * beta[:, a] - r
                denom = diag[:, a] + l2
                safe = np.where(denom > 0, denom, 1.0)
                new = np.where(denom > 0, np.sign(z) * np.maximum(np.abs(z) - l1, 0.0) / safe, 0.0)
            new = np.where(mask[:, a], new, 0.0)
            max_change = np.maximum(max_change, np.abs(new - b[:, a]))
            b[:, a] = new
        if np.all(max_change < 1e-11 * (1 + np.abs(b).max(axis=1))):
            break
    return b


def _newton_step(m: LogitModel, st: dict) -> np.ndarray:
    """Newton step of the unpenalised or ridge-penalised objective over the model's columns."""
    idx = np.flatnonzero(m.mask)
    beta = m.beta
    h = st["h"][np.ix_(idx, idx)].copy()
    g = st["g"][idx].copy()
    if m.l2 > 0:
        pen = np.full(len(idx), m.l2)
        pen[idx == 0] = 0.0
        h += np.diag(pen)
        g -= pen * beta[idx]
    try:
        delta = np.linalg.solve(h, g)
    except np.linalg.LinAlgError:
        delta = np.linalg.lstsq(h, g, rcond=None)[0]
    out = beta.copy()
    out[idx] = beta[idx] + delta
    return out


# Information (inverse variance) below which a coefficient has no maximum-likelihood estimate.
LEAST_INFORMATION = 1e-6


def fit_logits(
    cells: DataFrame,
    features: Sequence[str],
    models: dict[int, LogitModel],
    n_col: str = "n",
    s_col: str = "s",
    max_iter: int = 60,
    tol: float = 1e-9,
) -> dict[int, LogitModel]:
    """Fit every model in ``models`` on its rows of ``cells`` (column ``_model`` names the model).

    ``features`` must include the intercept as its first column. Cells should
    be persisted by the caller: each pass reads them once.
    """
    p = len(features)
    for m in models.values():
        if m.beta is None:
            m.beta = np.zeros(p)
    pending = {k: m.beta.copy() for k, m in models.items()}
    active = set(models)
    for _ in range(max_iter):
        if not active:
            break
        stats = _pass(cells, features, n_col, s_col, {k: pending[k] for k in active})
        accepted = []
        for k in list(active):
            m = models[k]
            st = stats.get(k)
            if st is None:  # no rows
                active.discard(k)
                continue
            m.iterations += 1
            trial = pending[k]
            obj = -st["ll"] + _penalty(m, trial)
            if not np.isfinite(obj) or obj > m.objective + 1e-12 * max(1.0, abs(m.objective)):
                # Objective rose: halve the step back toward the last accepted point.
                pending[k] = 0.5 * (m.beta + trial)
                if np.max(np.abs(pending[k] - m.beta)) < tol * (1 + np.max(np.abs(m.beta))):
                    m.converged = True
                    active.discard(k)
                continue
            m.history.append(m.objective - obj)
            m.beta, m.objective, m.loglik = trial, obj, st["ll"]
            m.hessian, m.n, m.s = st["h"], st["n"], st["s"]
            accepted.append(k)
        l1_keys = [k for k in accepted if models[k].l1 > 0]
        steps = {k: _newton_step(models[k], stats[k]) for k in accepted if models[k].l1 <= 0}
        if l1_keys:
            new = _l1_batch(
                np.stack([stats[k]["h"] for k in l1_keys]),
                np.stack([stats[k]["g"] for k in l1_keys]),
                np.stack([models[k].beta for k in l1_keys]),
                np.array([models[k].l1 for k in l1_keys]),
                np.array([models[k].l2 for k in l1_keys]),
                np.stack([models[k].mask for k in l1_keys]),
            )
            steps.update({k: new[i] for i, k in enumerate(l1_keys)})
        for k in accepted:
            m = models[k]
            new = steps[k]
            decrease = m.history[-1]
            step = np.max(np.abs(new - m.beta))
            scale = 1 + np.max(np.abs(m.beta))
            # Converged when the step is negligible, or when the objective no longer
            # moves and the step is small (a flat, penalised direction can leave
            # rounding-level steps). Under separation the steps stay large.
            flat = np.isfinite(decrease) and decrease <= 1e-12 * max(1.0, abs(m.objective)) and step < 1e-3 * scale
            if m.l1 > 0 and len(m.history) > 1:
                # With an L1 penalty any minimiser will do, so the objective decides.
                flat = flat or (np.isfinite(decrease) and decrease <= 1e-10 * max(1.0, abs(m.objective)))
            if step < tol * scale or flat:
                m.converged = True
                active.discard(k)
            pending[k] = new
    for m in models.values():
        m.converged = m.converged and not separated(m)
    return models


def separated(m: LogitModel) -> bool:
    """Whether an unpenalised fit ran off to infinity: fitted probabilities of 0 and 1 leave no information on a coefficient."""
    if m.hessian is None or m.l1 > 0 or m.l2 > 0:
        return False
    idx = np.flatnonzero(m.mask)
    h = m.hessian[np.ix_(idx, idx)]
    information = np.diag(h)
    if (information < LEAST_INFORMATION).any():
        return True
    scale = np.sqrt(information)
    return bool(np.linalg.eigvalsh(h / np.outer(scale, scale))[0] < 1e-13)


def wald_covariance(m: LogitModel) -> np.ndarray | None:
    """(X'WX)⁻¹ over the model's columns at its estimate, or None if singular."""
    if m.hessian is None:
        return None
    idx = np.flatnonzero(m.mask)
    try:
        return np.linalg.inv(m.hessian[np.ix_(idx, idx)])
    except np.linalg.LinAlgError:
        return None


def null_loglik(n: float, s: float) -> float:
    """Maximum log-likelihood of the intercept-only logit."""
    if n <= 0:
        return math.nan
    if s <= 0 or s >= n:
        return 0.0
    pbar = s / n
    return s * math.log(pbar) + (n - s) * math.log(1 - pbar)


def probability_col(beta: np.ndarray, features: Sequence) -> F.Column:
    """Fitted probability as a column expression."""
    eta = F.lit(0.0)
    for b, f in zip(beta, features):
        col = F.col(f) if isinstance(f, str) else f
        if b != 0.0:
            eta = eta + F.lit(float(b)) * col.cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
