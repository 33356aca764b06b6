"""Least squares from a Gram pass, with clustered and heteroskedasticity-robust errors.

The fit itself is a p × p solve on the Spark driver. Residual-based quantities
(cluster score sums, robust meat, residual moments) are further aggregates in
which the coefficients enter as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.functions.normal import Z_975, two_sided_p
from causeway.operators.moments import Gram, Term, gram_pass, kept_columns


@dataclass
class LinearFit:
    """Coefficients of one least-squares fit; ``beta`` is NaN for dropped columns."""

    terms: list[Term]
    beta: np.ndarray
    kept: list[int]
    gram: Gram
    bread: np.ndarray | None = None  # inverse of X'X over kept columns
    extra: dict = field(default_factory=dict)

    @property
    def n(self) -> float:
        return self.gram.n

    @property
    def k(self) -> int:
        return len(self.kept)

    def prediction(self) -> Column:
        """Fitted value as a column expression (dropped columns contribute nothing)."""
        expr = F.lit(0.0)
        for j, t in enumerate(self.terms):
            b = self.beta[j]
            if np.isfinite(b) and b != 0.0:
                expr = expr + F.lit(float(b)) * t.expr.cast("double")
        return expr


def solve_gram(terms: Sequence[Term], g: Gram, on_collinear: str = "drop", ridge: float = 0.0) -> LinearFit:
    """Solve the normal equations of one group.

    ``drop`` leaves out all-zero and aliased columns in order; ``pinv`` returns
    the minimum-norm solution over all columns, whose fitted values are unique.
    """
    p = len(terms)
    if on_collinear == "pinv":
        a = g.xtx + ridge * np.eye(p)
        beta = np.linalg.pinv(a, rcond=1e-10, hermitian=True) @ g.xty
        return LinearFit(list(terms), beta, list(range(p)), g)
    kept = kept_columns(g.xtx)
    beta = np.full(p, np.nan)
    bread = None
    if kept:
        a = g.xtx[np.ix_(kept, kept)] + ridge * np.eye(len(kept))
        bread = np.linalg.inv(a)
        beta[kept] = bread @ g.xty[kept]
    return LinearFit(list(terms), beta, kept, g, bread)


def ols(
    df: DataFrame,
    y: Column | str,
    terms: Sequence[Term],
    by: Sequence[str] = (),
    weight: Column | str | None = None,
    on_collinear: str = "drop",
) -> dict[tuple, LinearFit]:
    """Least squares of ``y`` on ``terms`` in each group of ``by`` (one Gram pass for all groups)."""
    grams = gram_pass(df, terms, y, by, weight)
    return {key: solve_gram(terms, g, on_collinear) for key, g in grams.items()}


def _residual(fit: LinearFit, y: Column | str) -> Column:
    yc = F.col(y) if isinstance(y, str) else y
    return yc.cast("double") - fit.prediction()


def cluster_vcov(df: DataFrame, fit: LinearFit, y: Column | str, cluster: str) -> tuple[np.ndarray, int]:
    """Cluster-robust covariance over kept columns, with small-sample factor G/(G−1)·(N−1)/(N−K)."""
    kept = fit.kept
    if not kept:
        return np.zeros((0, 0)), 0
    r = _residual(fit, y)
    scored = df.select(F.col(cluster).alias("_g"), r.alias("_r"),
                       *[fit.terms[j].expr.cast("double").alias(f"_x{i}") for i, j in enumerate(kept)])
    per_cluster = scored.groupBy("_g").agg(*[F.sum(F.col(f"_x{i}") * F.col("_r")).alias(f"_s{i}") for i in range(len(kept))])
    k = len(kept)
    aggs = [F.count(F.lit(1)).alias("_G")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"_m{i}_{j}"))
    row = per_cluster.agg(*aggs).collect()[0]
    meat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            meat[i, j] = meat[j, i] = row[f"_m{i}_{j}"] or 0.0
    n_clusters = int(row["_G"])
    n = fit.n
    if n_clusters < 2 or n <= k:
        return np.full((k, k), np.nan), n_clusters
    c = n_clusters / (n_clusters - 1) * (n - 1) / (n - k)
    return c * fit.bread @ meat @ fit.bread, n_clusters


def hc1_vcov(df: DataFrame, fit: LinearFit, y: Column | str, weight: Column | str | None = None) -> np.ndarray:
    """Heteroskedasticity-robust (HC1) covariance over kept columns: N/(N−K)·B·(Σ w·x·x'·r²)·B."""
    kept = fit.kept
    k = len(kept)
    if not kept:
        return np.zeros((0, 0))
    r = _residual(fit, y)
    w = F.lit(1.0) if weight is None else (F.col(weight) if isinstance(weight, str) else weight).cast("double")
    scored = df.select(w.alias("_w"), r.alias("_r"),
                       *[fit.terms[j].expr.cast("double").alias(f"_x{i}") for i, j in enumerate(kept)])
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}") * F.col("_r") * F.col("_r")).alias(f"_m{i}_{j}"))
    row = scored.agg(*aggs).collect()[0]
    meat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            meat[i, j] = meat[j, i] = row[f"_m{i}_{j}"] or 0.0
    n = fit.n
    c = n / (n - k) if n > k else float("nan")
    return c * fit.bread @ meat @ fit.bread


def residual_moments(df: DataFrame, fit: LinearFit, y: Column | str) -> dict[str, float]:
    """Sums of r, r², r³, r⁴ and of y, y² over the fitted rows."""
    r = _residual(fit, y)
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    row = df.select(r.alias("_r"), yc.alias("_y")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_r").alias("s1"),
        F.sum(F.pow("_r", 2)).alias("s2"),
        F.sum(F.pow("_r", 3)).alias("s3"),
        F.sum(F.pow("_r", 4)).alias("s4"),
        F.sum("_y").alias("sy"),
        F.sum(F.col("_y") * F.col("_y")).alias("syy"),
    ).collect()[0]
    return {k: float(row[k]) if row[k] is not None else float("nan") for k in row.asDict()}


def fit_statistics(df: DataFrame, fit: LinearFit, y: Column | str) -> dict:
    """R², adjusted R², Gaussian log-likelihood, AIC, BIC, residual skewness and kurtosis."""
    m = residual_moments(df, fit, y)
    n, k = m["n"], fit.k
    if not n:
        return {"n_obs": 0}
    rss = m["s2"]
    tss = m["syy"] - m["sy"] ** 2 / n
    mean_r = m["s1"] / n
    m2 = m["s2"] / n - mean_r**2
    m3 = m["s3"] / n - 3 * mean_r * m["s2"] / n + 2 * mean_r**3
    m4 = m["s4"] / n - 4 * mean_r * m["s3"] / n + 6 * mean_r**2 * m["s2"] / n - 3 * mean_r**4
    r2 = 1 - rss / tss if tss > 0 else float("nan")
    ll = -n / 2 * (math.log(2 * math.pi * rss / n) + 1) if rss > 0 else float("nan")
    return {
        "n_obs": int(n),
        "df_model": int(k - 1),
        "r2": r2,
        "adj_r2": 1 - (1 - r2) * (n - 1) / (n - k) if n > k else float("nan"),
        "log_likelihood": ll,
        "aic": -2 * ll + 2 * k,
        "bic": -2 * ll + k * math.log(n),
        "resid_skew": m3 / m2**1.5 if m2 > 0 else float("nan"),
        "resid_kurtosis": m4 / m2**2 if m2 > 0 else float("nan"),
    }


COEF_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
    ]
)


def _num(x) -> float | None:
    return float(x) if x is not None and np.isfinite(x) else None


def coefficient_rows(fit: LinearFit, vcov: np.ndarray | None, z_crit: float = Z_975) -> list[dict]:
    """One dict per term: estimate, SE, z, two-sided p and interval; nulls for dropped terms."""
    rows = []
    pos = {j: i for i, j in enumerate(fit.kept)}
    for j, t in enumerate(fit.terms):
        if j not in pos or not np.isfinite(fit.beta[j]):
            rows.append({"term": t.name, "estimate": None, "std_error": None, "z": None,
                         "p_value": None, "ci_low": None, "ci_high": None})
            continue
        b = float(fit.beta[j])
        se = math.sqrt(vcov[pos[j], pos[j]]) if vcov is not None and vcov[pos[j], pos[j]] >= 0 else None
        z = b / se if se else None
        rows.append({
            "term": t.name, "estimate": b, "std_error": _num(se), "z": _num(z), "p_value": _num(two_sided_p(z)),
            "ci_low": _num(b - z_crit * se) if se is not None else None,
            "ci_high": _num(b + z_crit * se) if se is not None else None,
        })
    return rows


def small_frame(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    """A model-sized result table (coefficients, statistics) as a DataFrame."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
