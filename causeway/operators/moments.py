"""Gram pass: the sufficient statistics of a linear model in one aggregate.

For design columns x and outcome y, one ``groupBy(keys).agg`` sums w, w·xᵢ·xⱼ,
w·xᵢ·y, w·y and w·y². Spark combines partial sums on the map side, so the
shuffle carries one small row per task and group; only the p × p matrices of
each group reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causeway.session import collect_small


@dataclass
class Term:
    """A named design column."""

    name: str
    expr: Column


def intercept() -> Term:
    return Term("Intercept", F.lit(1.0))


def column_term(name: str, col: str | None = None) -> Term:
    return Term(name, F.col(col or name).cast("double"))


def dummy_terms(col: str, levels: Sequence, prefix: str | None = None, fmt: str = "{col}[{level}]") -> list[Term]:
    """One 0/1 term per level: ``name = fmt.format(col=prefix or col, level=level)``."""
    out = []
    for lv in levels:
        out.append(Term(fmt.format(col=prefix or col, level=lv), F.when(F.col(col) == F.lit(lv), 1.0).otherwise(0.0)))
    return out


@dataclass
class Gram:
    """Weighted cross-products of one group."""

    n: float
    xtx: np.ndarray
    xty: np.ndarray
    sy: float
    syy: float


def gram_pass(
    df: DataFrame,
    terms: Sequence[Term],
    y: Column | str,
    by: Sequence[str] = (),
    weight: Column | str | None = None,
) -> dict[tuple, Gram]:
    """Sums of w·xᵢ·xⱼ, w·xᵢ·y, w·y, w·y² and w per group of ``by``."""
    yc = F.col(y).cast("double") if isinstance(y, str) else y.cast("double")
    w = F.lit(1.0) if weight is None else (F.col(weight) if isinstance(weight, str) else weight).cast("double")
    base = df.select(
        *[F.col(b) for b in by],
        w.alias("_w"),
        yc.alias("_y"),
        *[t.expr.cast("double").alias(f"_x{i}") for i, t in enumerate(terms)],
    )
    p = len(terms)
    aggs = [F.sum("_w").alias("_n"), F.sum(F.col("_w") * F.col("_y")).alias("_sy"),
            F.sum(F.col("_w") * F.col("_y") * F.col("_y")).alias("_syy")]
    for i in range(p):
        aggs.append(F.sum(F.col("_w") * F.col(f"_x{i}") * F.col("_y")).alias(f"_xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_xx{i}_{j}"))
    grouped = base.groupBy(*by).agg(*aggs) if by else base.agg(*aggs)
    out: dict[tuple, Gram] = {}
    for r in collect_small(grouped):
        key = tuple(r[b] for b in by)
        if r["_n"] is None:  # no rows at all
            out[key] = Gram(0.0, np.zeros((p, p)), np.zeros(p), 0.0, 0.0)
            continue
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for i in range(p):
            xty[i] = r[f"_xy{i}"]
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = r[f"_xx{i}_{j}"]
        out[key] = Gram(float(r["_n"]), xtx, xty, float(r["_sy"]), float(r["_syy"]))
    return out


def kept_columns(xtx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of columns kept in order: a column that is all zero or a combination of earlier ones is dropped."""
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        gjj = xtx[j, j]
        if not np.isfinite(gjj) or gjj <= 0:
            continue
        if kept:
            gk = xtx[np.ix_(kept, kept)]
            b = xtx[kept, j]
            resid = gjj - b @ np.linalg.solve(gk, b)
        else:
            resid = gjj
        if resid <= tol * gjj:
            continue
        kept.append(j)
    return kept
