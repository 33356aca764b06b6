"""Least squares on dummy variables, from sums by cell, with clustered errors and a report of undetermined coefficients.

Rows of one cell have the same design, so a fit needs only the number of rows and the sum of the outcome by cell. The errors
need these sums by cluster too. Many fits, such as one for each year, take the same two passes over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.session import collect_small


@dataclass
class CellFit:
    """Undetermined coefficients are NaN, and so are errors where clusters or rows are too few."""

    beta: np.ndarray
    std_error: np.ndarray
    rank: int
    n: int
    clusters: int


def solve_determined(x: np.ndarray, n: np.ndarray, total: np.ndarray, tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, pseudo-inverse of X'X, and which coefficients are determined, for cells with n rows and outcome sums.

    A coefficient is determined if every least-squares solution has the same value for it.
    """
    gram = x.T @ (x * n[:, None])
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    values, vectors = np.linalg.eigh(gram / np.outer(scale, scale))
    real = values > tol * max(values.max(initial=0.0), 1.0)
    inverse = (vectors[:, real] / values[real]) @ vectors[:, real].T / np.outer(scale, scale)
    free = np.abs(vectors[:, ~real]).max(axis=1, initial=0.0)
    return inverse @ (x.T @ total), inverse, (free < 1e-6) & (np.diag(gram) > 0)


def fit_cells(sums: DataFrame, cells: Sequence[str], cluster: str, design: Callable[[pd.DataFrame], np.ndarray], by: str) -> dict[int, CellFit]:
    """One fit for each value of ``by``.

    ``sums`` has ``by``, ``cluster``, the ``cells`` columns, n (rows) and total (sum of the outcome); it is read twice, so it should
    be a written table. ``design`` gives the matrix of a group's cells. A cluster should lie in few cells.
    """
    counted = collect_small(sums.groupBy(by, *cells).agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    table = pd.DataFrame([tuple(r) for r in counted], columns=[by, *cells, "n", "total"])
    table["_cell"] = np.arange(len(table))
    table["_fitted"] = 0.0
    solved = {}
    for key, part in table.groupby(by):
        x = design(part)
        beta, inverse, determined = solve_determined(x, part["n"].to_numpy(float), part["total"].to_numpy(float))
        table.loc[part.index, "_fitted"] = x @ beta
        solved[key] = (x, beta, inverse, determined, part)
    if not solved:
        return {}
    spark = sums.sparkSession
    places = [(*row[: len(cells) + 1], i, float(value)) for i, (row, value) in enumerate(zip(counted, table["_fitted"]))]
    fitted = spark.createDataFrame(places, sums.select(by, *cells).schema.add("_cell", "long").add("_fitted", "double"))
    same = [sums[c].eqNullSafe(fitted[c]) for c in (by, *cells)]
    rest = (F.col("total") - F.col("n") * F.col("_fitted")).alias("rest")
    # As many rows as the table of cells, which was small enough to collect.
    scored = sums.join(F.broadcast(fitted), same).select(sums[by], sums[cluster], "_cell", rest)
    parts = scored.groupBy(by, cluster).agg(F.collect_list(F.struct("_cell", "rest")).alias("own"))
    pairs = parts.select(by, F.explode("own").alias("a"), "own").select(by, "a", F.explode("own").alias("b"))
    products = pairs.groupBy(by, F.col("a._cell").alias("i"), F.col("b._cell").alias("j")).agg(F.sum(F.col("a.rest") * F.col("b.rest")).alias("v"))
    clusters = {r[by]: r["count"] for r in collect_small(parts.groupBy(by).count())}
    rows = pd.DataFrame([tuple(r) for r in collect_small(products)], columns=[by, "i", "j", "v"])
    groups, out = dict(tuple(rows.groupby(by))), {}
    for key, (x, beta, inverse, determined, part) in solved.items():
        place = pd.Series(np.arange(len(part)), part["_cell"])
        own = groups[key]
        left, right = x[place[own["i"]]], x[place[own["j"]]]
        middle = left.T @ (right * own["v"].to_numpy()[:, None])
        n, g, rank = int(part["n"].sum()), int(clusters[key]), int(np.linalg.matrix_rank(x))
        factor = g / (g - 1) * (n - 1) / (n - rank) if g > 1 and n > rank else np.nan
        variance = factor * np.diag(inverse @ middle @ inverse)
        out[key] = CellFit(np.where(determined, beta, np.nan), np.where(determined, np.sqrt(np.maximum(variance, 0)), np.nan), rank, n, g)
    return out
