"""Boosted trees for a 0/1 outcome, grown on counted cells.

Rows of one cell have the same score in every round, so a round needs only how many of them it draws and how many of these
are positive. Spark puts features into bins and counts the rows once; the rounds then follow the number of cells, not of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from causeway.operators.trees import Cells


def in_bins(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Replace features by their bins. Cuts are quantiles, and the largest value has a bin of its own, as a rare 1 among zeros needs."""
    cuts = df.approxQuantile(list(features), [i / bins for i in range(1, bins + 1)], 0.1 / bins)
    splits = [[-np.inf, *sorted(set(own)), np.inf] for own in cuts]
    names = [f"_bin_{i}" for i in range(len(features))]
    binned = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=names).transform(df)
    return binned.drop(*features).withColumnsRenamed(dict(zip(names, features)))


def boosted_log_odds(
    cells: Cells, rows: np.ndarray, positives: np.ndarray, rounds: int, depth: int, step: float, subsample: float = 1.0,
    min_split: int = 2, rng: np.random.Generator | None = None,
) -> np.ndarray:
    """Log-odds of a positive outcome for every cell, those without rows included.

    Each round fits a regression tree of squared error to what is left of the outcome, on a share of the rows drawn anew. Its
    leaves take one Newton step on the log-loss, times ``step``.
    """
    total, hits = float(rows.sum()), float(positives.sum())
    if not 0 < hits < total:
        return np.full(len(rows), np.inf if hits else -np.inf)
    odds = np.full(len(rows), np.log(hits / (total - hits)))
    used, negatives = [f for f, v in enumerate(cells.values) if len(v) > 1], rows - positives
    for _ in range(rounds):
        share = 1 / (1 + np.exp(-odds))
        n, own = rows, positives
        if subsample < 1:
            own = rng.binomial(positives, subsample)
            n = own + rng.binomial(negatives, subsample)
        rest, leaf = own - n * share, np.zeros(len(rows), np.int64)
        for level in range(depth):
            leaf = 2 * leaf + _right_of_best_cut(cells, used, leaf, 2**level, n, rest, min_split)
        slope = np.bincount(leaf, n * share * (1 - share), 2**depth)
        move = np.bincount(leaf, rest, 2**depth) / np.where(slope > 1e-12, slope, np.inf)
        odds += step * move[leaf]
    return odds


def _right_of_best_cut(cells: Cells, used: list[int], node: np.ndarray, nodes: int, n: np.ndarray, rest: np.ndarray, min_split: int) -> np.ndarray:
    """Whether each cell lies right of its node's best cut; all cells of a node that isn't split lie left."""
    size, sums = np.bincount(node, n, nodes), np.bincount(node, rest, nodes)
    best = np.where(size >= min_split, sums**2 / np.maximum(size, 1) + 1e-9, np.inf)
    feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
    for f in used:
        width = len(cells.values[f])
        place = node * width + cells.codes[f]
        left_n, left = (np.bincount(place, w, nodes * width).reshape(nodes, width).cumsum(axis=1)[:, :-1] for w in (n, rest))
        right_n, right = size[:, None] - left_n, sums[:, None] - left
        score = np.where((left_n > 0) & (right_n > 0), left**2 / np.maximum(left_n, 1) + right**2 / np.maximum(right_n, 1), -np.inf)
        at = score.argmax(axis=1)
        top = score[np.arange(nodes), at]
        better = top > best
        best[better], feature[better], cut[better] = top[better], f, at[better]
    chosen = feature[node]
    return (chosen >= 0) & (cells.codes[chosen, np.arange(len(node))] > cut[node])
