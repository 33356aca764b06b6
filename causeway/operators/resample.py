"""Resampling on collapsed cells: bootstrap counts, placebo draws, splits and folds.

An estimator that depends on rows only through a few columns gives the same
answer on rows and on cells ``(columns..., count)``. A bootstrap that draws
Poisson(1) copies of each row draws Poisson(m) copies of a cell of m rows, and
a fair 0/1 draw per row puts Binomial(m, ½) of a cell's rows in each arm. So
replicates are generated per cell, not per row: the work grows with the number
of distinct cells times replicates, not rows times replicates.

Draws come from NumPy generators seeded by the seed and a hash of the cell's
key, so they do not depend on partitioning or on task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.functions.randomness import hash_uniform
from causeway.operators.ranking import positions
from causeway.session import collect_small, shared_dir

# Equal ranges of the hash in which rows are counted before some of them are ordered.
RANGES = 4096


def _draws(kind: str, reps: int, seed: int, p: float):
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def draw(count: pd.Series, key: pd.Series) -> pd.Series:
        out = []
        for m, h in zip(count.to_numpy(), key.to_numpy()):
            rng = np.random.default_rng([seed & 0xFFFFFFFF, int(h) & 0xFFFFFFFFFFFFFFFF])
            if kind == "poisson":
                out.append(rng.poisson(float(m), size=reps).astype(np.int64))
            else:
                out.append(rng.binomial(int(m), p, size=reps).astype(np.int64))
        return pd.Series(out)

    return draw


def replicate_counts(
    cells: DataFrame,
    count: str,
    key: Sequence[str],
    reps: int,
    seed: int,
    kind: str = "poisson",
    p: float = 0.5,
    out: str = "draw",
) -> DataFrame:
    """Explode each cell into ``reps`` rows ``(rep, draw)``.

    ``kind='poisson'``: draw ~ Poisson(count), the bootstrap copies of the cell.
    ``kind='binomial'``: draw ~ Binomial(count, p), rows of the cell put in the first arm.
    Replicates are numbered from 1.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
    udf = _draws(kind, reps, seed, p)
    return cells.withColumn("_draws", udf(F.col(count).cast("long"), h)).select(
        "*", F.posexplode("_draws").alias("rep", out)
    ).drop("_draws").withColumn("rep", F.col("rep") + 1)


def _places(df: DataFrame, key: Sequence[str], by: str | None, wanted: Callable[[int], list[int]]) -> dict[object, list[Row]]:
    """The rows (``_u`` and ``key``) at some ranks of each stratum in the order of ``_u``; ``wanted`` gives them for its size.

    Counts in narrow ranges of ``_u`` show which range holds each rank, so only those ranges are ordered.
    """
    stratum = F.col(by) if by else F.lit(0)
    marked = df.select(stratum.alias("_stratum"), F.floor(F.col("_u") * RANGES).alias("_range"), "_u", *key)
    counts: dict[object, list[tuple[int, int]]] = {}
    for row in collect_small(marked.groupBy("_stratum", "_range").count().orderBy("_range")):
        counts.setdefault(row["_stratum"], []).append((row["_range"], row["count"]))
    targets = []
    for name, ranges in counts.items():
        ends = np.cumsum([n for _, n in ranges])
        for rank in wanted(int(ends[-1])):
            if rank > 0:
                at = int(np.searchsorted(ends, rank))
                targets.append((name, ranges[at][0], rank - int(ends[at]) + ranges[at][1]))
    found: dict[object, list[Row]] = {name: [] for name in counts}
    if targets:
        inside = [F.col("_stratum").eqNullSafe(F.lit(name)) & (F.col("_range") == number) for name, number, _ in targets]
        ranked, _ = positions(marked.where(reduce(or_, inside)), ["_u", *key], by=["_range"] if by is None else ["_stratum", "_range"])
        hits = [held & (F.col("pos") == rank) for held, (_, _, rank) in zip(inside, targets)]
        for row in ranked.where(reduce(or_, hits)).orderBy("_u", *key).collect():  # one row for each target
            found[row["_stratum"]].append(row)
    return found


def _beyond(row: Row, key: Sequence[str]) -> Column:
    """1 for rows after ``row`` in the order of ``_u`` and ``key``, else 0."""
    return (F.struct("_u", *key) > F.struct(*[F.lit(row[c]).alias(c) for c in ("_u", *key)])).cast("int")


def exact_split(df: DataFrame, fraction: float, seed: int, key: Sequence[str], out: str = "is_test") -> DataFrame:
    """Mark exactly ``round(fraction·n)`` rows, the first in hash order, as held out.

    One row, found from counts, separates the two parts, so the table is neither sorted nor shuffled.
    """
    drawn = df.withColumn("_u", hash_uniform(seed, *key))
    last = _places(drawn, key, None, lambda n: [int(np.floor(n * fraction + 0.5))]).get(0)
    mark = F.lit(1) - _beyond(last[0], key) if last else F.lit(0)
    return drawn.withColumn(out, mark.cast("int")).drop("_u")


def assign_folds(
    df: DataFrame,
    k: int,
    seed: int,
    key: Sequence[str],
    stratify: str | None = None,
    out: str = "fold",
) -> DataFrame:
    """Fold 0..k−1 per row: consecutive parts of the hash order within each stratum.

    Fold sizes differ by at most one within a stratum. As in ``exact_split``, a few rows found from counts separate the folds.
    """
    drawn = df.withColumn("_u", hash_uniform(seed, *key))
    places = _places(drawn, key, stratify, lambda n: [n // k * i + min(i, n % k) for i in range(1, k)])
    fold = F.lit(None).cast("int")
    for name, rows in places.items():
        # Strata smaller than k leave the last folds empty: their separating rows coincide and count once.
        number = sum((_beyond(row, key) for row in dict.fromkeys(rows)), F.lit(0))
        fold = F.when((F.col(stratify) if stratify else F.lit(0)).eqNullSafe(F.lit(name)), number).otherwise(fold)
    # Later joins and models then see a plain column; planning them on this expression takes very long.
    shared_dir(df.sparkSession)
    return drawn.withColumn(out, fold.cast("int")).drop("_u").checkpoint()


def percentile_interval(values: Sequence[float], lo: float = 0.025, hi: float = 0.975) -> tuple[float, float]:
    """Linear-interpolated percentiles of replicate estimates (model-sized, on the Spark driver)."""
    arr = np.asarray([v for v in values if v is not None and np.isfinite(v)], dtype=float)
    if arr.size == 0:
        return float("nan"), float("nan")
    return float(np.quantile(arr, lo)), float(np.quantile(arr, hi))
