"""Portable, partition-independent randomness from hashing.

``rand()``, ``sample()`` and ``randomSplit()`` depend on how rows are split
into partitions, so a recomputed partition can draw differently. A hash of a
seed and a row key gives the same uniform on every run and every layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def hash_uniform(seed: int, *keys) -> Column:
    """Uniform in (0, 1) from the seed and key columns: the top 53 bits of xxhash64."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    top = F.shiftrightunsigned(h, 11)
    return (top.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)
