"""Filling gaps in numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN by the mean of the column's other values; a column without any value stays null.

    The means of all columns come from one pass. The columns become double.
    """
    known = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    means = df.agg(*[F.avg(value).alias(c) for c, value in known.items()]).first()
    return df.withColumns({c: F.coalesce(value, F.lit(means[c]).cast("double")) for c, value in known.items()})
