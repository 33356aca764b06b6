"""Descriptive tables: profiles, summaries, frequencies, rates, histograms, densities and box plots.

Each is a grouped aggregate, so Spark combines partial results on the map
side before any shuffle and a hot group never lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causeway.operators.ranking import exact_quantiles


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark SQL type, non-null count, total rows."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").cast("bigint").alias("rows"))


def unpivot_numeric(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Long form ``(name, value double)`` of the listed columns; nulls are kept as null values."""
    entries = F.array(
        *[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return df.select(F.inline(entries))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample sd, min, exact quartiles and max per column; nulls skipped."""
    long = unpivot_numeric(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"]).groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
    )
    return moments.join(quarts, "column_name", "left").select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def shares_by_dimension(df: DataFrame, dimensions: dict[str, Column], outcome: str) -> DataFrame:
    """Frequencies of ``outcome`` per level of several dimensions, stacked, with the share within the level.

    ``dimensions`` maps a dimension name to the column giving its level. One
    pass unpivots the dimensions, so the table is read once.
    """
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("level"))
                    for name, col in dimensions.items()
                ]
            )
        ),
        F.col(outcome),
    )
    counts = stacked.groupBy("dimension", "level", outcome).agg(F.count(F.lit(1)).alias("n"))
    # The aggregated table has one row per observed combination, so this window is small;
    # unlike a join, it keeps the null level together with itself.
    level = Window.partitionBy("dimension", "level")
    return counts.select(
        "dimension", "level", outcome, "n", (F.col("n") / F.sum("n").over(level)).alias("share")
    )


def rates_by_dimension(
    df: DataFrame, dimensions: dict[str, Column], outcome: str, person: str
) -> DataFrame:
    """Rows, distinct persons and mean outcome per level of several stacked dimensions."""
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("level"))
                    for name, col in dimensions.items()
                ]
            )
        ),
        F.col(outcome),
        F.col(person),
    )
    # Distinct persons: de-duplicate (level, person) first, so the distinct count
    # is itself an aggregate with map-side combining.
    persons = (
        stacked.select("dimension", "level", person)
        .distinct()
        .groupBy("dimension", "level")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    rates = stacked.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(outcome).alias("rate")
    )
    p = persons.withColumnsRenamed({"dimension": "_d", "level": "_l"})
    cond = (F.col("dimension") == F.col("_d")) & F.col("level").eqNullSafe(F.col("_l"))
    return rates.join(p, cond, "left").drop("_d", "_l")


def histogram(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = (), density: bool = True
) -> DataFrame:
    """Equal-width histogram over each group's own range, empty bins included.

    Bin b covers ``[lo + b·w, lo + (b+1)·w)``, the last bin is closed at ``hi``,
    and a group with ``w = 0`` puts every row in bin 0 with null density.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    ranges = vals.groupBy(*by).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    binned = (
        vals.join(ranges, by) if by else vals.crossJoin(F.broadcast(ranges))
    ).withColumn(
        "bin",
        F.when(F.col("_w") == 0, 0).otherwise(
            F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1))
        ).cast("int"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
        .alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("_n").alias("_group_n"),
        F.col("_w"),
    )
    if density:
        out = out.withColumn(
            "density",
            F.when(F.col("_w") > 0, F.col("n") / (F.col("_group_n") * F.col("_w"))),
        )
    return out.drop("_group_n", "_w")


def kernel_density(
    df: DataFrame, value: str, by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Gaussian kernel density with bandwidth ``s·n^(−1/5)`` at ``points`` even steps over each group's range.

    Rows are first collapsed to distinct values with counts, so the kernel sum
    costs (distinct values × points), not (rows × points).
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
    ).withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = stats.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x",
        F.col("_lo") + F.col("k") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1),
    )
    distinct = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kern = F.col("_c") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    valid = (F.col("_n") >= 2) & (F.col("_s") > 0)
    summed = (
        grid.where(valid)
        .join(distinct, by) if by else grid.where(valid).crossJoin(distinct)
    ).groupBy(*by, "k").agg(F.sum(kern).alias("_sum"))
    return grid.join(summed, [*by, "k"], "left").select(
        *by,
        F.col("k").cast("int").alias("k"),
        "x",
        F.when(valid, F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5·IQR, and outlier counts per group."""
    by = list(by)
    qv = exact_quantiles(df, value, [0.25, 0.5, 0.75], by=by)
    q = qv.groupBy(*by).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
        F.max("n").alias("n"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col(value)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (
        df.where(v.isNotNull())
        .select(*by, v.cast("double").alias(value))
        .join(q.select(*by, "q1", "q3", "iqr"), by)
        .groupBy(*by)
        .agg(
            F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
            F.sum(F.when((v < lo_fence) | (v > hi_fence), 1).otherwise(0)).alias("n_outliers"),
        )
    )
    return q.join(whiskers, by).select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )
