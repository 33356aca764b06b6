"""Distributed ranks and exact quantiles without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task, and
``percentile`` holds a whole group's values in one task's memory. Both break
when one group holds a large share of the rows. Here rows are range
partitioned on ``(group, value)`` so that a large group spreads over many
tasks; each task numbers its sorted rows, and a small table of per-task counts
turns those local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causeway.session import shared_dir



def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def positions(
    df: DataFrame,
    order: Sequence,
    by: Sequence[str] = (),
    out: str = "pos",
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Attach the 1-based position of each row within its ``by`` group in ``order``.

    Returns ``(ranked, sizes)``: the rows with ``out`` added, and one row per
    group with its row count ``n``. Rows tied on every order key get distinct
    positions in an unspecified order; add a unique key to ``order`` to fix it.
    """
    by = list(by)
    order_cols = _cols(order)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(by) + order_cols
    # The numbered rows are read twice, for the per-task counts and for the
    # join. Each range exchange samples its own bounds, and column pruning keeps
    # the two reads from sharing one exchange, so the two could split rows
    # differently. A reliable checkpoint fixes one numbering for both reads and
    # for any recomputation after a lost executor.
    shared_dir(spark)
    local = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
    )
    stats = local.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first")
    )
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    # With no groups the table has at most one row per partition, a proven bound.
    # With groups, adaptive execution measures it and broadcasts it when small.
    stats_side = F.broadcast(stats) if not by else stats
    ranked = (
        local.join(stats_side, ["_pid", *by])
        .withColumn(out, F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1))
        .drop("_pid", "_rid", "_cnt", "_first", "_before")
    )
    sizes = stats.groupBy(*by).agg(F.sum("_cnt").alias("n"))
    return ranked, sizes


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Linear-interpolated quantiles at position ``q·(n−1)`` of each group's sorted non-null values.

    Returns ``by..., q, n, value``. Equal values are counted before they are ordered, so a value that a third of all
    rows share is one row here. Running sums of the counts show which values lie at the wanted positions.
    """
    by = list(by)
    spark = df.sparkSession
    shared_dir(spark)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_m"))
    # Range partitions are numbered once, for the reason given in ``positions``.
    placed = (
        counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *_cols([*by, "_v"]))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    group = Window.partitionBy(*by)
    parts = placed.groupBy("_pid", *by).agg(F.sum("_m").alias("_part")).select(
        "_pid", *by,
        F.sum("_part").over(group).alias("n"),
        F.coalesce(F.sum("_part").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy("_pid", *by).orderBy("_v")
    ranked = placed.withColumn("_sum", F.sum("_m").over(inside)).join(F.broadcast(parts) if not by else parts, ["_pid", *by])
    last = F.col("_before") + F.col("_sum")
    at = ranked.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs]))).withColumns(
        {"_h": F.col("q") * (F.col("n") - 1), "_last": last, "_first": last - F.col("_m")}
    )
    low = F.floor("_h") + 1
    high = F.least(low + 1, F.col("n"))

    def holds(place: Column) -> Column:
        return (F.col("_first") < place) & (place <= F.col("_last"))

    ends = at.where(holds(low) | holds(high)).groupBy(*by, "q", "n", "_h").agg(
        F.max(F.when(holds(low), F.col("_v"))).alias("_low"), F.max(F.when(holds(high), F.col("_v"))).alias("_high")
    )
    share = F.col("_h") - F.floor("_h")
    return ends.select(*by, "q", "n", (F.col("_low") + share * (F.col("_high") - F.col("_low"))).alias("value"))


def global_dense_rank(df: DataFrame, keys: Sequence[str], out: str = "rank") -> DataFrame:
    """Dense rank of distinct ``keys`` in ascending order, from 1: one row per distinct key."""
    distinct = df.select(*keys).distinct()
    ranked, _ = positions(distinct, list(keys), out=out)
    return ranked
