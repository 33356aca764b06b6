"""Nearest-score matching as a two-sided as-of join, and the matched sample.

Each treated row needs the control whose score is closest. A distance join
would compare every treated row with every control. Instead, controls are
reduced to one per distinct score (the lowest id), treated rows to their
distinct scores, and both are placed on one score axis split into buckets of
equal numbers of distinct scores. Within a bucket a window looks back and
forward for the nearest control score; a small per-bucket table seeds each
bucket with the closest control on either side, so buckets without controls
still match. Matches found per distinct treated score are joined back to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct scores per bucket the window sorts at most, roughly.
BUCKET_TARGET = 500_000


def nearest_matches(df: DataFrame, score: str, t: str, row_id: str) -> DataFrame:
    """For each row with ``t = 1``, the ``t = 0`` row minimising |score difference|, ties to the smaller id.

    Matching is with replacement and has no caliper. Returns
    ``treated_id, control_id, distance``; no rows if there are no controls.
    """
    controls = df.where(F.col(t) == 0).groupBy(F.col(score).alias("_s")).agg(F.min(row_id).alias("_cid"))
    treated_scores = df.where(F.col(t) == 1).select(F.col(score).alias("_s")).distinct()
    events = controls.select("_s", "_cid", F.lit(1).alias("_is_c")).unionByName(
        treated_scores.select("_s", F.lit(None).cast("long").alias("_cid"), F.lit(0).alias("_is_c"))
    )
    n_events = events.count()
    n_buckets = max(1, -(-n_events // BUCKET_TARGET))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(events.agg(F.percentile_approx("_s", probs, 10_000)).first()[0]))
        bucket = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c <= F.col("_s")))
    else:
        bucket = F.lit(0)
    events = events.withColumn("_b", bucket.cast("int"))
    ctrl = F.when(F.col("_is_c") == 1, F.struct(F.col("_s").alias("s"), F.col("_cid").alias("id")))
    order = Window.partitionBy("_b").orderBy(F.col("_s"), F.col("_is_c").desc())
    looked = events.withColumn(
        "_prev", F.last(ctrl, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_next", F.first(ctrl, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    ).where(F.col("_is_c") == 0)
    # Per bucket extremes of control scores; the lowest id among controls at that score.
    ext = events.where(F.col("_is_c") == 1).groupBy("_b").agg(
        F.max(F.struct(F.col("_s").alias("s"), (-F.col("_cid")).alias("neg_id"))).alias("_hi"),
        F.min(F.struct(F.col("_s").alias("s"), F.col("_cid").alias("id"))).alias("_lo"),
    )
    seeds = ext.select(
        "_b",
        F.struct(F.col("_hi.s").alias("s"), (-F.col("_hi.neg_id")).alias("id")).alias("_own_hi"),
        F.col("_lo").alias("_own_lo"),
    )
    all_buckets = events.select("_b").distinct()
    # One row per bucket, so this window is small. Buckets without controls take
    # their neighbours' seeds too.
    bseq = Window.orderBy("_b")
    seeds_full = all_buckets.join(seeds, "_b", "left").select(
        "_b",
        F.last("_own_hi", ignorenulls=True).over(bseq.rowsBetween(Window.unboundedPreceding, -1)).alias("_seed_prev"),
        F.first("_own_lo", ignorenulls=True).over(bseq.rowsBetween(1, Window.unboundedFollowing)).alias("_seed_next"),
    )
    matched = looked.join(F.broadcast(seeds_full), "_b", "left").select(
        "_s",
        F.coalesce("_prev", "_seed_prev").alias("_p"),
        F.coalesce("_next", "_seed_next").alias("_n"),
    )
    d_prev = F.col("_s") - F.col("_p.s")
    d_next = F.col("_n.s") - F.col("_s")
    take_prev = F.col("_n").isNull() | (
        F.col("_p").isNotNull()
        & ((d_prev < d_next) | ((d_prev == d_next) & (F.col("_p.id") < F.col("_n.id"))))
    )
    best = matched.where(F.col("_p").isNotNull() | F.col("_n").isNotNull()).select(
        "_s",
        F.when(take_prev, F.col("_p.id")).otherwise(F.col("_n.id")).alias("control_id"),
        F.when(take_prev, d_prev).otherwise(d_next).alias("distance"),
    )
    treated = df.where(F.col(t) == 1).select(F.col(row_id).alias("treated_id"), F.col(score).alias("_s"))
    return treated.join(best, "_s").select("treated_id", "control_id", F.abs("distance").alias("distance"))


def matched_sample(df: DataFrame, matches: DataFrame, row_id: str, keep: list[str]) -> DataFrame:
    """Treated rows (copies 1) and each used control with copies = times used; ``keep`` columns copied."""
    used = matches.groupBy(F.col("control_id").alias(row_id)).agg(F.count(F.lit(1)).alias("copies"))
    treated = matches.select(F.col("treated_id").alias(row_id)).distinct().withColumn("copies", F.lit(1).cast("long"))
    ids = treated.unionByName(used)
    return ids.join(df.select(row_id, *keep), row_id).select(row_id, *keep, F.col("copies").cast("long").alias("copies"))
