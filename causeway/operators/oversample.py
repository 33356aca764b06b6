"""Synthetic minority oversampling (SMOTE) as Spark joins over collapsed cells.

SMOTE grows the minority class to the size of the majority. Each synthetic row
starts at a minority row ``x``, picks one of the ``k`` minority rows nearest to
``x`` (excluding ``x`` itself) and moves a uniform fraction of the way to it:
``x + u·(neighbour − x)``. Distances are Euclidean on features divided by their
population standard deviation, as after standard scaling; interpolation
commutes with that scaling, so rows keep their original units.

Survey features are discrete and heavily repeated, so minority rows are first
collapsed into cells of equal feature vectors with row counts. A row whose
cell holds more than ``k`` rows has ``k`` copies of itself as nearest
neighbours, so its synthetic rows are copies. Only rows in cells of at most
``k`` rows need a search, and the number of such cells is bounded by the code
domains, not by the number of rows.

The search is exact without comparing all pairs. One integer-valued feature
(the probe column) is enumerated; the other features are discrete codes whose
distinct combinations (blocks) are few. For a distance threshold ``T``, a
query cell lists the blocks whose own part of the squared distance is at most
``T`` and, in each, the probe values still within ``T``; an equi-join on
(block, probe value) then returns every cell within ``T`` and nothing far
beyond it. When the cells found hold enough rows the answer is final,
otherwise ``T`` grows fourfold. Ties at equal distance are broken by the
neighbour's feature values in ascending order.

Synthetic counts are exact: with ``S`` rows to add and ``n`` minority rows,
every minority row gets ``S // n`` synthetic rows and the first ``S % n`` rows
in hash order one more. Neighbour choice and the step ``u`` are hashes of the
row key and the synthetic index, so a recomputed partition draws the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causeway.functions.randomness import hash_uniform
from causeway.operators.ranking import positions
from causeway.session import collect_small, shared_dir, small


def _scales(rows: DataFrame, features: Sequence[str], probe: str) -> tuple[dict, tuple]:
    aggs = [F.stddev_pop(F.col(f).cast("double")).alias(f"_sd_{i}") for i, f in enumerate(features)]
    row = rows.agg(*aggs, F.min(probe).alias("_lo"), F.max(probe).alias("_hi")).first()
    inv = {}
    for i, f in enumerate(features):
        sd = row[f"_sd_{i}"]
        # A constant feature adds nothing to any distance; scale it by 1 as standard scaling does.
        inv[f] = 1.0 / sd if sd is not None and sd > 1e-12 else 1.0
    return inv, (int(row["_lo"]), int(row["_hi"]))


def class_sizes(rows: DataFrame, label: str) -> dict:
    """Row count per label value (a handful of classes)."""
    return {r[label]: int(r["n"]) for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _sq_dist(x: str, y: str):
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def collapse(rows: DataFrame, features: Sequence[str], probe: str, inv_scale: dict) -> DataFrame:
    """Cells of equal feature vectors: ``_v`` (features), ``_codes``, ``_p``, ``_s`` (scaled), ``_n``."""
    codes = [f for f in features if f != probe]
    return rows.groupBy(F.array(*[F.col(f) for f in features]).alias("_v")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_v",
        F.array(*[F.col("_v")[features.index(f)] for f in codes]).alias("_codes"),
        F.col("_v")[features.index(probe)].cast("long").alias("_p"),
        F.array(*[F.col("_v")[i] * F.lit(inv_scale[f]) for i, f in enumerate(features)]).alias("_s"),
        "_n",
    )


def neighbour_slots(
    cells: DataFrame,
    features: Sequence[str],
    probe: str,
    inv_scale: dict,
    extent: tuple[int, int],
    needed: int,
) -> DataFrame:
    """The ``needed`` nearest other rows of every cell of at most ``needed`` rows.

    ``cells`` comes from :func:`collapse`. Returns ``_q, _j, _c``: slot ``_j``
    (0-based) of the query cell with feature vector ``_q`` holds the neighbour
    cell with vector ``_c``. The first ``_n − 1`` slots are the query's own
    copies; the rest follow in order of distance.
    """
    features = list(features)
    codes = [f for f in features if f != probe]
    # Distinct code combinations: bounded by the code domains, not by the rows.
    blocks = [list(r["_codes"]) for r in collect_small(cells.select("_codes").distinct())]
    block_array = F.array(
        *[
            F.struct(
                F.array(*[F.lit(float(v)) for v in b]).alias("_bcodes"),
                F.array(*[F.lit(float(v) * inv_scale[f]) for f, v in zip(codes, b)]).alias("_bs"),
            )
            for b in blocks
        ]
    )
    code_pos = [features.index(f) for f in codes]
    lo, hi = extent
    step = inv_scale[probe]
    widest = (
        max(sum(((x - y) * inv_scale[f]) ** 2 for f, x, y in zip(codes, u, v)) for u in blocks for v in blocks)
        + ((hi - lo) * step) ** 2
    )
    threshold = 4.0 * min(inv_scale.values()) ** 2

    sparse = cells.where(F.col("_n") <= F.lit(needed)).select(
        F.col("_v").alias("_q"),
        F.col("_p").alias("_qp"),
        F.col("_s").alias("_qs"),
        F.array(*[F.col("_s")[i] for i in code_pos]).alias("_qcs"),
        F.col("_n").alias("_qn"),
        (F.lit(needed) - F.col("_n") + F.lit(1)).alias("_other"),
    )
    cand = cells.select(F.col("_v").alias("_c"), F.col("_codes").alias("_bcodes"), F.col("_p").alias("_pp"), "_s", "_n")
    self_slots = sparse.where(F.col("_qn") >= 2).select(
        "_q", F.explode(F.sequence(F.lit(0), F.col("_qn") - 2)).alias("_j"), F.col("_q").alias("_c")
    )
    found_parts = []
    pending = sparse.where(F.col("_other") > 0).checkpoint()
    while True:
        final = threshold >= widest
        probes = (
            pending.withColumn("_b", F.explode(block_array))
            .select("*", "_b._bcodes", "_b._bs")
            .drop("_b")
            .withColumn("_bd2", _sq_dist("_qcs", "_bs"))
            .where(F.col("_bd2") <= F.lit(threshold))
        )
        reach = F.floor(F.sqrt(F.lit(threshold) - F.col("_bd2")) / F.lit(step)).cast("long")
        probes = probes.withColumn(
            "_pp", F.explode(F.sequence(F.greatest(F.col("_qp") - reach, F.lit(lo)), F.least(F.col("_qp") + reach, F.lit(hi))))
        ).drop("_bs", "_bd2", "_qcs")
        joined = (
            probes.join(cand, ["_bcodes", "_pp"])
            .withColumn("_d2", _sq_dist("_qs", "_s"))
            .where((F.col("_d2") > 0) & (F.col("_d2") <= F.lit(threshold)))
        )
        w = Window.partitionBy("_q").orderBy("_d2", "_c").rowsBetween(Window.unboundedPreceding, -1)
        ranked = joined.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        ranked = ranked.withColumn("_take", F.greatest(F.least(F.col("_n"), F.col("_other") - F.col("_before")), F.lit(0)))
        summary = ranked.groupBy("_q").agg(F.sum("_n").alias("_found"), F.first("_other").alias("_need"))
        done = summary.where(F.lit(final) | (F.col("_found") >= F.col("_need"))).select("_q")
        taken = (
            ranked.where(F.col("_take") > 0).join(done, "_q", "left_semi").select("_q", "_qn", "_before", "_take", "_c")
        ).checkpoint()
        found_parts.append(taken)
        pending = pending.join(done, "_q", "left_anti").checkpoint()
        if final or pending.isEmpty():
            break
        threshold *= 4.0
    other_slots = found_parts[0]
    for part in found_parts[1:]:
        other_slots = other_slots.unionByName(part)
    other_slots = other_slots.select(
        "_q", "_qn", "_before", F.explode(F.sequence(F.lit(0), F.col("_take") - 1)).alias("_i"), "_c"
    ).select("_q", (F.col("_qn") - F.lit(1) + F.col("_before") + F.col("_i")).cast("int").alias("_j"), "_c")
    return self_slots.unionByName(other_slots)


def smote(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    key: Sequence[str],
    probe: str,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Rows balanced by SMOTE: the input rows plus synthetic minority rows.

    ``key`` identifies a row uniquely; ``probe`` names an integer-valued
    feature, and the other features should be discrete codes. Returns
    ``key..., synthetic, label, features...`` where ``synthetic`` is 0 for input
    rows and 1, 2, ... for the synthetic rows made from the row with that key.
    """
    features = list(features)
    key = list(key)
    spark = rows.sparkSession
    shared_dir(spark)
    base = rows.select(*key, F.lit(0).alias("synthetic"), F.col(label), *[F.col(f).cast("double").alias(f) for f in features])
    sizes = class_sizes(base, label)
    if len(sizes) < 2:
        return base
    minority = min(sizes, key=lambda v: (sizes[v], v))
    n_min = sizes[minority]
    extra_rows = max(sizes.values()) - n_min
    if extra_rows == 0:
        return base
    minor = base.where(F.col(label) == F.lit(minority))
    inv_scale, extent = _scales(base, features, probe)
    needed = min(k, n_min - 1)
    cells = collapse(minor, features, probe, inv_scale).checkpoint()

    each, rest = divmod(extra_rows, n_min)
    ranked, _ = positions(minor.withColumn("_u", hash_uniform(seed, *key)), ["_u", *key], out="_pos")
    per_row = ranked.withColumn("_cnt", F.lit(each) + (F.col("_pos") <= F.lit(rest)).cast("int")).where(F.col("_cnt") > 0)
    made = per_row.select(
        *key, F.array(*[F.col(f) for f in features]).alias("_v"), F.explode(F.sequence(F.lit(1), F.col("_cnt"))).alias("synthetic")
    )
    made = made.join(small(cells.select("_v", "_n")), "_v")

    def out(vec: str):
        return [F.col(vec)[i].alias(f) for i, f in enumerate(features)]

    dense = made.where(F.col("_n") > F.lit(needed)).select(*key, "synthetic", F.lit(minority).alias(label), *out("_v"))
    if needed == 0:
        return base.unionByName(dense)
    slots = neighbour_slots(cells, features, probe, inv_scale, extent, needed).checkpoint()
    sparse = made.where(F.col("_n") <= F.lit(needed)).select(
        *key, "synthetic", F.col("_v").alias("_q"),
        F.floor(hash_uniform(seed + 1, *key, "synthetic") * F.lit(needed)).cast("int").alias("_j"),
        hash_uniform(seed + 2, *key, "synthetic").alias("_u"),
    )
    moved = sparse.join(slots, ["_q", "_j"]).select(
        *key,
        "synthetic",
        F.lit(minority).alias(label),
        F.zip_with("_q", "_c", lambda x, y: x + F.col("_u") * (y - x)).alias("_m"),
    ).select(*key, "synthetic", label, *out("_m"))
    return base.unionByName(dense).unionByName(moved)
