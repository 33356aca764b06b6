"""Hierarchical weighted hashing: documents descend a tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight``, where ``u`` is a hash of the document's key and the child's
name; the smallest draw wins, so a child gets a share of documents in proportion to its weight. A draw depends
on nothing but the key, the child and its weight. Changing a weight therefore moves documents only into or out
of the subtree whose weight changed, and a shard that opens a region of its own takes documents only into itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causeway.llm.steps import groups_for

SLOTS_PER_BLOCK = 250_000


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def layout(shards: int, regions: int = 4, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """Shards 0.. laid out over full regions; every shard beyond those opens a region of its own."""
    per_region = racks * per_rack
    full = regions * per_region
    inside = [Shard(s // per_region, s // per_rack % racks, s) for s in range(min(shards, full))]
    return inside + [Shard(regions + s - full, 0, s) for s in range(full, shards)]


def _winner(key: list[str], children: Column) -> Column:
    """The child with the smallest weighted draw, of an array of (name, child, weight)."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*map(F.col, key), child["name"]), 11)
        u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.ln(u) / child["weight"]).alias("draw"), child["child"].alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def place(df: DataFrame, key: list[str], shards: list[Shard], into: str) -> DataFrame:
    """Add the column ``into`` with the shard of each row. Weights must be positive; a null key is a key like any other."""
    tree: dict[str, dict[str, tuple[int, float]]] = {}
    for s in shards:
        if s.weight <= 0:
            raise ValueError(f"shard {s.shard} needs a positive weight")
        path = [("", s.region), (f"{s.region}", s.rack), (f"{s.region}/{s.rack}", s.shard)]
        for parent, child in path:
            own = tree.setdefault(parent, {})
            name = f"{parent}/{child}"
            own[name] = (child, own.get(name, (child, 0.0))[1] + s.weight)

    def children(own: dict[str, tuple[int, float]]) -> Column:
        return F.array(*(F.struct(F.lit(n).alias("name"), F.lit(c).alias("child"), F.lit(w).alias("weight")) for n, (c, w) in own.items()))

    below = F.create_map(*(x for parent, own in tree.items() for x in (F.lit(parent), children(own))))
    region, rack = f"{into}__region", f"{into}__rack"
    return (
        df.withColumn(region, _winner(key, below[F.lit("")]).cast("string"))
        .withColumn(rack, F.concat_ws("/", region, _winner(key, below[F.col(region)])))
        .withColumn(into, _winner(key, below[F.col(rack)]))
        .drop(region, rack)
    )


def number_rows(df: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no task more than a block of a group.

    Rows of a group are dealt into blocks by a hash of ``order``; counts per block give each block its first number.
    """
    blocks = groups_for(df.count(), SLOTS_PER_BLOCK)
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order, F.lit("block")), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.join(first, [group, "_block"])
        .withColumn(into, F.col("_first") + F.row_number().over(within) - 1)
        .drop("_block", "_first")
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard of every document by its id, its place in the shard, and its shard if one more were added.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law, shard, slot, grown_shard. A null text counts
    as empty; rows that repeat an id go to the same shard and each get a slot of their own; a null id is placed
    like any other; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = place(place(sized, ["doc_id"], layout(shards), "shard"), ["doc_id"], layout(shards + 1), "grown_shard")
    numbered = number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
