"""Connected components of links in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import written


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, component. ``links`` has the long columns a and b.

    Turns the links step by step into stars around the smallest node of each component: first every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones. The steps needed grow with the
    logarithm of the number of nodes; each is written, so a lost executor repeats one step at most.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = written(edges, "links")
    seen = _mark(edges)
    while seen[0]:  # no step without links
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(smaller.union(lowest).distinct(), "links")
        before, seen = seen, _mark(edges)
        if seen == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
