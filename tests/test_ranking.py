"""Distributed ranks stay exact when the input spans many large partitions."""

from pyspark.sql import functions as F

from causeway.functions.randomness import hash_uniform
from causeway.operators.ranking import exact_quantiles, positions
from causeway.operators.resample import exact_split


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 200_000, numPartitions=6).withColumn("_u", hash_uniform(3, "id"))
    ranked, sizes = positions(df, ["_u", "id"], out="pos")
    got = ranked.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(got) == (200_000, 200_000, 1, 200_000)
    assert sizes.first()["n"] == 200_000
    # Positions follow the order: the row at position p has the p-th smallest key.
    order = [r["id"] for r in df.orderBy("_u", "id").limit(50).collect()]
    first = [r["id"] for r in ranked.where(F.col("pos") <= 50).orderBy("pos").collect()]
    assert first == order


def test_grouped_positions_with_a_hot_group(spark):
    # One group holds a third of the rows.
    df = spark.range(0, 90_000, numPartitions=5).withColumn("g", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50))
    ranked, sizes = positions(df, ["id"], by=["g"], out="pos")
    bad = ranked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("pos").alias("d"), F.max("pos").alias("m"))
    assert bad.where((F.col("n") != F.col("d")) | (F.col("n") != F.col("m"))).count() == 0
    want = sum(1 for i in range(90_000) if i % 3 == 0 or i % 50 == 0)
    assert {r["g"]: r["n"] for r in sizes.collect()}[0] == want


def test_exact_split_size(spark):
    df = spark.range(0, 123_457, numPartitions=7)
    split = exact_split(df, 0.3, 11, ["id"])
    assert split.where(F.col("is_test") == 1).count() == round(123_457 * 0.3)


def test_exact_quantiles_against_numpy(spark):
    import numpy as np

    vals = [float((i * 7919) % 1000) / 7.0 for i in range(5_000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(4)
    got = {r["q"]: r["value"] for r in exact_quantiles(df, "v", [0.0, 0.1, 0.5, 0.99, 1.0]).collect()}
    for q, v in got.items():
        assert abs(v - float(np.quantile(vals, q))) < 1e-9
