"""Structured Streaming upkeep of the current table and of monthly participation rates.

Delivered extract files land in a folder; a file-source stream reads them with
the declared schema and ``foreachBatch`` upserts each micro-batch into the
stored current table. Progress lives in the checkpoint location, and every
batch is idempotent, so a stopped job restarts without loss or double
counting, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causeway.functions.codes import make_month
from causeway.operators.ingest import valid_records
from causeway.session import shared_dir, small
from causeway.sources.survey import PERSON_MONTH_SCHEMA
from causeway.streaming.store import CurrentStore, matching

# The survey month of a record; all persons of a panel share it.
WAVE_KEY = ["spanel", "swave", "srefmon"]


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw person-month rows of files arriving in ``landing``, in arrival order."""
    return (
        spark.readStream.schema(PERSON_MONTH_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_ingest_stream(spark: SparkSession, landing: str, store: CurrentStore, checkpoint: str, files_per_batch: int = 1) -> None:
    """Consume every file available now, upserting each micro-batch; returns when caught up."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"s{batch_id:08d}")

    query = (
        delivery_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def monthly_counts(current: DataFrame, states: DataFrame) -> DataFrame:
    """Per (date, state): counted rows and those in the labour force. ``current`` has a date."""
    listed = current.join(states, F.col("tfipsst").cast("int") == F.col("_code")).where(F.col("rmesr") != -1)
    return listed.groupBy("date", "state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("rmesr").between(1, 7), 1).otherwise(0)).alias("n_in")
    )


def run_rates_stream(
    spark: SparkSession, landing: str, store: CurrentStore, rates_path: str, state_codes: DataFrame,
    checkpoint: str, files_per_batch: int = 1,
) -> None:
    """Keep monthly participation counts per state up to date.

    After a batch is merged, all months that its waves reach are counted anew from the stored table, as a revision may move a record
    to another month of its wave. Only waves with records in these months are read for that. The counts depend on stored rows alone,
    so a batch replayed after a stop anywhere gives the same result.
    """
    shared_dir(spark)
    states = small(state_codes.select(F.col("state_code").alias("_code"), F.col("state_name").alias("state")))
    month = make_month("rhcalyr", "rhcalmn").alias("date")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"r{batch_id:08d}")
        dated = store.records().select(*WAVE_KEY, month).where(F.col("date").isNotNull()).distinct().checkpoint()
        months = matching(dated, small(valid_records(batch).select(*WAVE_KEY).distinct())).select("date").distinct()
        waves = matching(dated, months).select(*WAVE_KEY).distinct()
        counts = monthly_counts(matching(store.current(waves).select("*", month), small(months)), states)
        # A row without a state for each month, so that a month without counted rows is replaced too.
        counts = counts.unionByName(months, allowMissingColumns=True)
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(rates_path)

    query = (
        delivery_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def rates_table(spark: SparkSession, rates_path: str) -> DataFrame:
    return spark.read.parquet(rates_path).where(F.col("state").isNotNull()).select(
        "date", "state", F.col("n").cast("bigint").alias("n"), F.col("n_in").cast("bigint").alias("n_in"),
        (F.col("n_in") / F.col("n")).alias("rate"),
    )
