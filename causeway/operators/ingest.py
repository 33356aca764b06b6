"""Validation, de-duplication and latest-revision selection of person-month deliveries.

A person-month is ``(spanel, ssuid, epppnum, swave, srefmon)``. Re-sent rows
repeat their ``rec_id`` (rows equal in ``rec_id`` are copies); a revision is a
new ``rec_id`` for the same person-month with a later ``delivered_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causeway.functions.codes import is_digit_id, normalise_ssuid
from causeway.sources.survey import PERSON_MONTH_COLUMNS

PERSON_KEY = ["spanel", "ssuid", "epppnum"]
PERSON_MONTH_KEY = ["spanel", "ssuid", "epppnum", "swave", "srefmon"]

# Rows that a task sorts at a time, of about 200 bytes each.
ROWS_A_TASK = 250_000

# Validation rules, checked in this order; a row is reported with the first it breaks.
RULES = ("bad_ssuid", "bad_wave", "bad_refmon", "bad_month")


def rule_violation() -> Column:
    """Name of the first broken rule for a row whose ``ssuid`` is already normalised, else null."""
    return (
        F.when(~is_digit_id("ssuid"), F.lit("bad_ssuid"))
        .when(F.coalesce(F.col("swave") < 1, F.lit(True)), F.lit("bad_wave"))
        .when(~F.coalesce(F.col("srefmon").between(1, 4), F.lit(False)), F.lit("bad_refmon"))
        .when(~F.coalesce(F.col("rhcalmn").between(1, 12), F.lit(False)), F.lit("bad_month"))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Normalise ``ssuid`` and attach ``reason``: the first broken rule, or null for a valid row."""
    return raw.withColumn("ssuid", normalise_ssuid("ssuid")).withColumn("reason", rule_violation())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``rec_id``; re-sent copies are identical, so any copy will do."""
    return df.dropDuplicates(["rec_id"])


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct invalid rows with the first rule each breaks: ``rec_id, source_file, reason``."""
    checked = with_reason(raw)
    return distinct_records(checked.where(F.col("reason").isNotNull())).select(
        "rec_id", "source_file", "reason"
    )


def dealt_by_person(df: DataFrame, rows: int, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Deal rows out by person, to so many tasks that each sorts a bounded number of them. ``df`` has ``rows`` rows at most.

    What is then computed by person, or by person and month, needs no further shuffle.
    """
    tasks = -(-rows // ROWS_A_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*key)  # few rows may share a task
    return df.repartition(tasks, *key)


def latest_per_key(df: DataFrame, rows: int, key=PERSON_MONTH_KEY) -> DataFrame:
    """Keep, per key, the record with the latest ``delivered_at``; ties go to the larger ``rec_id``. ``df`` has ``rows`` rows at most.

    Rows are dealt out by person first. Otherwise Spark sorts each input file to drop losing rows before the shuffle
    (a partial window group limit); few rows lose, and that sort takes memory and disk in proportion to the file.
    """
    w = Window.partitionBy(*key).orderBy(F.col("delivered_at").desc(), F.col("rec_id").desc())
    return dealt_by_person(df, rows).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def valid_records(raw: DataFrame) -> DataFrame:
    """Delivered rows that break no rule, with normalised ids."""
    return with_reason(raw).where(F.col("reason").isNull()).select(*PERSON_MONTH_COLUMNS)


def current_person_months(raw: DataFrame) -> DataFrame:
    """The current person-month table: valid rows, normalised ids, latest revision per person-month.

    The result depends only on the set of delivered rows, not on their order
    or on how they were split into files.
    """
    return latest_per_key(valid_records(raw), raw.count())


def delivery_quality(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Per source file: rows, re-sent rows, records, superseded and invalid records, month and delivery span."""
    from causeway.functions.codes import make_month

    checked = with_reason(raw).withColumn("_month", make_month("rhcalyr", "rhcalmn"))
    per_file = checked.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.countDistinct("rec_id").alias("records"),
        F.min("_month").alias("first_month"),
        F.max("_month").alias("last_month"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )
    distinct_rows = distinct_records(checked)
    kept = current.select("rec_id").withColumn("_current", F.lit(1))
    flagged = distinct_rows.join(kept, "rec_id", "left").groupBy("source_file").agg(
        F.count("*").alias("_distinct"),
        F.sum(F.when(F.col("reason").isNull() & F.col("_current").isNull(), 1).otherwise(0)).alias(
            "superseded"
        ),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("invalid"),
    )
    return per_file.join(flagged, "source_file").select(
        "source_file",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("resent_rows"),
        "records",
        F.col("superseded").cast("bigint").alias("superseded"),
        F.col("invalid").cast("bigint").alias("invalid"),
        "first_month",
        "last_month",
        "first_delivered",
        "last_delivered",
    )
