"""Person-level panel operators: event time around a birth, observation order, end weight, person ids.

A person is ``(spanel, ssuid, epppnum)``. After ingest a person has at most one
row per ``(swave, srefmon)``, so a person's window never holds more rows than
the survey has reference months; all windows share one shuffle by person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causeway.functions.codes import make_month, months_since, parse_month, round_half_even
from causeway.operators.ingest import PERSON_KEY
from causeway.operators.ranking import global_dense_rank
from causeway.session import small

PANEL_COLUMNS = [
    "rec_id", "person_id", "spanel", "ssuid", "epppnum", "swave", "srefmon", "months", "date",
    "tfipsst", "state", "tage", "eeducate", "esex", "wpfinwgt", "rmesr", "rm_lfp", "birth_date",
    "birth", "birth_seen", "ref_month_ns", "ref_month", "end_date", "end_weight", "post_policy",
    "treated",
]


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``date``, ``birth_date`` and ``birth`` (signed months from the birth to the row's month)."""
    return (
        df.withColumn("date", make_month("rhcalyr", "rhcalmn"))
        .withColumn("birth_date", parse_month("birth_month"))
        .withColumn("birth", months_since("date", "birth_date"))
    )


def with_person_windows(df: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Add the per-person columns, all over one partitioning by person.

    - ``months``: position of the row in (swave, srefmon) order, from 1.
    - ``birth_seen``: 1 if any row of the person is the birth month.
    - ``ref_month_ns``: for persons never seen at the birth, their first month after it.
    - ``ref_month``: 1 on the birth month, or on that first month after it.
    - ``n_months``, ``end_date`` and ``end_weight``: row count, last month, and the
      largest weight in the last month rounded with halves to even.
    """
    person = Window.partitionBy(*key)
    ordered = person.orderBy("swave", "srefmon", "rec_id")
    out = (
        df.withColumn("months", F.row_number().over(ordered).cast("int"))
        .withColumn("birth_seen", F.max(F.when(F.col("birth") == 0, 1).otherwise(0)).over(person).cast("int"))
        .withColumn("_first_after", F.min(F.when(F.col("birth") > 0, F.col("birth"))).over(person))
        .withColumn("ref_month_ns", F.when(F.col("birth_seen") == 0, F.col("_first_after")).cast("int"))
        .withColumn(
            "ref_month",
            F.when(F.col("birth") == 0, 1)
            .when((F.col("birth_seen") == 0) & (F.col("birth") == F.col("ref_month_ns")), 1)
            .cast("int"),
        )
        .withColumn("n_months", F.count(F.lit(1)).over(person))
        .withColumn("end_date", F.max("date").over(person))
        .withColumn(
            "end_weight",
            round_half_even(F.max(F.when(F.col("date") == F.col("end_date"), F.col("wpfinwgt"))).over(person)),
        )
        .drop("_first_after")
    )
    return out


def person_ids(df: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Dense person id from 1 in ascending key order: one row per person."""
    return global_dense_rank(df, key, out="person_id")


def participation_flag(rmesr: str = "rmesr"):
    """Outcome: null for the missing code -1, 1 for labour-force codes 1-7, else 0."""
    c = F.col(rmesr)
    return F.when(c == -1, F.lit(None)).when(c.between(1, 7), 1).otherwise(0).cast("int")


def with_outcome(
    df: DataFrame,
    state_codes: DataFrame,
    policy_calendar: DataFrame,
    treated_codes: Sequence[int],
) -> DataFrame:
    """Add state, exposure and participation; rows without the outcome or without a listed state are dropped.

    A birth on or after the first month of the state's policy start makes the row exposed
    (``post_policy``); ``treated`` is exposure in one of ``treated_codes``. Each row is judged by itself.
    """
    states = small(
        state_codes.select(F.col("state_code").alias("_code"), F.col("state_name").alias("state"))
    )
    starts = small(
        policy_calendar.groupBy(F.col("state_code").alias("_pcode")).agg(
            F.min(F.trunc("start_date", "month")).alias("_start")
        )
    )
    return (
        df.join(states, F.col("tfipsst").cast("int") == F.col("_code"), "left")
        .join(starts, F.col("tfipsst").cast("int") == F.col("_pcode"), "left")
        .withColumn(
            "post_policy",
            F.when(F.col("_start").isNotNull() & (F.col("birth_date") >= F.col("_start")), 1)
            .otherwise(0)
            .cast("int"),
        )
        .withColumn(
            "treated",
            F.when(F.col("tfipsst").isin(*[int(c) for c in treated_codes]) & (F.col("post_policy") == 1), 1)
            .otherwise(0)
            .cast("int"),
        )
        .withColumn("rm_lfp", participation_flag())
        .where(F.col("rm_lfp").isNotNull() & F.col("state").isNotNull())
    )


def analysis_panel(
    current: DataFrame,
    state_codes: DataFrame,
    policy_calendar: DataFrame,
    treated_codes: Sequence[int],
    persons: DataFrame | None = None,
) -> DataFrame:
    """Turn current person-months into the analysis panel.

    Every column that looks at a person's other rows is derived before rows are dropped. ``persons`` has the keys of all
    persons in ``current``, repeated or not; it saves computing ``current`` twice.
    """
    derived = with_person_windows(with_event_time(current))
    panel = with_outcome(derived.join(person_ids(current if persons is None else persons), list(PERSON_KEY)), state_codes, policy_calendar, treated_codes)
    return panel.select(*PANEL_COLUMNS)


def person_summary(current: DataFrame, key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """One row per person: id, key, month count, last month and the rounded weight in it."""
    derived = with_person_windows(with_event_time(current), key)
    per_person = derived.select(*key, "n_months", "end_date", "end_weight").dropDuplicates(list(key))
    return per_person.join(person_ids(derived, key), list(key)).select(
        "person_id", *key, "n_months", "end_date", "end_weight"
    )
