"""The policy effect by birth cohort, and as earlier states of the data would have shown it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.functions.codes import months_since
from causeway.functions.normal import Z_975
from causeway.operators.cell_regression import fit_cells
from causeway.operators.ingest import PERSON_KEY, PERSON_MONTH_KEY, with_reason
from causeway.operators.linear import small_frame
from causeway.operators.panel import with_event_time, with_outcome
from causeway.plans.study import _memo, panel_table, tables, treated_codes
from causeway.session import collect_small, small


def _dummies(values: pd.Series, skip: object = None) -> np.ndarray:
    """A 0/1 column for each value in sorted order, but for ``skip`` (the first value if not given)."""
    levels = sorted(values.dropna().unique())
    levels = [v for v in levels if v != (levels[0] if skip is None else skip)]
    return (values.to_numpy()[:, None] == np.array(levels, object)[None, :]).astype(float).reshape(len(values), -1)


def _finite(value: float) -> float | None:
    return float(value) if np.isfinite(value) else None


# ---------------------------------------------------------------- event study

BEFORE_POLICY = -1  # cohort that the others are compared with
EVENT_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in ("estimate", "std_error", "ci_low", "ci_high")],
    *[T.StructField(c, T.LongType()) for c in ("n_obs", "n_persons")],
])


def event_design(cells: pd.DataFrame) -> np.ndarray:
    """Intercept, states, birth years, and last the cohorts other than the one before the policy."""
    return np.column_stack([np.ones(len(cells)), _dummies(cells["state"]), _dummies(cells["birth_year"]), _dummies(cells["k"], BEFORE_POLICY)])


def policy_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation by years between policy start and birth, compared with births in the year before the policy."""
    calendar = tables(spark, data_dir).policy_calendar()
    starts = small(calendar.groupBy(F.col("state_code").alias("_code")).agg(F.min(F.trunc("start_date", "month")).alias("_start")))
    rows = panel_table(spark, data_dir).where(F.col("birth_date").isNotNull()).join(starts, F.col("tfipsst").cast("int") == F.col("_code"), "left")
    k = F.floor(months_since("birth_date", "_start") / 12).cast("int")

    def sums() -> DataFrame:
        keys = [F.lit(0).alias("fit"), "person_id", "state", F.year("birth_date").alias("birth_year"), k.alias("k")]
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("rm_lfp").cast("double").alias("total"))

    cohorts = _memo(spark, data_dir, "cohort_sums", sums)
    fit = fit_cells(cohorts, ["state", "birth_year", "k"], "person_id", event_design, "fit").get(0)
    counts = collect_small(cohorts.where("k is not null").groupBy("k").agg(F.sum("n").alias("n_obs"), F.countDistinct("person_id").alias("n_persons")))
    others = sorted(r["k"] for r in counts if r["k"] != BEFORE_POLICY)
    out = []
    for r in counts:
        row = {"k": r["k"], "n_obs": r["n_obs"], "n_persons": r["n_persons"]}
        if r["k"] == BEFORE_POLICY:
            row["estimate"] = 0.0
        else:
            place = len(fit.beta) - len(others) + others.index(r["k"])
            row["estimate"], row["std_error"] = _finite(fit.beta[place]), _finite(fit.std_error[place])
            if None not in (row["estimate"], row["std_error"]):
                row["ci_low"], row["ci_high"] = (row["estimate"] + sign * Z_975 * row["std_error"] for sign in (-1, 1))
        out.append(row)
    return small_frame(spark, out, EVENT_SCHEMA)


# ---------------------------------------------------------------- vintages

VINTAGE_SCHEMA = T.StructType([
    T.StructField("vintage", T.IntegerType()),
    *[T.StructField(c, T.LongType()) for c in ("current_rows", "revised_rows", "n_obs", "n_persons")],
    *[T.StructField(c, T.DoubleType()) for c in ("rate", "estimate", "std_error")],
])


def delivery_year(spark: SparkSession) -> Column:
    """Calendar year (UTC) of delivered_at."""
    return F.year(F.to_utc_timestamp("delivered_at", spark.conf.get("spark.sql.session.timeZone")))


def records_by_validity(raw: DataFrame, year: Column) -> DataFrame:
    """Valid records with the years at whose end they were the latest of their person-month: ``since`` to ``until``.

    ``until`` is null for the latest record of all, and records replaced within their year are left out. One ordering of the revisions
    serves all vintages.
    """
    order = Window.partitionBy(*PERSON_MONTH_KEY).orderBy("delivered_at", "rec_id")
    valid = with_reason(raw).where(F.col("reason").isNull()).withColumn("since", year)
    return valid.withColumn("until", F.lead("since").over(order) - 1).where(F.col("until").isNull() | (F.col("until") >= F.col("since")))


def exposure_design(cells: pd.DataFrame) -> np.ndarray:
    """Intercept, states, and last the exposure."""
    return np.column_stack([np.ones(len(cells)), _dummies(cells["state"]), cells["treated"].to_numpy(float)])


def effect_by_data_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main estimate on the data as they stood at each year's end, with how many rows were there and were revised."""
    source, year = tables(spark, data_dir), delivery_year(spark)
    span = source.person_months().agg(F.min(year).alias("first"), F.max(year).alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], VINTAGE_SCHEMA)
    years = range(span["first"], span["last"] + 1)
    records = _memo(spark, data_dir, "records_by_validity", lambda: records_by_validity(source.person_months(), year))
    new = {r["since"]: r["count"] for r in collect_small(records.groupBy("since").count())}
    replaced = {r["until"] + 1: r["count"] for r in collect_small(records.where("until is not null").groupBy("until").count())}

    def sums() -> DataFrame:
        rows = with_outcome(with_event_time(records), source.state_codes(), source.policy_calendar(), treated_codes(spark, data_dir))
        person = F.struct(*PERSON_KEY).alias("person")
        spells = rows.groupBy(person, "state", "treated", "since", "until").agg(F.count(F.lit(1)).alias("n"), F.sum("rm_lfp").alias("total"))
        seen = F.explode(F.sequence("since", F.coalesce("until", F.lit(years[-1])))).alias("vintage")
        return spells.select("person", "state", "treated", "n", "total", seen).groupBy("vintage", "person", "state", "treated").agg(
            F.sum("n").alias("n"), F.sum("total").cast("double").alias("total")
        )

    by_person = _memo(spark, data_dir, "vintage_sums", sums)
    fits = fit_cells(by_person, ["state", "treated"], "person", exposure_design, "vintage")
    positive = {r["vintage"]: r["total"] for r in collect_small(by_person.groupBy("vintage").agg(F.sum("total").alias("total")))}
    out, current = [], 0
    for vintage in years:
        current += new.get(vintage, 0) - replaced.get(vintage, 0)
        row = {"vintage": vintage, "current_rows": current, "revised_rows": replaced.get(vintage, 0), "n_obs": 0, "n_persons": 0}
        if fit := fits.get(vintage):
            row |= {"n_obs": fit.n, "n_persons": fit.clusters, "rate": positive[vintage] / fit.n}
            row |= {"estimate": _finite(fit.beta[-1]), "std_error": _finite(fit.std_error[-1])}
        out.append(row)
    return small_frame(spark, out, VINTAGE_SCHEMA)
