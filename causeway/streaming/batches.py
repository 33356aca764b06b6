"""Batch upkeep: merge delivery batches into the current table and refresh the analysis panel incrementally."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causeway.operators.ingest import PERSON_KEY
from causeway.operators.panel import PANEL_COLUMNS, participation_flag, person_ids, with_event_time, with_person_windows
from causeway.session import small
from causeway.sources.survey import SurveyTables
from causeway.streaming.store import PARTS, CurrentStore, PartTable, store_for, stored_path


def delivery_cuts(raw: DataFrame, n_batches: int) -> list[dt.datetime]:
    """Batch boundaries on ``delivered_at`` at approximate quantiles (a default when none are given)."""
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = raw.agg(F.percentile_approx(F.col("delivered_at").cast("double"), probs, 1000)).first()[0] or []
    return [dt.datetime.fromtimestamp(c, dt.timezone.utc).replace(tzinfo=None) for c in sorted(set(cuts))]


def batch_filters(cuts: Sequence[dt.datetime]) -> list:
    """Predicates selecting the batches ``[cut_i, cut_{i+1})``; the first and last are open-ended."""
    edges = [None, *cuts, None]
    preds = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        p = F.lit(True)
        if lo is not None:
            p = p & (F.col("delivered_at") >= F.lit(lo))
        if hi is not None:
            p = p & (F.col("delivered_at") < F.lit(hi))
        preds.append(p)
    return preds


def merge_batches(spark: SparkSession, raw: DataFrame, store: CurrentStore, cuts: Sequence[dt.datetime], order=None) -> CurrentStore:
    """Merge the batches of ``raw`` cut at ``cuts`` into ``store``, in the given order of batch indices."""
    preds = batch_filters(cuts)
    for i in order if order is not None else range(len(preds)):
        store.merge(raw.where(preds[i]), f"b{i:04d}")
    return store


def merge_late_deliveries(spark: SparkSession, data_dir: str, n_batches: int = 8, cuts: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Current table after merging delivery batches cut by ``delivered_at`` into a stored table."""
    raw = SurveyTables(spark, data_dir).person_months()
    cuts = list(cuts) if cuts is not None else delivery_cuts(raw, n_batches)
    store = merge_batches(spark, raw, store_for(spark, "merged_current", data_dir), cuts)
    return store.current()


# ---------------------------------------------------------------- incremental panel


def _panel_core(current: DataFrame, state_codes: DataFrame, policy_calendar: DataFrame, treated: Sequence[int]) -> DataFrame:
    """Panel rows without ``person_id``: every per-person column, lookups, exposure, outcome."""
    derived = with_person_windows(with_event_time(current))
    states = small(state_codes.select(F.col("state_code").alias("_code"), F.col("state_name").alias("state")))
    starts = small(policy_calendar.groupBy(F.col("state_code").alias("_pcode")).agg(F.min(F.trunc("start_date", "month")).alias("_start")))
    return (
        derived.join(states, F.col("tfipsst").cast("int") == F.col("_code"), "left")
        .join(starts, F.col("tfipsst").cast("int") == F.col("_pcode"), "left")
        .withColumn("post_policy", F.when(F.col("_start").isNotNull() & (F.col("birth_date") >= F.col("_start")), 1).otherwise(0).cast("int"))
        .withColumn("treated", F.when(F.col("tfipsst").isin(*treated) & (F.col("post_policy") == 1), 1).otherwise(0).cast("int"))
        .withColumn("rm_lfp", participation_flag())
        .where(F.col("rm_lfp").isNotNull() & F.col("state").isNotNull())
        .select(*[c for c in PANEL_COLUMNS if c != "person_id"])
    )


def refresh_panel(store: CurrentStore, panel: PartTable, persons: DataFrame, tables: SurveyTables, treated: Sequence[int]) -> None:
    """Add the panel rows of ``persons`` anew as a part of the stored panel; other persons' rows aren't touched."""
    core = _panel_core(store.current_of(persons), tables.state_codes(), tables.policy_calendar(), treated)
    # A row without an outcome for each person, so that one whose last panel row has gone is replaced too.
    panel.append(core.unionByName(persons, allowMissingColumns=True))
    if len(panel.parts()) > PARTS:
        panel.append(_latest_rows(panel).drop("part"), "full")


def _latest_rows(panel: PartTable) -> DataFrame:
    """Each person's panel rows from the last part that has the person."""
    last = F.max("part").over(Window.partitionBy(*PERSON_KEY))
    return panel.read().withColumn("_last", last).where("part = _last and rm_lfp is not null").drop("_last")


def refreshed_panel(store: CurrentStore, panel: PartTable) -> DataFrame:
    """The stored panel with person ids recomputed over all current persons (ids of others may shift)."""
    # Superseded records belong to the same persons, so there is no need to find the current ones.
    return _latest_rows(panel).join(person_ids(store.records()), list(PERSON_KEY)).select(*PANEL_COLUMNS)


def incremental_panel_refresh(spark: SparkSession, data_dir: str, n_batches: int = 8) -> DataFrame:
    """Analysis panel kept up to date batch by batch; after the last batch it equals a full rebuild."""
    from causeway.plans.study import treated_codes

    tables = SurveyTables(spark, data_dir)
    raw = tables.person_months()
    treated = treated_codes(spark, data_dir)
    store = store_for(spark, "refresh_current", data_dir)
    panel = PartTable(spark, stored_path(spark, "refresh_panel_core", data_dir))
    for i, pred in enumerate(batch_filters(delivery_cuts(raw, n_batches))):
        persons = store.merge(raw.where(pred), f"b{i:04d}")
        refresh_panel(store, panel, persons, tables, treated)
    return refreshed_panel(store, panel)
