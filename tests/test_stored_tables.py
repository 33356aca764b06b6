"""The stored current table and what is derived from it, batch by batch. All rows are made up for these tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from causeway.operators.ingest import current_person_months
from causeway.operators.panel import PANEL_COLUMNS, analysis_panel
from causeway.sources.survey import PERSON_MONTH_SCHEMA, SurveyTables
from causeway.streaming import batches, store
from causeway.streaming.stream import rates_table, run_rates_stream

T0 = dt.datetime(2010, 1, 1)


def record(rec_id, person, month, rmesr=1, day=0):
    """The first record of a person in California; a later day makes it a revision."""
    delivered = T0 + dt.timedelta(days=day)
    return (rec_id, f"{person:012d}", 2004, 101, 1, 1, 2004, month, 6, 2, 1.0, 30, 40, rmesr, "2004-07", "f1", delivered)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def files_in(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_parts_cut_short_or_written_twice_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "PARTS", 2)
    deliveries = [[record(1, 1, 6), record(2, 2, 6)], [record(3, 1, 7, day=5)], [record(4, 3, 6)], [record(5, 2, 8, day=1)]]
    kept = store.CurrentStore(spark, str(tmp_path / "current"))
    assert kept.current().count() == 0
    for i, rows in enumerate(deliveries):
        batch = spark.createDataFrame(rows, PERSON_MONTH_SCHEMA)
        kept.merge(batch, f"b{i}")
        os.remove(f"{kept.table.append(batch, 'batch').inputFiles()[0].removeprefix('file://').rsplit('/', 1)[0]}/_SUCCESS")
        kept.merge(batch, f"b{i}")
    everything = spark.createDataFrame(sum(deliveries, []), PERSON_MONTH_SCHEMA)
    assert rows_of(kept.current()) == rows_of(current_person_months(everything).select(*kept.current().columns))
    assert len(kept.table.parts()) <= 2


def test_a_batch_of_one_person_adds_only_that_person(spark, data_root, tmp_path):
    tables = SurveyTables(spark, str(data_root / "sf0.001"))
    kept = store.CurrentStore(spark, str(tmp_path / "current"))
    panel = store.PartTable(spark, str(tmp_path / "panel"))
    first = [record(i, i, 6) for i in range(1, 9)]
    revision = [record(20, 3, 6, rmesr=-1, day=9)]  # its outcome is missing, so the person leaves the panel
    before = {}
    for rows in (first, revision):
        before = files_in(tmp_path)
        persons = kept.merge(spark.createDataFrame(rows, PERSON_MONTH_SCHEMA), f"b{len(rows)}")
        batches.refresh_panel(kept, panel, persons, tables, [6])
    after = files_in(tmp_path)
    assert before and all(after[name] == changed for name, changed in before.items())
    assert spark.read.parquet(panel.parts()[-1]).select("ssuid").distinct().count() == 1
    current = current_person_months(spark.createDataFrame(first + revision, PERSON_MONTH_SCHEMA))
    rebuilt = analysis_panel(current, tables.state_codes(), tables.policy_calendar(), [6]).select(*PANEL_COLUMNS)
    assert rows_of(batches.refreshed_panel(kept, panel)) == rows_of(rebuilt) and rebuilt.count() == 7


def test_a_revision_to_another_month_is_counted_there_only(spark, data_root, tmp_path):
    kept = store.CurrentStore(spark, str(tmp_path / "current"))
    states = SurveyTables(spark, str(data_root / "sf0.001")).state_codes()
    for i, rows in enumerate([[record(1, 1, 6), record(2, 2, 6)], [record(3, 1, 7, day=5)]]):
        spark.createDataFrame(rows, PERSON_MONTH_SCHEMA).write.parquet(str(tmp_path / "landing" / str(i)))
        run_rates_stream(spark, str(tmp_path / "landing/*/*.parquet"), kept, str(tmp_path / "rates"), states, str(tmp_path / "progress"), 100)
    got = {(r.date.month, r.n) for r in rates_table(spark, str(tmp_path / "rates")).select(F.to_date("date").alias("date"), "n").collect()}
    assert got == {(6, 1), (7, 1)}


def test_only_months_that_a_batch_reaches_are_counted_anew(spark, data_root, tmp_path):
    kept = store.CurrentStore(spark, str(tmp_path / "current"))
    states = SurveyTables(spark, str(data_root / "sf0.001")).state_codes()
    later = record(3, 1, 10)
    later = (*later[:4], 2, *later[5:])  # the next wave of person 1
    before = {}
    for i, rows in enumerate([[record(1, 1, 6), record(2, 2, 6)], [later]]):
        before = files_in(tmp_path / "rates")
        spark.createDataFrame(rows, PERSON_MONTH_SCHEMA).write.parquet(str(tmp_path / "landing" / str(i)))
        run_rates_stream(spark, str(tmp_path / "landing/*/*.parquet"), kept, str(tmp_path / "rates"), states, str(tmp_path / "progress"), 100)
    after = files_in(tmp_path / "rates")
    counted = [name for name in before if "date=" in name]
    assert counted and all(after.get(name) == before[name] for name in counted)
    assert {(r.date.month, r.n) for r in rates_table(spark, str(tmp_path / "rates")).collect()} == {(6, 2), (10, 1)}


def test_records_of_some_persons_are_found_without_a_join_of_all(spark, tmp_path):
    kept = store.CurrentStore(spark, str(tmp_path / "current"))
    kept.merge(spark.createDataFrame([record(1, 1, 6), record(2, 2, 6), record(3, 1, 7, day=5)], PERSON_MONTH_SCHEMA), "b0")
    persons = spark.createDataFrame([(2004, f"{1:012d}", 101)], "spanel long, ssuid string, epppnum long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = kept.current_of(persons)
        assert [r.rec_id for r in found.collect()] == [3]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
