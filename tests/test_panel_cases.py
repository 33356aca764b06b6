"""Hand-computed cases for ingest and the person windows."""

import datetime as dt

from causeway.functions.codes import days_to_months, parse_month
from causeway.operators import ingest
from causeway.operators.ingest import current_person_months, quarantine
from causeway.operators.panel import analysis_panel, with_event_time, with_person_windows
from causeway.sources.survey import PERSON_MONTH_SCHEMA

T0 = dt.datetime(2010, 1, 1)


def row(rec_id, ssuid, swave, srefmon, year, month, birth=None, weight=1.0, rmesr=1, delivered=T0, epppnum=101, source="f1"):
    return (rec_id, ssuid, 2004, epppnum, swave, srefmon, year, month, 6, 2, weight, 30, 40, rmesr, birth, source, delivered)


def frame(spark, rows):
    return spark.createDataFrame(rows, PERSON_MONTH_SCHEMA)


def test_ingest_normalises_dedupes_and_keeps_latest(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [
        row(1, " 123", 1, 1, 2004, 6),
        row(1, " 123", 1, 1, 2004, 6),  # a re-sent copy
        row(2, "000000000123", 1, 1, 2004, 6, rmesr=8, delivered=later),  # a revision of the same person-month
        row(3, "000000000123", 1, 2, 2004, 7, delivered=later),
        row(4, "000000000123", 1, 2, 2004, 7, delivered=later),  # same time, larger rec_id wins
        row(5, "4.5877e+07", 1, 1, 2004, 6),  # unrecoverable id
        row(6, "000000000999", 0, 1, 2004, 6),
        row(7, "000000000999", 1, 5, 2004, 6),
        row(8, "000000000999", 1, 1, 2004, 13),
    ]
    cur = current_person_months(frame(spark, rows)).orderBy("rec_id").collect()
    assert [r["rec_id"] for r in cur] == [2, 4]
    assert all(r["ssuid"] == "000000000123" for r in cur)
    bad = {r["rec_id"]: r["reason"] for r in quarantine(frame(spark, rows)).collect()}
    assert bad == {5: "bad_ssuid", 6: "bad_wave", 7: "bad_refmon", 8: "bad_month"}


def test_input_files_are_not_sorted_before_they_are_dealt_out(spark):
    plan = current_person_months(frame(spark, [row(1, "1", 1, 1, 2001, 1)]))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.rsplit("Exchange hashpartitioning", 1)
    assert "Sort" in above and "Sort" not in below and "Exchange hashpartitioning" not in above


def test_many_rows_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_A_TASK", 10)
    rows = [row(i, str(i), 1, 1, 2001, 1) for i in range(300)]
    assert current_person_months(frame(spark, rows)).rdd.getNumPartitions() == 30  # the session asks for 8


def test_the_panel_is_built_with_one_shuffle_of_all_columns(spark):
    raw = frame(spark, [row(1, "1", 1, 1, 2001, 1)])
    states = spark.createDataFrame([(6, "California")], "state_code int, state_name string")
    starts = spark.createDataFrame([(6, dt.date(2004, 7, 1))], "state_code int, start_date date")
    panel = analysis_panel(current_person_months(raw), states, starts, [6], persons=raw)
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(spanel") == 2  # the rows, and the numbered persons


def test_parse_month_formats(spark):
    df = spark.createDataFrame(
        [("2004-07",), ("2004-7",), ("2004-07-01",), (" 2004-07",), ("",), ("remark, month not confirmed",), ("2004-13",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_month("s")).collect()]
    d = dt.date(2004, 7, 1)
    assert got == [d, d, d, d, None, None, None, None]


def test_person_windows_hand_case(spark):
    rows = [
        # person a: birth seen at 2004-07
        row(1, "000000000001", 1, 1, 2004, 6, "2004-07", 1.0),
        row(2, "000000000001", 1, 2, 2004, 7, "2004-07", 2.5),
        # person b: never seen at the birth; first month after it is +2
        row(3, "000000000002", 1, 1, 2009, 8, "2009-06", 9.0),
        row(4, "000000000002", 2, 1, 2010, 1, "2009-06", 3.5),
        # person c: no birth; two rows in the same calendar month
        row(5, "000000000003", 1, 1, 2005, 1, None, 5.0),
        row(6, "000000000003", 1, 2, 2005, 1, None, 7.0),
    ]
    out = with_person_windows(with_event_time(frame(spark, rows))).orderBy("rec_id").collect()
    assert [r["months"] for r in out] == [1, 2, 1, 2, 1, 2]
    assert [r["birth"] for r in out] == [-1, 0, 2, 7, None, None]
    assert [r["birth_seen"] for r in out] == [1, 1, 0, 0, 0, 0]
    assert [r["ref_month_ns"] for r in out] == [None, None, 2, 2, None, None]
    assert [r["ref_month"] for r in out] == [None, 1, 1, None, None, None]
    assert [r["end_weight"] for r in out] == [2.0, 2.0, 4.0, 4.0, 7.0, 7.0]


def test_event_time_in_units_of_30_days_rounds_down(spark):
    event = dt.date(2010, 1, 31)
    days = [-31, -30, -1, 0, 29, 30, None]
    dates = [(i, None if d is None else event + dt.timedelta(days=d), event) for i, d in enumerate(days)]
    rows = spark.createDataFrame(dates, "i int, time date, event date").select("i", days_to_months("time", "event").alias("n")).orderBy("i").collect()
    assert [r.n for r in rows] == [-2, -1, -1, 0, 0, 1, None]
