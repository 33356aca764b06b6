"""The event study and the vintages: dummy regressions by cell, undetermined years, and records by validity."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from causeway.operators.cell_regression import fit_cells, solve_determined
from causeway.operators.ingest import current_person_months
from causeway.operators.linear import cluster_vcov, ols
from causeway.operators.moments import column_term, dummy_terms, intercept
from causeway.plans import cohorts, regression
from causeway.plans.study import panel_table
from tests.test_panel_cases import T0, frame, row


def test_cells_give_the_fit_and_errors_of_rows(spark):
    draw = np.random.default_rng(6)
    data = pd.DataFrame({"g": draw.integers(0, 60, 900), "s": draw.integers(0, 3, 900), "d": draw.integers(0, 2, 900)})
    data["y"] = (draw.random(900) < 0.3 + 0.1 * data["s"] + 0.2 * data["d"]).astype(float)
    df = spark.createDataFrame(data)
    terms = [intercept(), *dummy_terms("s", [1, 2]), column_term("d")]
    fit = ols(df, "y", terms)[()]
    errors = np.sqrt(np.diag(cluster_vcov(df, fit, "y", "g")[0]))
    sums = df.groupBy(F.lit(7).alias("by"), "g", "s", "d").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"))
    got = fit_cells(sums, ["s", "d"], "g", lambda c: np.column_stack([np.ones(len(c)), c["s"] == 1, c["s"] == 2, c["d"]]).astype(float), "by")[7]
    assert np.allclose(got.beta, fit.beta) and np.allclose(got.std_error, errors)
    assert (got.n, got.clusters, got.rank) == (900, 60, 4)


def test_only_undetermined_coefficients_are_reported():
    # The last two columns are the same, the second is free of them.
    x = np.array([[1, 0, 0, 0], [1, 1, 0, 0], [1, 0, 1, 1], [1, 1, 1, 1.0]])
    beta, _, determined = solve_determined(x, np.full(4, 5.0), 5 * np.array([0.1, 0.3, 0.6, 0.8]))
    assert determined.tolist() == [True, True, False, False] and beta[:2] == pytest.approx([0.1, 0.2])


def test_event_design_with_an_undetermined_year():
    # Births of 2012 all lie in one cohort of one state, so the year and the cohort can't be told apart.
    cells = pd.DataFrame([("A", 2008, -1), ("A", 2009, 0), ("B", 2008, None), ("B", 2009, None), ("A", 2012, 3)], columns=["state", "birth_year", "k"])
    x = cohorts.event_design(cells)
    assert x.shape == (5, 6)
    determined = solve_determined(x, np.ones(5), np.array([0.5, 0.7, 0.4, 0.5, 0.9]))[2]
    assert determined[-2:].tolist() == [True, False]


def test_event_study_on_the_study_tables(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = {r.k: r for r in cohorts.policy_event_study(spark, folder).collect()}
    exposed = panel_table(spark, folder).where("post_policy = 1").count()
    assert rows[-1].estimate == 0 and rows[-1].std_error is None
    assert sum(r.n_obs for k, r in rows.items() if k >= 0) == exposed
    assert all((r.estimate is None) == (r.ci_low is None) for k, r in rows.items() if k != -1)


def test_records_are_valid_until_the_year_of_their_revision(spark):
    at = [dt.datetime(year, 6, 1) for year in (2010, 2012, 2012, 2015)]
    rows = [row(i + 1, "000000000123", 1, 1, 2004, 6, delivered=d) for i, d in enumerate(at)]
    rows += [rows[0], row(9, "bad", 1, 1, 2004, 6, delivered=T0)]
    got = cohorts.records_by_validity(frame(spark, rows), cohorts.delivery_year(spark)).select("rec_id", "since", "until").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2010, 2011), (3, 2012, 2014), (4, 2015, None)]


def test_last_vintage_is_the_main_estimate(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = cohorts.effect_by_data_vintage(spark, folder).orderBy("vintage").collect()
    main = {r.term: r for r in regression.did_participation_effect(spark, folder).collect()}["treated"]
    last = rows[-1]
    assert (last.estimate, last.std_error) == pytest.approx((main.estimate, main.std_error)) and last.n_obs == main.n_obs
    assert last.n_persons == main.n_clusters and rows[0].revised_rows == 0
    assert [r.vintage for r in rows] == list(range(rows[0].vintage, last.vintage + 1))
    assert all(a.current_rows <= b.current_rows for a, b in zip(rows, rows[1:]))
    # One vintage in between, from the deliveries up to then alone.
    middle = rows[len(rows) // 2]
    raw = spark.read.parquet(f"{folder}/person_months.parquet").where(F.col("delivered_at") < F.lit(f"{middle.vintage + 1}-01-01"))
    assert current_person_months(raw).count() == middle.current_rows
