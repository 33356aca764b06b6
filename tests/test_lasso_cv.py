"""Cross-validated lasso from block moments, and the features it is fitted on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from causeway.operators.impute import fill_with_means
from causeway.operators.lasso import cross_validated_lasso
from causeway.plans import outcomes
from causeway.plans.study import panel_table


def plain_lasso(x, y, alpha, passes=4000):
    """Coordinate descent on the rows themselves."""
    xc, yc = x - x.mean(axis=0), y - y.mean()
    b, squares = np.zeros(x.shape[1]), (xc**2).mean(axis=0)
    for _ in range(passes):
        old = b.copy()
        for j in range(len(b)):
            if squares[j] > 0:
                rho = (xc[:, j] * (yc - xc @ b)).mean() + squares[j] * b[j]
                b[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / squares[j]
        if np.abs(b - old).max() < 1e-13:
            break
    return y.mean() - x.mean(axis=0) @ b, b


def expected(x, y, steps, folds=3):
    top = np.abs(((x - x.mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)).max()
    parts = np.array_split(np.arange(len(y)), folds)
    rows = []
    for k in range(steps):
        alpha = top * 10 ** (-3 * k / (steps - 1))
        errors = []
        for part in parts:
            rest = np.setdiff1d(np.arange(len(y)), part)
            a, b = plain_lasso(x[rest], y[rest], alpha)
            errors.append(((y[part] - a - x[part] @ b) ** 2).mean())
        a, b = plain_lasso(x, y, alpha)
        rows.append([alpha, np.mean(errors), a, *b])
    return np.array(rows)


def _blocks(spark, x, y):
    rows = [(i, *map(float, a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    names = [f"x{j}" for j in range(x.shape[1])]
    df = spark.createDataFrame(rows, ["at", *names, "y"]).repartition(5)
    return outcomes.ordered_blocks(df, ["at"], names, "y", 3)


def test_all_steps_match_a_plain_lasso(spark):
    draw = np.random.default_rng(4)
    x = np.column_stack([draw.integers(20, 45, 200), draw.integers(31, 47, 200), draw.integers(0, 2, 200)]).astype(float)
    y = (0.02 * x[:, 0] + 0.2 * x[:, 2] + draw.normal(size=200) > 0.8).astype(float)
    curve, want = cross_validated_lasso(_blocks(spark, x, y)), expected(x, y, 100)
    got = np.column_stack([curve.alphas, curve.mean_mse, curve.intercepts, curve.coefficients])
    assert np.allclose(got, want, rtol=1e-7, atol=1e-9)
    assert curve.best == int(np.argmin(want[:, 1])) and not curve.coefficients[0].any()


def test_ties_and_no_relation(spark):
    # A constant feature has no relation with anything.
    x, y = np.array([[1.0], [1.0], [1.0], [1.0]]), np.array([0.0, 1.0, 1.0, 0.0])
    assert cross_validated_lasso(_blocks(spark, x, y)) is None
    assert cross_validated_lasso([]) is None
    curve = cross_validated_lasso(_blocks(spark, np.array([[0.0], [1.0], [2.0], [3.0]]), np.array([0.0, 1.0, 0.0, 1.0])), steps=4)
    assert curve.best == int(np.flatnonzero(curve.mean_mse == curve.mean_mse.min())[0])


def test_blocks_are_consecutive_and_larger_first(spark):
    grams = _blocks(spark, np.arange(8.0)[:, None], np.ones(8))
    assert [g.n for g in grams] == [3, 3, 2] and [g.xtx[0, 1] for g in grams] == [3, 12, 13]


def test_gaps_get_the_mean(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, float("nan"), None), (3, None, None), (4, 6.0, None)], "id int, a double, b double")
    rows = {r.id: r for r in fill_with_means(df, ["a", "b"]).collect()}
    assert [rows[i].a for i in (1, 2, 3, 4)] == [2.0, 4.0, 4.0, 6.0] and all(r.b is None for r in rows.values())


def test_feature_table_keeps_every_panel_row(spark, data_root):
    folder = str(data_root / "sf0.001")
    panel, inputs = panel_table(spark, folder), outcomes.dr_learner_inputs(spark, folder)
    assert inputs.count() == panel.count() and dict(inputs.dtypes)["state_texas"] == "int"
    known = panel.agg(F.avg("tage"), F.avg("eeducate"), F.avg("wpfinwgt"), F.avg(F.floor(F.datediff("date", "birth_date") / 30))).first()
    filled = inputs.agg(*[F.avg(c) for c in outcomes.FILLED], *[F.count_if(F.col(c).isNull()) for c in outcomes.FILLED]).first()
    assert tuple(filled[:4]) == pytest.approx(tuple(known)) and tuple(filled[4:]) == (0, 0, 0, 0)
    both = inputs.join(panel.select("rec_id", F.col("tage").alias("age"), "state"), "rec_id")
    assert both.where("age is not null and age <> tage").count() == 0
    assert both.where("(state = 'Texas') <> (state_texas = 1)").count() == 0


def test_job_has_one_best_step(spark, data_root):
    rows = outcomes.outcome_lasso_cv(spark, str(data_root / "sf0.001")).collect()
    assert [r.step for r in rows] == list(range(1, 101))
    assert [r.step for r in rows if r.is_best] == [min(rows, key=lambda r: (r.mean_mse, r.step)).step]
    assert rows[0].alpha == pytest.approx(1000 * rows[-1].alpha)
