"""Estimators against hand-computed values and dense NumPy versions."""

import math

import numpy as np
from pyspark.sql import functions as F

from causeway.operators.lasso import lasso_path
from causeway.operators.linear import cluster_vcov, ols
from causeway.operators.logit import LogitModel, fit_logits
from causeway.operators.matching import matched_sample, nearest_matches
from causeway.operators.moments import Term, column_term, intercept
from causeway.operators.ranking import exact_quantiles, positions
from causeway.functions.randomness import hash_uniform


def test_matching_and_weighting_hand_case(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 0.25, 1.0), (2, 1, 0, 0.50, 2.0), (3, 1, 1, 0.75, 3.0), (4, 0, 0, 0.25, 0.0), (5, 0, 1, 0.75, 2.0)],
        "rec_id long, t int, y int, score double, x double",
    )
    m = {r["treated_id"]: r["control_id"] for r in nearest_matches(df, "score", "t", "rec_id").collect()}
    assert m == {1: 4, 2: 4, 3: 5}
    ms = matched_sample(df, nearest_matches(df, "score", "t", "rec_id"), "rec_id", ["t", "y", "x"])
    copies = {r["rec_id"]: r["copies"] for r in ms.collect()}
    assert copies == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1}
    r = ms.agg(
        (F.sum(F.when(F.col("t") == 1, F.col("y") * F.col("copies"))) / F.sum(F.when(F.col("t") == 1, F.col("copies")))).alias("tm"),
        (F.sum(F.when(F.col("t") == 0, F.col("y") * F.col("copies"))) / F.sum(F.when(F.col("t") == 0, F.col("copies")))).alias("cm"),
    ).first()
    assert math.isclose(r["tm"] - r["cm"], 1 / 3, rel_tol=1e-9)


def test_matching_without_controls_is_empty(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.4)], "rec_id long, t int, score double")
    assert nearest_matches(df, "score", "t", "rec_id").count() == 0


def _planted(spark, n=4000, seed=3):
    base = spark.range(n).withColumnRenamed("id", "rec_id")
    u1, u2, u3 = hash_uniform(seed, "rec_id"), hash_uniform(seed + 1, "rec_id"), hash_uniform(seed + 2, "rec_id")
    return base.select(
        "rec_id",
        F.floor(u1 * 20).cast("double").alias("x1"),
        (F.floor(u2 * 50) % 7).alias("g"),
        (u3 < 0.4).cast("double").alias("d"),
    ).withColumn("y", 0.5 + 0.1 * F.col("d") + 0.02 * F.col("x1") + hash_uniform(seed + 3, "rec_id") - 0.5)


def test_ols_and_clustered_errors_match_numpy(spark):
    df = _planted(spark)
    terms = [intercept(), column_term("d"), column_term("x1"), Term("dup", F.col("d") * 1.0)]
    fit = ols(df, "y", terms)[()]
    assert fit.kept == [0, 1, 2]
    vcov, g = cluster_vcov(df, fit, "y", "g")
    pdf = df.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.d, pdf.x1])
    beta = np.linalg.lstsq(x, pdf.y, rcond=None)[0]
    assert np.allclose(fit.beta[:3], beta, atol=1e-10)
    r = pdf.y - x @ beta
    bread = np.linalg.inv(x.T @ x)
    meat = sum(np.outer(s, s) for s in [x[pdf.g == k].T @ r[pdf.g == k] for k in sorted(pdf.g.unique())])
    n, k = x.shape
    c = g / (g - 1) * (n - 1) / (n - k)
    assert np.allclose(vcov, c * bread @ meat @ bread, rtol=1e-8)


def _cells(spark):
    df = _planted(spark).withColumn("yb", (F.col("y") > 0.6).cast("double"))
    return df.groupBy("d", "x1").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("yb").alias("s")), df


def test_logit_matches_numpy_newton(spark):
    cells, df = _cells(spark)
    design = cells.select(F.lit(0).alias("_model"), "n", "s", F.lit(1.0).alias("c0"), F.col("d").alias("c1"), (F.col("x1") / 10).alias("c2"))
    models = fit_logits(design, ["c0", "c1", "c2"], {0: LogitModel(mask=np.ones(3, dtype=bool))})
    pdf = df.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.d, pdf.x1 / 10])
    b = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (pdf.yb - p))
    assert models[0].converged
    assert np.allclose(models[0].beta, b, atol=1e-7)


def test_penalised_logits_kkt_and_shrinkage(spark):
    cells, _ = _cells(spark)
    design = cells.select("n", "s", F.lit(1.0).alias("c0"), F.col("d").alias("c1"), (F.col("x1") / 10).alias("c2"))
    alphas = [0.1, 10.0, 100.0, 1e5]
    exploded = design.withColumn("_model", F.explode(F.array(*[F.lit(i) for i in range(len(alphas))])))
    l1 = fit_logits(exploded, ["c0", "c1", "c2"], {i: LogitModel(mask=np.ones(3, dtype=bool), l1=a) for i, a in enumerate(alphas)})
    l2 = fit_logits(exploded, ["c0", "c1", "c2"], {i: LogitModel(mask=np.ones(3, dtype=bool), l2=a) for i, a in enumerate(alphas)})
    for i, a in enumerate(alphas):
        m = l1[i]
        rows = design.collect()
        x = np.array([[r["c0"], r["c1"], r["c2"]] for r in rows])
        n = np.array([r["n"] for r in rows]); s = np.array([r["s"] for r in rows])
        p = 1 / (1 + np.exp(-x @ m.beta))
        grad = x.T @ (s - n * p)
        assert abs(grad[0]) < 1e-4 * n.sum()
        for j in (1, 2):
            if m.beta[j] != 0:
                assert abs(grad[j] - a * np.sign(m.beta[j])) < 1e-3 * max(1, a)
            else:
                assert abs(grad[j]) <= a * (1 + 1e-6)
    norms = [float((l2[i].beta[1:] ** 2).sum()) for i in range(len(alphas))]
    assert all(x >= y - 1e-12 for x, y in zip(norms, norms[1:]))
    assert np.allclose(l1[3].beta[1:], 0)


def test_lasso_path_kkt():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4)); x -= x.mean(0); x /= x.std(0)
    y = x @ np.array([1.0, -0.5, 0.0, 0.2]) + rng.normal(size=500)
    xtx, xty = x.T @ x / 500, x.T @ y / 500
    path = lasso_path(xtx, xty, [1e-3, 0.1, 0.5, 2.0])
    for a, b in path.items():
        g = xty - xtx @ b
        for j in range(4):
            if b[j] != 0:
                assert abs(g[j] - a * np.sign(b[j])) < 1e-8
            else:
                assert abs(g[j]) <= a + 1e-8
    assert np.allclose(path[2.0], 0)


def test_exact_quantiles_and_positions_survive_repartition(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000 / 10).alias("v"))
    df = df.union(spark.createDataFrame([(0, 5.0)] * 50, "g long, v double"))  # repeated values count each time
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df.repartition(7), "v", [0.1, 0.5, 0.9], by=["g"]).collect()}
    pdf = df.toPandas()
    for (g, q), v in got.items():
        assert math.isclose(v, float(np.quantile(pdf[pdf.g == g].v, q)), rel_tol=1e-12)
    ranked, sizes = positions(df.repartition(5), ["v"], by=["g"])
    pos = ranked.groupBy("g").agg(F.min("pos"), F.max("pos"), F.countDistinct("pos"), F.count(F.lit(1))).collect()
    for r in pos:
        assert r[1] == 1 and r[2] == r[3] == r[4]
