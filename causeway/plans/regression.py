"""Regression jobs: the clustered difference-in-differences estimate, its fit, and adjusted effects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.operators.linear import (
    COEF_SCHEMA,
    cluster_vcov,
    coefficient_rows,
    fit_statistics,
    ols,
    small_frame,
    solve_gram,
)
from causeway.operators.moments import Term, column_term, dummy_terms, gram_pass, intercept
from causeway.operators.resample import replicate_counts
from causeway.plans.study import panel_table
from causeway.session import collect_small


def states_present(panel: DataFrame) -> list[str]:
    """Sorted state names present in the panel (a bounded list of category levels)."""
    return sorted(r["state"] for r in collect_small(panel.select("state").distinct()) if r["state"] is not None)


def did_terms(panel: DataFrame) -> list[Term]:
    """Intercept, a dummy per state other than the first in sorted order, and the exposure."""
    levels = states_present(panel)
    return [intercept(), *dummy_terms("state", levels[1:]), column_term("treated")]


def _did_fit(spark: SparkSession, data_dir: str):
    panel = panel_table(spark, data_dir)
    terms = did_terms(panel)
    fit = ols(panel, "rm_lfp", terms)[()]
    return panel, fit


DID_SCHEMA = T.StructType(
    COEF_SCHEMA.fields + [T.StructField("n_obs", T.LongType()), T.StructField("n_clusters", T.LongType())]
)


def did_participation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-probability model of participation on state effects and exposure, errors clustered by person."""
    panel, fit = _did_fit(spark, data_dir)
    vcov, n_clusters = cluster_vcov(panel, fit, "rm_lfp", "person_id")
    rows = coefficient_rows(fit, vcov)
    for r in rows:
        r["n_obs"] = int(fit.n)
        r["n_clusters"] = int(n_clusters)
    return small_frame(spark, rows, DID_SCHEMA)


FIT_SCHEMA = T.StructType(
    [
        T.StructField("n_obs", T.LongType()),
        T.StructField("df_model", T.IntegerType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()),
        T.StructField("resid_skew", T.DoubleType()),
        T.StructField("resid_kurtosis", T.DoubleType()),
    ]
)


def did_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², likelihood, information criteria and residual shape of the main regression."""
    panel, fit = _did_fit(spark, data_dir)
    stats = fit_statistics(panel, fit, "rm_lfp")
    return small_frame(spark, [stats], FIT_SCHEMA)


def did_aliased_terms_pinv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original specification with three identical exposure columns, minimum-norm solution."""
    panel = panel_table(spark, data_dir)
    levels = states_present(panel)
    terms = [
        intercept(),
        *dummy_terms("state", levels[1:]),
        column_term("treated"),
        column_term("post_policy"),
        Term("treated:post_policy", (F.col("treated") * F.col("post_policy")).cast("double")),
    ]
    fit = ols(panel, "rm_lfp", terms, on_collinear="pinv")[()]
    rows = [{"term": t.name, "estimate": float(b)} for t, b in zip(terms, fit.beta)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())])
    return small_frame(spark, rows, schema)


BACKDOOR_CONFOUNDERS = ["tage", "eeducate", "esex"]


def _backdoor_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_table(spark, data_dir).where(F.col("tage").isNotNull() & F.col("eeducate").isNotNull())


def backdoor_terms(treatment: str = "treated") -> list[Term]:
    return [intercept(), column_term(treatment), *[column_term(c) for c in BACKDOOR_CONFOUNDERS]]


def _dropped(fit) -> str:
    names = [t.name for j, t in enumerate(fit.terms) if j not in fit.kept and t.name != "Intercept"]
    return ",".join(names)


BACKDOOR_SCHEMA = T.StructType(
    [T.StructField("effect", T.DoubleType()), T.StructField("n_obs", T.LongType()), T.StructField("dropped", T.StringType())]
)


def backdoor_adjusted_effect(spark: SparkSession, data_dir: str, control_value: float = 0.0, treatment_value: float = 1.0) -> DataFrame:
    """Exposure effect adjusted for age, education and sex by regression (the back-door adjustment set)."""
    df = _backdoor_input(spark, data_dir)
    fit = ols(df, "rm_lfp", backdoor_terms())[()]
    b = fit.beta[1]
    effect = float(b) * (treatment_value - control_value) if np.isfinite(b) else None
    return small_frame(spark, [{"effect": effect, "n_obs": int(fit.n), "dropped": _dropped(fit)}], BACKDOOR_SCHEMA)


PLACEBO_SCHEMA = T.StructType(
    [
        T.StructField("original_effect", T.DoubleType()),
        T.StructField("placebo_effect", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("reps", T.IntegerType()),
        T.StructField("n_obs", T.LongType()),
    ]
)


def placebo_treatment_test(spark: SparkSession, data_dir: str, reps: int = 100, seed: int = 2024) -> DataFrame:
    """Re-estimate the adjusted effect with independent fair 0/1 placebo treatments, ``reps`` times.

    Rows are collapsed to cells of (confounders, outcome); in each replicate a
    cell of m rows puts Binomial(m, ½) of them in the placebo arm, which is the
    same as a fair draw per row. All replicate regressions come from one Gram
    pass grouped by replicate.
    """
    df = _backdoor_input(spark, data_dir)
    original = ols(df, "rm_lfp", backdoor_terms())[()]
    cells = df.groupBy(*BACKDOOR_CONFOUNDERS, "rm_lfp").agg(F.count(F.lit(1)).alias("_m"))
    drawn = replicate_counts(cells, "_m", [*BACKDOOR_CONFOUNDERS, "rm_lfp"], reps, seed, kind="binomial", p=0.5, out="_k")
    arms = drawn.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_t")).withColumn(
        "_wt", F.when(F.col("_t") == 1, F.col("_k")).otherwise(F.col("_m") - F.col("_k")).cast("double")
    )
    grams = gram_pass(arms, backdoor_terms("_t"), "rm_lfp", by=["rep"], weight="_wt")
    effects = []
    for _, g in sorted(grams.items()):
        fit = solve_gram(backdoor_terms("_t"), g)
        effects.append(float(fit.beta[1]) if np.isfinite(fit.beta[1]) else float("nan"))
    arr = np.asarray(effects)
    share_le = float(np.mean(arr <= 0))
    share_ge = float(np.mean(arr >= 0))
    p_value = min(1.0, 2 * min(share_le, share_ge))
    b = original.beta[1]
    return small_frame(
        spark,
        [{
            "original_effect": float(b) if np.isfinite(b) else None,
            "placebo_effect": float(np.nanmean(arr)) if arr.size else None,
            "p_value": p_value,
            "reps": int(reps),
            "n_obs": int(original.n),
        }],
        PLACEBO_SCHEMA,
    )
