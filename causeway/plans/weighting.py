"""Propensity-score jobs: scores, weighting, overlap checks, matching, doubly robust estimates.

The weighting sample is the analysis panel with age and an education band.
Its treatment is living in a paid-leave state; the outcome is participation.
Models are fitted on collapsed cells of (age, sex, education band), so a pass
costs the number of distinct covariate patterns, not the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.operators.describe import box_stats, histogram, kernel_density
from causeway.operators.linear import small_frame, solve_gram
from causeway.operators.logit import LogitModel, fit_logits, probability_col
from causeway.operators.matching import matched_sample as build_matched_sample
from causeway.operators.matching import nearest_matches
from causeway.operators.moments import Term, gram_pass
from causeway.operators.resample import percentile_interval, replicate_counts
from causeway.plans.study import _memo, bands, education_band, panel_table, treated_codes
from causeway.session import collect_small

SEED = 20240705


def _labels(spark: SparkSession, data_dir: str) -> list[str]:
    return sorted(label for _, _, label in bands(spark, data_dir, "education"))


def weighting_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with age and an education band; ``t`` marks a paid-leave state."""
    panel = panel_table(spark, data_dir)
    return (
        panel.where(F.col("tage").isNotNull())
        .withColumn("education", education_band(spark, data_dir))
        .where(F.col("education").isNotNull())
        .withColumn("t", F.col("tfipsst").isin(*treated_codes(spark, data_dir)).cast("int"))
        .select("rec_id", "t", "rm_lfp", "tage", "esex", "education")
    )


def covariate_terms(labels: Sequence[str], drop_first: bool) -> list[Term]:
    """Age, sex and a 0/1 column per education label (the first sorted label left out if asked)."""
    levels = labels[1:] if drop_first else labels
    terms = [Term("tage", F.col("tage").cast("double")), Term("esex", F.col("esex").cast("double"))]
    for lv in levels:
        terms.append(Term(f"education[{lv}]", F.when(F.col("education") == lv, 1.0).otherwise(0.0)))
    return terms


def standardised(df: DataFrame, terms: Sequence[Term], weight: str | None = None) -> list[Term]:
    """Terms centred and divided by their population sd over ``df`` (a constant term becomes 0)."""
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    aggs = [F.sum(w).alias("_n")]
    for i, t in enumerate(terms):
        aggs += [F.sum(w * t.expr).alias(f"_s{i}"), F.sum(w * t.expr * t.expr).alias(f"_q{i}")]
    row = df.agg(*aggs).first()
    n = row["_n"] or 0.0
    out = []
    for i, t in enumerate(terms):
        mean = (row[f"_s{i}"] or 0.0) / n if n else 0.0
        var = max((row[f"_q{i}"] or 0.0) / n - mean * mean, 0.0) if n else 0.0
        sd = math.sqrt(var)
        if sd > 1e-12 * max(1.0, abs(mean)):
            out.append(Term(t.name, (t.expr - F.lit(mean)) / F.lit(sd)))
        else:
            out.append(Term(t.name, F.lit(0.0)))
    return out


def fit_propensity(
    sample: DataFrame, terms: Sequence[Term], l2: float, by: str | None = None, weight: str | None = None
) -> tuple[dict, list[Term]]:
    """Penalised logit of ``t`` on standardised ``terms`` (intercept free), one model per ``by`` value.

    Returns the models keyed by ``by`` value and the standardised terms.
    """
    std = standardised(sample, terms, weight)
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    names = [f"_f{j}" for j in range(len(std) + 1)]
    keyed = sample.withColumn("_model", F.col(by) if by else F.lit(0))
    cells = keyed.groupBy("_model", "tage", "esex", "education").agg(
        F.sum(w).alias("n"), F.sum(w * F.col("t")).alias("s")
    )
    design = cells.select(
        "_model", "n", "s", F.lit(1.0).alias(names[0]), *[t.expr.alias(nm) for t, nm in zip(std, names[1:])]
    ).cache()
    try:
        ids = [r["_model"] for r in collect_small(design.select("_model").distinct())] or [0]  # a model without rows scores none
        models = {int(i): LogitModel(mask=np.ones(len(names), dtype=bool), l2=l2) for i in ids}
        fit_logits(design, names, models)
    finally:
        design.unpersist()
    return models, std


def propensity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighting sample with ``propensity_score`` from a ridge logit (summed loss + ½Σslope²)."""

    def build():
        sample = weighting_sample(spark, data_dir)
        terms = covariate_terms(_labels(spark, data_dir), drop_first=True)
        models, std = fit_propensity(sample, terms, l2=1.0)
        beta = models[0].beta
        score = probability_col(beta, [F.lit(1.0), *[t.expr for t in std]])
        return sample.withColumn("propensity_score", score)

    return _memo(spark, data_dir, "propensity", build)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity of living in a paid-leave state given age, sex and education band."""
    return propensity_table(spark, data_dir).select("rec_id", "t", "rm_lfp", "propensity_score")


def _ipw_sums(weight: Column | None = None) -> list[Column]:
    w = F.lit(1.0) if weight is None else weight
    t, y, e = F.col("t"), F.col("rm_lfp").cast("double"), F.col("propensity_score")
    return [
        F.sum(w * t * y / e).alias("_a"),
        F.sum(w * t / e).alias("_b"),
        F.sum(w * (1 - t) * y / (1 - e)).alias("_c"),
        F.sum(w * (1 - t) / (1 - e)).alias("_d"),
        F.sum(w).alias("_n"),
        F.sum(w * t).alias("_nt"),
    ]


def _ipw_from(row) -> tuple:
    tm = row["_a"] / row["_b"] if row["_b"] else None
    cm = row["_c"] / row["_d"] if row["_d"] else None
    ate = tm - cm if tm is not None and cm is not None else None
    return ate, tm, cm


IPW_SCHEMA = T.StructType(
    [
        T.StructField("ate", T.DoubleType()),
        T.StructField("treated_mean", T.DoubleType()),
        T.StructField("control_mean", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_treated", T.LongType()),
    ]
)


def _ipw(spark: SparkSession, data_dir: str) -> dict:
    row = propensity_table(spark, data_dir).agg(*_ipw_sums(None)).first()
    ate, tm, cm = _ipw_from(row)
    return {"ate": ate, "treated_mean": tm, "control_mean": cm, "n_obs": int(row["_n"] or 0), "n_treated": int(row["_nt"] or 0)}


def ipw_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-probability-weighted effect with normalised weights; no trimming."""
    return small_frame(spark, [_ipw(spark, data_dir)], IPW_SCHEMA)


INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("ate", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("reps", T.IntegerType()),
    ]
)


def _ipw_interval(spark: SparkSession, data_dir: str, reps: int, seed: int) -> tuple[float, float]:
    cells = propensity_table(spark, data_dir).groupBy("t", "rm_lfp", "propensity_score").agg(
        F.count(F.lit(1)).alias("_m")
    )
    drawn = replicate_counts(cells, "_m", ["t", "rm_lfp", "propensity_score"], reps, seed)
    per_rep = drawn.groupBy("rep").agg(*_ipw_sums(F.col("draw").cast("double")))
    ates = [_ipw_from(r)[0] for r in collect_small(per_rep)]
    return percentile_interval(ates)


def ipw_bootstrap_interval(spark: SparkSession, data_dir: str, reps: int = 1000, seed: int = SEED) -> DataFrame:
    """Percentile bootstrap interval of the weighting estimate, scores held fixed (Poisson resampling)."""
    lo, hi = _ipw_interval(spark, data_dir, reps, seed)
    return small_frame(spark, [{"ate": _ipw(spark, data_dir)["ate"], "ci_low": lo, "ci_high": hi, "reps": reps}], INTERVAL_SCHEMA)


def overlap_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """20-bin histograms of the propensity score and of age per arm, over each arm's own range."""
    prop = propensity_table(spark, data_dir)
    long = prop.select(
        "t",
        F.inline(F.array(
            F.struct(F.lit("propensity_score").alias("variable"), F.col("propensity_score").cast("double").alias("value")),
            F.struct(F.lit("tage").alias("variable"), F.col("tage").cast("double").alias("value")),
        )),
    )
    return histogram(long, "value", bins, by=["variable", "t"]).select(
        "variable", "t", "bin", "bin_low", "bin_high", "n", "density"
    )


def age_density_by_arm(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of age per arm on 200 points over the arm's range."""
    return kernel_density(propensity_table(spark, data_dir), "tage", by=["t"], points=points).select(
        "t", "k", "x", "density"
    )


def propensity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the propensity score by education band and arm."""
    return box_stats(propensity_table(spark, data_dir), "propensity_score", ["education", "t"])


# ---------------------------------------------------------------- matching


def matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(
        spark, data_dir, "matches",
        lambda: nearest_matches(propensity_table(spark, data_dir), "propensity_score", "t", "rec_id"),
    )


def nearest_score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest control row by propensity score for each paid-leave-state row (with replacement)."""
    return matches_table(spark, data_dir)


def matched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated rows and their matched controls, each control with the number of times it was used."""
    return build_matched_sample(
        propensity_table(spark, data_dir), matches_table(spark, data_dir), "rec_id", ["t", "rm_lfp"]
    )


MATCH_SCHEMA = T.StructType(
    [
        T.StructField("att", T.DoubleType()),
        T.StructField("treated_mean", T.DoubleType()),
        T.StructField("control_mean", T.DoubleType()),
        T.StructField("n_treated", T.LongType()),
        T.StructField("n_controls_distinct", T.LongType()),
        T.StructField("n_matched_rows", T.LongType()),
    ]
)


def _att(spark: SparkSession, data_dir: str) -> dict:
    ms = matched_sample(spark, data_dir)
    c, y, t = F.col("copies").cast("double"), F.col("rm_lfp").cast("double"), F.col("t")
    row = ms.agg(
        F.sum(F.when(t == 1, c * y)).alias("_ty"), F.sum(F.when(t == 1, c)).alias("_tn"),
        F.sum(F.when(t == 0, c * y)).alias("_cy"), F.sum(F.when(t == 0, c)).alias("_cn"),
        F.sum(F.when(t == 1, 1).otherwise(0)).alias("n_treated"),
        F.sum(F.when(t == 0, 1).otherwise(0)).alias("n_controls_distinct"),
        F.sum("copies").alias("n_matched_rows"),
    ).first()
    tm = row["_ty"] / row["_tn"] if row["_tn"] else None
    cm = row["_cy"] / row["_cn"] if row["_cn"] else None
    return {
        "att": tm - cm if tm is not None and cm is not None else None,
        "treated_mean": tm, "control_mean": cm,
        "n_treated": int(row["n_treated"] or 0),
        "n_controls_distinct": int(row["n_controls_distinct"] or 0),
        "n_matched_rows": int(row["n_matched_rows"] or 0),
    }


def matching_att(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect on the treated by one-to-one nearest propensity-score matching."""
    return small_frame(spark, [_att(spark, data_dir)], MATCH_SCHEMA)


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm means and standardised differences of the covariates, before and after matching.

    The sd is the sample sd of both arms together, with matched rows counted as often as used.
    """
    prop = propensity_table(spark, data_dir)
    terms = covariate_terms(_labels(spark, data_dir), drop_first=True)
    ms = matched_sample(spark, data_dir).select("rec_id", "copies")
    after = prop.join(ms, "rec_id").withColumn("_w", F.col("copies").cast("double"))
    before = prop.withColumn("_w", F.lit(1.0))
    stacked = before.withColumn("sample", F.lit("before")).unionByName(after.drop("copies").withColumn("sample", F.lit("after")))
    w, t = F.col("_w"), F.col("t")
    aggs = [F.sum(w).alias("_n"), F.sum(F.when(t == 1, w)).alias("_n1"), F.sum(F.when(t == 0, w)).alias("_n0")]
    for i, term in enumerate(terms):
        x = term.expr
        aggs += [
            F.sum(w * x).alias(f"_s{i}"), F.sum(w * x * x).alias(f"_q{i}"),
            F.sum(F.when(t == 1, w * x)).alias(f"_s1_{i}"), F.sum(F.when(t == 0, w * x)).alias(f"_s0_{i}"),
        ]
    rows = []
    for r in collect_small(stacked.groupBy("sample").agg(*aggs)):
        n, n1, n0 = r["_n"] or 0.0, r["_n1"] or 0.0, r["_n0"] or 0.0
        for i, term in enumerate(terms):
            tm = r[f"_s1_{i}"] / n1 if n1 else None
            cm = r[f"_s0_{i}"] / n0 if n0 else None
            sd = None
            if n > 1:
                var = (r[f"_q{i}"] - r[f"_s{i}"] ** 2 / n) / (n - 1)
                sd = math.sqrt(var) if var > 0 else None
            diff = (tm - cm) / sd if sd and tm is not None and cm is not None else None
            rows.append({"covariate": term.name, "sample": r["sample"], "treated_mean": tm, "control_mean": cm, "std_diff": diff})
    schema = T.StructType([
        T.StructField("covariate", T.StringType()), T.StructField("sample", T.StringType()),
        T.StructField("treated_mean", T.DoubleType()), T.StructField("control_mean", T.DoubleType()),
        T.StructField("std_diff", T.DoubleType()),
    ])
    return small_frame(spark, rows, schema)


def _matching_interval(spark: SparkSession, data_dir: str, reps: int, seed: int) -> tuple[float, float]:
    cells = matched_sample(spark, data_dir).groupBy("t", "rm_lfp").agg(F.sum("copies").alias("_m"))
    drawn = replicate_counts(cells, "_m", ["t", "rm_lfp"], reps, seed)
    d, t, y = F.col("draw").cast("double"), F.col("t"), F.col("rm_lfp").cast("double")
    per_rep = drawn.groupBy("rep").agg(
        F.sum(F.when(t == 1, d * y)).alias("_ty"), F.sum(F.when(t == 1, d)).alias("_tn"),
        F.sum(F.when(t == 0, d * y)).alias("_cy"), F.sum(F.when(t == 0, d)).alias("_cn"),
    )
    vals = []
    for r in collect_small(per_rep):
        if r["_tn"] and r["_cn"]:
            vals.append(r["_ty"] / r["_tn"] - r["_cy"] / r["_cn"])
    return percentile_interval(vals)


def matching_bootstrap_interval(spark: SparkSession, data_dir: str, reps: int = 500, seed: int = SEED) -> DataFrame:
    """Percentile interval of the matching estimate from resampled matched rows (no rematching)."""
    lo, hi = _matching_interval(spark, data_dir, reps, seed)
    return small_frame(spark, [{"ate": _att(spark, data_dir)["att"], "ci_low": lo, "ci_high": hi, "reps": reps}], INTERVAL_SCHEMA).withColumnRenamed("ate", "att")


# ---------------------------------------------------------------- doubly robust


def _outcome_terms(labels: Sequence[str]) -> list[Term]:
    return [Term("Intercept", F.lit(1.0)), *covariate_terms(labels, drop_first=False)]


def _arm_fits(df: DataFrame, labels: Sequence[str], weight: str | None = None, by: Sequence[str] = ()):
    """Least-squares outcome model per arm (minimum-norm: fitted values are unique)."""
    terms = _outcome_terms(labels)
    grams = gram_pass(df, terms, "rm_lfp", by=[*by, "t"], weight=weight)
    return {k: solve_gram(terms, g, on_collinear="pinv") for k, g in grams.items()}, terms


def arm_outcome_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm linear outcome models (intercept, age, sex, every education dummy), scored on every row."""
    prop = propensity_table(spark, data_dir)
    fits, _ = _arm_fits(prop, _labels(spark, data_dir))
    m1 = fits[(1,)].prediction() if (1,) in fits else F.lit(None).cast("double")
    m0 = fits[(0,)].prediction() if (0,) in fits else F.lit(None).cast("double")
    return prop.select("rec_id", "t", m0.alias("m0"), m1.alias("m1"))


AIPW_RIDGE = 1e-6


def _aipw(spark: SparkSession, data_dir: str) -> dict:
    prop = propensity_table(spark, data_dir)
    labels = _labels(spark, data_dir)
    fits, _ = _arm_fits(prop, labels)
    models, std = fit_propensity(prop, covariate_terms(labels, drop_first=False), l2=AIPW_RIDGE)
    e = probability_col(models[0].beta, [F.lit(1.0), *[t.expr for t in std]])
    m1 = fits[(1,)].prediction() if (1,) in fits else F.lit(None)
    m0 = fits[(0,)].prediction() if (0,) in fits else F.lit(None)
    t, y = F.col("t"), F.col("rm_lfp").cast("double")
    row = prop.select(t, y.alias("y"), e.alias("e"), m1.alias("m1"), m0.alias("m0")).agg(
        F.avg(F.col("t") * (F.col("y") - F.col("m1")) / F.col("e") + F.col("m1")).alias("mu1"),
        F.avg((1 - F.col("t")) * (F.col("y") - F.col("m0")) / (1 - F.col("e")) + F.col("m0")).alias("mu0"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    mu1, mu0 = row["mu1"], row["mu0"]
    return {"ate": mu1 - mu0 if mu1 is not None and mu0 is not None else None, "mu1": mu1, "mu0": mu0, "n_obs": int(row["n"])}


AIPW_SCHEMA = T.StructType(
    [
        T.StructField("ate", T.DoubleType()),
        T.StructField("mu1", T.DoubleType()),
        T.StructField("mu0", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)


def aipw_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented inverse-probability-weighted effect, without cross-fitting or trimming."""
    return small_frame(spark, [_aipw(spark, data_dir)], AIPW_SCHEMA)


def _aipw_interval(spark: SparkSession, data_dir: str, reps: int, seed: int) -> tuple[float, float]:
    """Replicates refit the propensity and both outcome models, all replicates in the same passes."""
    prop = propensity_table(spark, data_dir)
    labels = _labels(spark, data_dir)
    cols = ["tage", "esex", "education", "t", "rm_lfp"]
    cells = prop.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    drawn = replicate_counts(cells, "_m", cols, reps, seed).where(F.col("draw") > 0).withColumn(
        "_w", F.col("draw").cast("double")
    ).cache()
    try:
        fits, terms = _arm_fits(drawn, labels, weight="_w", by=["rep"])
        models, std = fit_propensity(drawn, covariate_terms(labels, drop_first=False), l2=AIPW_RIDGE, by="rep", weight="_w")
        spark_rows = []
        for rep in sorted(models):
            b = models[rep].beta
            f1, f0 = fits.get((rep, 1)), fits.get((rep, 0))
            if f1 is None or f0 is None:
                continue
            spark_rows.append((int(rep), *[float(v) for v in b], *[float(v) for v in f1.beta], *[float(v) for v in f0.beta]))
        if not spark_rows:
            return percentile_interval([])
        p, q = len(std) + 1, len(terms)
        names = ["rep", *[f"_e{j}" for j in range(p)], *[f"_a{j}" for j in range(q)], *[f"_c{j}" for j in range(q)]]
        coefs = spark.createDataFrame(pd.DataFrame(spark_rows, columns=names))
        scored = drawn.join(F.broadcast(coefs), "rep")
        eta = sum((F.col(f"_e{j}") * (F.lit(1.0) if j == 0 else std[j - 1].expr) for j in range(p)), F.lit(0.0))
        m1 = sum((F.col(f"_a{j}") * terms[j].expr for j in range(q)), F.lit(0.0))
        m0 = sum((F.col(f"_c{j}") * terms[j].expr for j in range(q)), F.lit(0.0))
        e = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        t, y, w = F.col("t"), F.col("rm_lfp").cast("double"), F.col("_w")
        per_rep = scored.groupBy("rep").agg(
            (F.sum(w * (t * (y - m1) / e + m1)) / F.sum(w)).alias("mu1"),
            (F.sum(w * ((1 - t) * (y - m0) / (1 - e) + m0)) / F.sum(w)).alias("mu0"),
        )
        vals = [r["mu1"] - r["mu0"] for r in collect_small(per_rep)]
    finally:
        drawn.unpersist()
    return percentile_interval(vals)


def aipw_bootstrap_interval(spark: SparkSession, data_dir: str, reps: int = 20, seed: int = SEED) -> DataFrame:
    """Bootstrap interval of the doubly robust estimate, refitting all three models per replicate."""
    lo, hi = _aipw_interval(spark, data_dir, reps, seed)
    return small_frame(spark, [{"ate": _aipw(spark, data_dir)["ate"], "ci_low": lo, "ci_high": hi, "reps": reps}], INTERVAL_SCHEMA)


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("method", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)


def policy_effect_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy effect by clustered regression, back-door adjustment, weighting, matching and AIPW."""
    from causeway.plans.regression import backdoor_adjusted_effect, did_participation_effect

    did = did_participation_effect(spark, data_dir).where(F.col("term") == "treated").first()
    back = backdoor_adjusted_effect(spark, data_dir).first()
    ipw = _ipw(spark, data_dir)
    ipw_lo, ipw_hi = _ipw_interval(spark, data_dir, 1000, SEED)
    att = _att(spark, data_dir)
    m_lo, m_hi = _matching_interval(spark, data_dir, 500, SEED)
    dr = _aipw(spark, data_dir)
    dr_lo, dr_hi = _aipw_interval(spark, data_dir, 20, SEED)
    rows = [
        {"method": "did", "estimate": did["estimate"], "std_error": did["std_error"], "ci_low": did["ci_low"],
         "ci_high": did["ci_high"], "n_obs": did["n_obs"]},
        {"method": "backdoor", "estimate": back["effect"], "n_obs": back["n_obs"]},
        {"method": "ipw", "estimate": ipw["ate"], "ci_low": ipw_lo, "ci_high": ipw_hi, "n_obs": ipw["n_obs"]},
        {"method": "matching_att", "estimate": att["att"], "ci_low": m_lo, "ci_high": m_hi, "n_obs": att["n_matched_rows"]},
        {"method": "aipw", "estimate": dr["ate"], "ci_low": dr_lo, "ci_high": dr_hi, "n_obs": dr["n_obs"]},
    ]
    return small_frame(spark, rows, COMPARISON_SCHEMA)
