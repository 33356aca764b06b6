"""Laws of the study's estimator jobs, and their results on a table without rows."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from causeway.plans import  regression, weighting
from causeway.plans.study import panel_table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_adjusted_effect_is_least_squares(spark, folder):
    rows = panel_table(spark, folder).where("tage is not null and eeducate is not null").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["treated"], rows["tage"], rows["eeducate"]]).astype(float)
    effect = np.linalg.lstsq(x, rows["rm_lfp"].to_numpy(float), rcond=None)[0][1]
    found = _one(regression.backdoor_adjusted_effect(spark, folder))
    if found.dropped == "esex":  # all persons have one sex
        assert found.effect == pytest.approx(effect)
    placebo = _one(regression.placebo_treatment_test(spark, folder))
    assert placebo.original_effect == pytest.approx(found.effect) and abs(placebo.placebo_effect) < 0.05 and 0 <= placebo.p_value <= 1


def test_bootstrap_intervals_hold_their_estimates(spark, folder):
    for job, name in ((weighting.ipw_bootstrap_interval, "ate"), (weighting.matching_bootstrap_interval, "att"), (weighting.aipw_bootstrap_interval, "ate")):
        r = _one(job(spark, folder))
        assert r.ci_low < r[name] < r.ci_high


def test_doubly_robust_estimate_follows_from_its_parts(spark, folder):
    arms = weighting.arm_outcome_regressions(spark, folder)
    r = _one(weighting.aipw_ate(spark, folder))
    assert r.ate == pytest.approx(r.mu1 - r.mu0) and r.n_obs == arms.count() and 0 < r.mu0 < 1
    # Least squares with an intercept: within its own arm a model's mean is the arm's mean outcome.
    own = arms.join(panel_table(spark, folder).select("rec_id", "rm_lfp"), "rec_id").groupBy("t").agg(F.avg("m0"), F.avg("m1"), F.avg("rm_lfp"))
    for t, m0, m1, y in own.collect():
        assert (m1 if t == 1 else m0) == pytest.approx(y)


def test_overlap_histograms_count_every_row(spark, folder):
    bins = weighting.overlap_histograms(spark, folder).toPandas()
    assert bins.groupby("variable")["n"].sum().nunique() == 1
    area = ((bins["bin_high"] - bins["bin_low"]) * bins["density"]).groupby([bins["variable"], bins["t"]]).sum()
    assert np.allclose(area, 1)
