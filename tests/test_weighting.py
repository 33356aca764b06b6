"""The weighting and matching jobs against plain numpy over the scored rows."""

import numpy as np
import pytest

from causeway.plans import weighting


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def scored(spark, folder):
    return weighting.propensity_table(spark, folder).toPandas()


def test_scores_average_to_the_treated_share(scored):
    assert scored.propensity_score.between(0, 1, inclusive="neither").all()
    assert scored.propensity_score.mean() == pytest.approx(scored.t.mean(), abs=1e-6)


def test_weighted_effect(spark, folder, scored):
    t, y, e = scored.t, scored.rm_lfp, scored.propensity_score
    means = np.average(y, weights=t / e), np.average(y, weights=(1 - t) / (1 - e))
    got = weighting.ipw_ate(spark, folder).first()
    assert (got.treated_mean, got.control_mean, got.ate) == pytest.approx((*means, means[0] - means[1]))
    assert (got.n_obs, got.n_treated) == (len(scored), t.sum())


def test_matches_are_nearest_and_give_the_effect_on_the_treated(spark, folder, scored):
    used = weighting.matched_sample(spark, folder).select("rec_id", "copies").toPandas().merge(scored, on="rec_id")
    treated, controls = (used[used.t == arm] for arm in (1, 0))
    pool = np.unique(scored[scored.t == 0].propensity_score)
    gaps = np.abs(treated.propensity_score.to_numpy()[:, None] - pool).argmin(axis=1)
    assert sorted(pool[gaps]) == pytest.approx(sorted(np.repeat(controls.propensity_score, controls.copies)))
    effect = treated.rm_lfp.mean() - np.average(controls.rm_lfp, weights=controls.copies)
    assert weighting.matching_att(spark, folder).first().att == pytest.approx(effect)


def test_balance_before_and_after_matching(spark, folder, scored):
    used = weighting.matched_sample(spark, folder).select("rec_id", "copies").toPandas().merge(scored, on="rec_id")
    samples = {"before": scored, "after": used.loc[used.index.repeat(used.copies)]}
    rows = {(r.covariate, r["sample"]): r for r in weighting.covariate_balance(spark, folder).collect()}
    for name, sample in samples.items():
        means = sample.groupby("t").tage.mean()
        got = rows["tage", name]
        assert (got.treated_mean, got.control_mean) == pytest.approx((means[1], means[0]))
        assert got.std_diff == pytest.approx((means[1] - means[0]) / sample.tage.std())
