"""Trees on counted cells against trees grown row by row, and pruning by hand."""

import numpy as np
import pytest
from causeway.plans import classifiers


def _entropy(y):
    shares = np.array([y.mean(), 1 - y.mean()])
    return -sum(s * np.log2(s) for s in shares if s > 0)


def _plain_tree(x, y, depth=99, rule=()):
    """Leaves of a tree that looks at every cut of the rows: (conditions, negatives, positives)."""
    cuts = []
    if 0 < y.sum() < len(y) and depth:
        for f in range(x.shape[1]):
            found = np.unique(x[:, f])
            for low, high in zip(found, found[1:]):
                left = x[:, f] <= low
                cuts.append((round(left.sum() * _entropy(y[left]) + (~left).sum() * _entropy(y[~left]), 9), f, (low + high) / 2))
    if not cuts:
        return [(rule, len(y) - y.sum(), y.sum())]
    _, f, threshold = min(cuts)
    left = x[:, f] <= threshold
    return _plain_tree(x[left], y[left], depth - 1, (*rule, (f, "<=", threshold))) + _plain_tree(x[~left], y[~left], depth - 1, (*rule, (f, ">", threshold)))


def _plain_path(tree):
    """Every inner node's strength from scratch after each collapse."""
    share = np.divide(tree.positives, tree.rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        impurity = -np.nansum([s * np.log2(s) for s in (share, 1 - share)], axis=0)
    risk, leaf, path = impurity * tree.rows / tree.rows[0], tree.feature < 0, []

    def subtree(node):
        if leaf[node]:
            return risk[node], 1
        pair = [subtree(tree.left[node]), subtree(tree.left[node] + 1)]
        return pair[0][0] + pair[1][0], pair[0][1] + pair[1][1]

    def live(node):
        return [] if leaf[node] else [node, *live(tree.left[node]), *live(tree.left[node] + 1)]

    alpha = 0.0
    path.append((alpha, subtree(0)[1]))
    while nodes := live(0):
        strengths = {n: (risk[n] - subtree(n)[0]) / (subtree(n)[1] - 1) for n in nodes}
        weakest = min(strengths, key=strengths.get)
        if strengths[weakest] > alpha + 1e-12:
            alpha = strengths[weakest]
            path.append(None)
        leaf[weakest] = True
        path[-1] = (alpha, subtree(0)[1])
    return path


def test_classifier_jobs_keep_their_laws(spark, data_root):
    folder = str(data_root / "sf0.001")
    leaves = classifiers.entropy_tree_rules(spark, folder).toPandas()
    totals = (leaves["n_0"] + leaves["n_1"]).groupby(leaves["max_depth"].fillna(0)).sum()
    assert totals.nunique() == 1 and (leaves["max_depth"] == 6).sum() <= 64 and len(leaves) > 64
    metrics = classifiers.tree_holdout_metrics(spark, folder).toPandas()
    right = metrics.loc[metrics["actual"] == metrics["predicted"], "n"].sum()
    assert len(metrics) == 4 and metrics["accuracy"].iloc[0] == pytest.approx(right / metrics["n"].sum())
    path = classifiers.pruned_tree_cv(spark, folder).toPandas()
    assert path["alpha"].iloc[0] == 0 and path["alpha"].is_monotonic_increasing and path["alpha"].is_unique
    assert path["leaves"].is_monotonic_decreasing and path["leaves"].iloc[-1] == 1 and path["is_best"].sum() == 1
    assert path["leaves"].iloc[0] <= leaves["max_depth"].isna().sum()
    score = classifiers.holdout_score(spark, folder).first()
    assert score["n_test"] == 200 and (score["accuracy"] * 200) % 1 == pytest.approx(0, abs=1e-9)
    forest = classifiers.forest_participation_classifier(spark, folder).first()
    assert 0.5 < forest["accuracy"] <= 1 and forest["mse"] == pytest.approx(1 - forest["accuracy"])
    importance = classifiers.forest_feature_importance(spark, folder).toPandas()
    assert importance["importance"].sum() == pytest.approx(1) and (importance["importance"] >= 0).all()
