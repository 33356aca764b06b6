"""Participation classifiers: random forest, entropy trees, pruning, and boosted trees.

Trees, forests and boosted trees grow on counted cells of equal features. Splits into training and held-out
rows come from a distributed rank of a row hash, so their sizes are exact and
do not depend on partitioning. Boosted trees train on rows balanced by SMOTE;
the held-out rows are set aside before balancing and hold no synthetic rows.
"""

from __future__ import annotations

import threading

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.functions.randomness import hash_uniform
from causeway.operators.boosting import boosted_log_odds, in_bins
from causeway.operators.linear import small_frame
from causeway.operators.moments import Term
from causeway.operators.oversample import smote
from causeway.operators.resample import assign_folds, exact_split
from causeway.operators.trees import Cells, Tree, bootstrap, count_cells, grow_in_tasks, grow_tree, pruning_path, rules
from causeway.plans.regression import states_present
from causeway.plans.study import _memo, panel_table, treated_codes
from causeway.plans.weighting import standardised

SEED = 42
FOREST_TREES = 100
MAX_BINS = 64
PRUNING_FOLDS = 10
SMOTE_NEIGHBOURS = 5
BOOST_ROUNDS = 200
BOOST_DEPTH = 3
BOOST_STEP = 0.05
BOOST_SUBSAMPLE = 0.8
BOOST_MIN_SPLIT = 10
_MODELS: dict = {}
_LOCK = threading.RLock()


def classifier_terms(spark: SparkSession, data_dir: str, df: DataFrame) -> list[Term]:
    """Group (paid-leave state), exposure, age, education code, sex and a 0/1 column per state."""
    group = F.col("tfipsst").isin(*treated_codes(spark, data_dir)).cast("double")
    terms = [Term("group", group)] + [Term(c, F.col(c).cast("double")) for c in ["treated", "tage", "eeducate", "esex"]]
    terms += [Term(f"state_{s}", F.when(F.col("state") == s, 1.0).otherwise(0.0)) for s in states_present(df)]
    return terms


def classifier_rows(spark: SparkSession, data_dir: str, standardise: bool = False) -> tuple[DataFrame, list[str]]:
    """Rows with a ``features`` vector and label ``y``; written once per application."""
    key = "classifier_rows_std" if standardise else "classifier_rows"

    def build():
        df = panel_table(spark, data_dir).where(F.col("tage").isNotNull() & F.col("eeducate").isNotNull())
        terms = classifier_terms(spark, data_dir, df)
        if standardise:
            terms = standardised(df, terms)
        return df.select("rec_id", F.col("rm_lfp").cast("double").alias("y"), *[t.expr.alias(t.name) for t in terms])

    table = _memo(spark, data_dir, key, build)
    names = [c for c in table.columns if c not in ("rec_id", "y")]
    return table, names


def _split(spark: SparkSession, data_dir: str, fraction: float, standardise: bool, name: str) -> tuple[DataFrame, list[str]]:
    rows, names = classifier_rows(spark, data_dir, standardise)
    return _memo(spark, data_dir, name, lambda: exact_split(rows, fraction, SEED, ["rec_id"])), names


def _cells(split: DataFrame, names: list[str]) -> Cells:
    """All rows counted by features; the first column of counts is the training rows, the second the held-out ones."""
    return count_cells(split, names, ["y"], group="is_test", groups=2)


def _forest(spark: SparkSession, data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    """Votes of each tree: its share of impurity decrease by feature, and its probability of participation by cell."""
    key = (spark.sparkContext.applicationId, data_dir, "forest")
    with _LOCK:
        if key not in _MODELS:
            split, names = _split(spark, data_dir, 0.3, False, "forest_split")
            cells = _cells(split, names)
            tried = max(1, int(len(names) ** 0.5))

            def grow(cells: Cells, orders: np.ndarray, i: int) -> pd.DataFrame:
                rng = np.random.default_rng([SEED, i])
                rows, positives = bootstrap(cells.rows[:, 0], cells.positives["y"][:, 0], rng)
                tree = grow_tree(cells, rows, positives, tried=tried, rng=rng, orders=orders)
                inner = tree.feature >= 0
                decrease = np.bincount(tree.feature[inner], tree.gain[inner], minlength=len(names))
                leaf = tree.leaves_of(cells.codes)
                shares = tree.positives[leaf] / np.maximum(tree.rows[leaf], 1)
                return pd.DataFrame({"importance": [decrease / max(decrease.sum(), 1e-300)], "shares": [shares]})

            grown = grow_in_tasks(split, cells, FOREST_TREES, grow, "importance array<double>, shares array<double>", per_task=10).toPandas()
            _MODELS[key] = (cells, np.mean(list(grown["importance"]), axis=0), np.mean(list(grown["shares"]), axis=0), names)
        return _MODELS[key]


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
    ]
)


def _hits(cells: Cells, predicted: np.ndarray) -> float | None:
    """Share of held-out rows whose outcome is as predicted for their cell."""
    rows, positives = cells.rows[:, 1], cells.positives["y"][:, 1]
    return float(np.where(predicted, positives, rows - positives).sum() / rows.sum()) if rows.sum() else None


def forest_participation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest (Gini, √p features per split) scored on an exact 30% holdout."""
    cells, _, shares, _ = _forest(spark, data_dir)
    accuracy = _hits(cells, shares > 0.5)
    n_train, n_test = (int(n) for n in cells.rows.sum(axis=0))
    row = {"n_train": n_train, "n_test": n_test, "accuracy": accuracy, "mse": None if accuracy is None else 1 - accuracy}
    return small_frame(spark, [row], HOLDOUT_SCHEMA)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the participation forest ranked by normalised mean impurity decrease."""
    _, decrease, _, names = _forest(spark, data_dir)
    importance = decrease / decrease.sum() if decrease.sum() > 0 else decrease
    order = sorted(range(len(names)), key=lambda i: (-importance[i], names[i]))
    rows = [{"feature": names[i], "importance": float(importance[i]), "rank": r + 1} for r, i in enumerate(order)]
    schema = T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()), T.StructField("rank", T.IntegerType())
    ])
    return small_frame(spark, rows, schema)


def _entropy_trees(spark: SparkSession, data_dir: str) -> tuple[dict[int | None, Tree], Cells, list[str]]:
    """The unbounded entropy tree and the one of depth 6, grown on half the rows."""
    key = (spark.sparkContext.applicationId, data_dir, "entropy_trees")
    with _LOCK:
        if key not in _MODELS:
            split, names = _split(spark, data_dir, 0.5, True, "tree_split")
            cells = _cells(split, names)
            trees = {depth: grow_tree(cells, cells.rows[:, 0], cells.positives["y"][:, 0], "entropy", max_depth=depth) for depth in (None, 6)}
            _MODELS[key] = (trees, cells, names)
        return _MODELS[key]


RULE_SCHEMA = T.StructType(
    [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("leaf", T.IntegerType()),
        T.StructField("rule", T.StringType()),
        T.StructField("n_0", T.LongType()),
        T.StructField("n_1", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)


def entropy_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf rules with training class counts of the unbounded and the depth-6 entropy tree."""
    trees, _, names = _entropy_trees(spark, data_dir)
    rows = []
    for depth, tree in trees.items():
        for i, (leaf, rule) in enumerate(rules(tree, names)):
            n_1 = int(tree.positives[leaf])
            n_0 = int(tree.rows[leaf]) - n_1
            rows.append({"max_depth": depth, "leaf": i, "rule": rule, "n_0": n_0, "n_1": n_1, "prediction": int(n_1 > n_0)})
    return small_frame(spark, rows, RULE_SCHEMA)


METRIC_SCHEMA = T.StructType(
    [
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("log_loss", T.DoubleType()),
    ]
)


def tree_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, accuracy and log loss of the unbounded entropy tree on the held-out half."""
    trees, cells, _ = _entropy_trees(spark, data_dir)
    tree, rows, positives = trees[None], cells.rows[:, 1], cells.positives["y"][:, 1]
    leaf = tree.leaves_of(cells.codes)
    share = tree.positives[leaf] / np.maximum(tree.rows[leaf], 1)
    predicted, clipped, total = 2 * tree.positives[leaf] > tree.rows[leaf], np.clip(share, 1e-15, 1 - 1e-15), rows.sum()
    loss = -float((positives * np.log(clipped) + (rows - positives) * np.log1p(-clipped)).sum() / total) if total else None
    counts = {(a, p): int((positives if a else rows - positives)[predicted == p].sum()) for a in (0, 1) for p in (0, 1)}
    table = [{"actual": a, "predicted": p, "n": n, "accuracy": _hits(cells, predicted), "log_loss": loss} for (a, p), n in counts.items()]
    return small_frame(spark, table, METRIC_SCHEMA)


def holdout_score(spark: SparkSession, data_dir: str, n_test: int = 200) -> DataFrame:
    """Unbounded entropy tree refitted without 200 hash-chosen rows and scored on them."""
    rows, names = classifier_rows(spark, data_dir, standardise=True)
    drawn = rows.select("rec_id", hash_uniform(SEED + 1, "rec_id").alias("_u")).orderBy("_u", "rec_id").limit(n_test)
    marked = rows.join(F.broadcast(drawn.select("rec_id", F.lit(1).alias("_test"))), "rec_id", "left")
    cells = _cells(marked.withColumn("is_test", F.coalesce("_test", F.lit(0))), names)
    tree = grow_tree(cells, cells.rows[:, 0], cells.positives["y"][:, 0], "entropy")
    leaf = tree.leaves_of(cells.codes)
    accuracy = _hits(cells, 2 * tree.positives[leaf] > tree.rows[leaf])
    n_train, held_out = (int(n) for n in cells.rows.sum(axis=0))
    schema = T.StructType([T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()), T.StructField("accuracy", T.DoubleType())])
    return small_frame(spark, [{"n_train": n_train, "n_test": held_out, "accuracy": accuracy}], schema)


PRUNE_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("leaves", T.IntegerType()),
        T.StructField("mean_accuracy", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


def pruned_tree_cv(spark: SparkSession, data_dir: str, k: int = PRUNING_FOLDS) -> DataFrame:
    """Cost-complexity pruning path of the entropy tree and ten-fold CV accuracy per pruning strength.

    Each fold's tree grows in a task of its own. Its pruning path carries the hits on the fold, so one walk down the
    path gives the accuracy at every strength.
    """
    trees, _, names = _entropy_trees(spark, data_dir)
    path = pruning_path(trees[None])
    split, _ = _split(spark, data_dir, 0.5, True, "tree_split")
    folded = assign_folds(split.where(F.col("is_test") == 0), k, SEED + 2, ["rec_id"])
    alphas = path["alpha"].to_numpy()

    def grow(cells: Cells, orders: np.ndarray, fold: int) -> pd.DataFrame:
        held, held_positives = cells.rows[:, fold], cells.positives["y"][:, fold]
        tree = grow_tree(cells, cells.rows.sum(axis=1) - held, cells.positives["y"].sum(axis=1) - held_positives, "entropy", orders=orders)
        leaf, size = tree.leaves_of(cells.codes), len(tree.feature)
        rows, positives = np.bincount(leaf, held, size), np.bincount(leaf, held_positives, size)
        for node in np.flatnonzero(tree.feature >= 0)[::-1]:
            below = slice(tree.left[node], tree.left[node] + 2)
            rows[node], positives[node] = rows[below].sum(), positives[below].sum()
        own = pruning_path(tree, np.where(2 * tree.positives > tree.rows, positives, rows - positives))
        hits = own["value"].to_numpy()[np.searchsorted(own["alpha"].to_numpy(), alphas + 1e-12, side="right") - 1]
        return pd.DataFrame({"accuracy": [hits / held.sum() if held.sum() else np.full(len(alphas), np.nan)]})

    cells = count_cells(folded, names, ["y"], group="fold", groups=k)
    scores = np.array(list(grow_in_tasks(split, cells, k, grow, "accuracy array<double>").toPandas()["accuracy"]), float)
    if np.isnan(scores).all():
        return spark.createDataFrame([], PRUNE_SCHEMA)
    means = np.nanmean(scores, axis=0)
    best = int(np.argmax(means))
    rows = [{"alpha": float(alpha), "leaves": int(leaves), "mean_accuracy": float(means[i]), "is_best": i == best}
            for i, (alpha, leaves) in enumerate(zip(alphas, path["leaves"]))]
    return small_frame(spark, rows, PRUNE_SCHEMA)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the participation forest balanced by SMOTE with five neighbours.

    The 30% holdout of the forest is removed first. Neighbours are searched on
    the standardised features; age is the enumerated probe column. Returns ``rec_id, synthetic, y, features...``; rows with
    ``synthetic = 0`` are the original training rows.
    """
    split, names = _split(spark, data_dir, 0.3, False, "forest_split")

    def build():
        train = split.where(F.col("is_test") == 0).drop("is_test")
        return smote(train, names, "y", ["rec_id"], "tage", k=SMOTE_NEIGHBOURS, seed=SEED)

    return _memo(spark, data_dir, "smote_train", build)


def smote_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 rounds of depth-3 boosted trees on the log-loss, trained on SMOTE-balanced rows.

    Learning rate 0.05, a row subsample of 0.8 per round and at least ten rows to split. Scored on the
    held-out original rows; ``mse`` of 0/1 predictions is ``1 − accuracy``.
    """
    split, names = _split(spark, data_dir, 0.3, False, "forest_split")
    balanced = smote_oversample(spark, data_dir)
    if balanced.isEmpty():
        return small_frame(spark, [{"n_train": 0, "n_test": split.where("is_test = 1").count()}], HOLDOUT_SCHEMA)
    columns = ["y", *[F.col(name).cast("double").alias(name) for name in names]]
    every = balanced.select(*columns, F.lit(0).alias("is_test")).unionByName(split.where("is_test = 1").select(*columns, "is_test"))
    cells = _cells(in_bins(every, names, MAX_BINS), names)

    def boost(cells: Cells, _: np.ndarray, task: int) -> pd.DataFrame:
        odds = boosted_log_odds(cells, cells.rows[:, 0], cells.positives["y"][:, 0], BOOST_ROUNDS, BOOST_DEPTH, BOOST_STEP,
                                BOOST_SUBSAMPLE, BOOST_MIN_SPLIT, np.random.default_rng([SEED, task]))
        return pd.DataFrame({"odds": [odds]})

    odds = np.array(grow_in_tasks(split, cells, 1, boost, "odds array<double>").first()["odds"])
    n_train, n_test = (int(n) for n in cells.rows.sum(axis=0))
    accuracy = _hits(cells, odds > 0)
    row = {"n_train": n_train, "n_test": n_test, "accuracy": accuracy, "mse": None if accuracy is None else 1 - accuracy}
    return small_frame(spark, [row], HOLDOUT_SCHEMA)
