"""Inputs and outcome model of the doubly robust learner: a complete feature table and a cross-validated lasso."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from causeway.functions.codes import days_to_months
from causeway.operators.impute import fill_with_means
from causeway.operators.lasso import cross_validated_lasso
from causeway.operators.linear import small_frame
from causeway.operators.moments import Gram, column_term, gram_pass, intercept
from causeway.operators.ranking import positions
from causeway.plans.study import panel_table

# States with a column of their own; California is the baseline.
CODED_STATES = ["Florida", "New Jersey", "New York", "Texas"]
FILLED = ["tage", "eeducate", "wpfinwgt", "birth_30d"]
PERSON_MONTH = ["ssuid", "epppnum", "spanel", "swave", "srefmon"]
OUTCOME_FEATURES = ["tage", "eeducate", "treated"]


def _features(panel: DataFrame) -> DataFrame:
    """The panel with coded states and complete numeric features."""
    coded = {f"state_{s.lower().replace(' ', '_')}": (F.col("state") == s).cast("int") for s in CODED_STATES}
    return fill_with_means(panel.withColumns({**coded, "birth_30d": days_to_months("date", "birth_date", 30)}), FILLED)


def dr_learner_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the doubly robust learner: one row per panel row, gaps filled with column means."""
    states = [f"state_{s.lower().replace(' ', '_')}" for s in CODED_STATES]
    return _features(panel_table(spark, data_dir)).select("rec_id", "rm_lfp", "treated", "post_policy", "srefmon", "esex", *states, *FILLED)


def ordered_blocks(df: DataFrame, order: list[str], features: list[str], label: str, count: int) -> list[Gram]:
    """Moments of ``count`` consecutive blocks of the ordered rows, whose sizes differ by one at most, larger ones first."""
    ranked, sizes = positions(df.select(*dict.fromkeys([*order, *features, label])), order, out="_at")
    total = sizes.first()
    size, more = divmod(int(total["n"] or 0) if total else 0, count)
    ends = np.cumsum([size + (i < more) for i in range(count)])
    block = sum(((F.col("_at") > int(end)).cast("int") for end in ends[:-1]), F.lit(0))
    grams = gram_pass(ranked.withColumn("_block", block), [intercept(), *map(column_term, features)], label, by=["_block"])
    return [grams[key] for key in sorted(grams)]


LASSO_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    *[T.StructField(name, T.DoubleType()) for name in ("alpha", "mean_mse")],
    T.StructField("is_best", T.BooleanType()),
    *[T.StructField(name, T.DoubleType()) for name in ("intercept", *[f"coef_{f}" for f in OUTCOME_FEATURES])],
])


def outcome_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso of participation on age, education and exposure at 100 penalties, cross-validated on three blocks of households."""
    rows = _features(panel_table(spark, data_dir))
    curve = cross_validated_lasso(ordered_blocks(rows, [*PERSON_MONTH, "rec_id"], OUTCOME_FEATURES, "rm_lfp", 3))
    if curve is None:
        return spark.createDataFrame([], LASSO_SCHEMA)
    table = []
    for i, alpha in enumerate(curve.alphas):
        coefficients = {f"coef_{name}": float(c) for name, c in zip(OUTCOME_FEATURES, curve.coefficients[i])}
        table.append({"step": i + 1, "alpha": float(alpha), "mean_mse": float(curve.mean_mse[i]), "is_best": i == curve.best,
                      "intercept": float(curve.intercepts[i]), **coefficients})
    return small_frame(spark, table, LASSO_SCHEMA)
