"""Additive models over categorical features, fitted with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.storage import materialize

NUM_HASHED_FEATURES = 1 << 13
MAX_ITERATIONS = 50
TOLERANCE = 1e-5

# L2 (ridge) penalty on each coefficient. It shrinks rare categories toward zero and weakens as the training set grows.
PRIOR_PRECISION = 5.0


def fit_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    binary: bool,
) -> DataFrame:
    """Fit a model for ``label_col`` on ``train_df`` and add a ``prediction`` column to ``test_df``.

    The prediction is a probability if ``binary`` is true. All features are categorical, null is its own category,
    and categories unseen in training have no effect. Identical examples are aggregated into weighted rows first,
    so the input is scanned once and the optimizer iterates over at most one row per distinct combination.
    """
    weighted_df = materialize(
        train_df.groupBy(*feature_cols, label_col).agg(F.count("*").alias("weight")),
        "examples",
    )
    num_examples, min_label, max_label = weighted_df.select(
        F.sum("weight"), F.min(label_col), F.max(label_col)
    ).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", F.lit(float(min_label or 0)))

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    string_features = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in feature_cols
    }
    params = {
        "labelCol": label_col,
        "weightCol": "weight",
        "regParam": PRIOR_PRECISION / num_examples,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": TOLERANCE,
    }
    estimator = (
        LogisticRegression(**params)
        if binary
        else LinearRegression(solver="l-bfgs", **params)
    )
    model = estimator.fit(hasher.transform(weighted_df.withColumns(string_features)))
    predictions_df = model.transform(
        hasher.transform(test_df.withColumns(string_features))
    )
    return (
        predictions_df.withColumn("prediction", vector_to_array("probability")[1])
        if binary
        else predictions_df
    )
