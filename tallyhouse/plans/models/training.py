"""Shared model utilities: the training cutoff and a binary classifier over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Default training cutoff (exclusive), in shop-local time.
TRAINING_END = "2024-03-11 00:00:00"

# Feature hashing keeps the model size fixed regardless of page, channel or version cardinality.
NUM_HASHED_FEATURES = 4096


def fit_predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_columns: Sequence[str],
    label: str,
) -> DataFrame:
    """Fit a logistic regression on ``training_df`` and add ``score``, the probability that ``label`` is true, to ``scoring_df``.

    If the training data does not contain both classes, every row gets the Laplace-smoothed positive rate instead.
    """
    total_count, positive_count = training_df.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            "score", lit((positive_count + 1) / (total_count + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    examples = hasher.transform(training_df).selectExpr(
        "features", f"double({label}) as label"
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(examples)
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )
