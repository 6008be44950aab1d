"""Logistic regression shared by all binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PROBABILITY = 0.5


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit on `train_df` and add a `score` to `df`: the probability that the boolean label is true.

    If the training data does not contain both classes, no model is fitted and every row gets the
    smoothed positive rate.
    """
    positive_count, total_count = train_df.agg(
        F.count_if(label_column), F.count(label_column)
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(
            "score", F.lit((positive_count + DEFAULT_PROBABILITY) / (total_count + 1))
        )
    features = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in feature_columns
    ]
    assembled_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_column).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-5).fit(assembled_df)
    # Avoid `model.transform`: it serializes the model along with its session, which fails in
    # Spark 4.1 once anything in the session has used an Observation.
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
