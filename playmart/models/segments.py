"""Cluster listeners into segments by play volume, subscription tier and time of day."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.plays import is_paid, filter_listener_plays
from playmart.scratch import cached, materialize
from playmart.session import run_together

FEATURES = ["volume", "paid", "night", "morning", "afternoon", "evening"]
HOURS_PER_DAYPART = 6


def listener_segments(
    events: DataFrame, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return each listener's k-means `segment` and `distance` from its centroid.

    The features are log play count, share of paid plays and share of plays in each quarter of the
    UTC day, all standardized. The model with the lowest training cost across `num_runs` is used.
    """
    clustered_df = _with_segment(
        _standardize_features(materialize(_build_listener_features(events))),
        num_segments,
        num_runs,
    )
    feature_indices = range(len(FEATURES))
    centroid = F.array(*(F.avg(F.col("point")[i]) for i in feature_indices))
    centroids = clustered_df.groupBy("segment").agg(centroid.alias("mean"))
    distance = F.sqrt(
        sum((F.col("point")[i] - F.col("mean")[i]) ** 2 for i in feature_indices)
    )
    return clustered_df.join(F.broadcast(centroids), "segment").select(
        "user_id", "plays", "segment", distance.alias("distance")
    )


def _build_listener_features(events: DataFrame) -> DataFrame:
    daypart = clock.floor_div(clock.hour_of_day(), HOURS_PER_DAYPART)
    play_count = F.count("*")
    conditions = [is_paid(), *(daypart == i for i in range(24 // HOURS_PER_DAYPART))]
    features = [
        F.log(play_count),
        *(F.count_if(condition) / play_count for condition in conditions),
    ]
    return (
        filter_listener_plays(events)
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            play_count.alias("plays"),
            *(feature.alias(name) for name, feature in zip(FEATURES, features))
        )
    )


def _standardize_features(features_df: DataFrame) -> DataFrame:
    """Assemble the features into a `point` array of z-scores. Constant features become 0."""
    stats = features_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    return features_df.select("user_id", "plays", F.array(*z_scores).alias("point"))


def _with_segment(scaled_df: DataFrame, num_segments: int, num_runs: int) -> DataFrame:
    if scaled_df.isEmpty():
        return scaled_df.withColumn("segment", F.lit(0))
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    with cached(
        scaled_df.withColumn("features", array_to_vector("point"))
    ) as vectors_df:
        fit_tasks = [partial(estimator.fit, vectors_df) for estimator in estimators]
        models = run_together(scaled_df.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors_df
    )
