"""Entry points for training and testing the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.models import forecast, listeners, matcher, recommender, segments, tastes
from playmart.sources.dataset import Dataset


def predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's four-week churn probability and actual outcome."""
    return listeners.predict_lapse(Dataset(spark, data_dir).events)


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-tier listener's four-week upgrade probability and actual outcome."""
    return listeners.predict_upgrade(Dataset(spark, data_dir).events)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by play volume, subscription tier and time of day."""
    return segments.listener_segments(Dataset(spark, data_dir).events)


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly play counts for the log's last week."""
    return forecast.forecast_last_week(Dataset(spark, data_dir).events)


def learned_catalog_match(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01 00:00:00"
) -> DataFrame:
    """Predict match probabilities for labels from `cutoff` onward, training on earlier labels."""
    dataset = Dataset(spark, data_dir)
    return matcher.score_later_labels(
        dataset.table("match_labels"), dataset.catalog, cutoff
    )


def recommend_songs(
    spark: SparkSession, data_dir: str, favourite_scenes: int = 3
) -> DataFrame:
    """Recommend ten unplayed songs per listener, holding out the log's last two weeks."""
    dataset = Dataset(spark, data_dir)
    training_plays = recommender.get_training_plays(dataset.events, dataset.catalog)
    return recommender.recommend_songs(
        training_plays, favourite_scenes=favourite_scenes
    )


def artist_communities(
    spark: SparkSession, data_dir: str, min_gain: float = 0.005
) -> DataFrame:
    """Detect communities of artists that the same listeners play together."""
    dataset = Dataset(spark, data_dir)
    return tastes.detect_artist_communities(dataset.events, dataset.catalog, min_gain)


def song_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32, power_steps: int = 4
) -> DataFrame:
    """Compute an embedding for each catalog song, for radio and similarity search."""
    dataset = Dataset(spark, data_dir)
    return tastes.song_embeddings(
        dataset.events, dataset.catalog, dimensions, power_steps
    )
