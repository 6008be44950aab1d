"""Run the streaming jobs on a dataset directory until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.dataset import Dataset
from playmart.streaming import ingest, stretches, totals, upgrades
from playmart.tables import SONGPLAYS
from playmart.warehouse import Warehouse


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage log records, and return an ingestion summary per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_log(
        dataset.log_record_stream, warehouse, dataset.json_paths
    ).awaitTermination()
    return ingest.ingest_summary(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songplays fact table from the event stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.grow_fact(
        dataset.event_stream, warehouse, dataset.catalog
    ).awaitTermination()
    return warehouse.read(SONGPLAYS)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct listeners per hour and subscription level."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals.track_hourly_plays(dataset.event_stream, warehouse).awaitTermination()
    return totals.HOURLY_PLAYS.current(warehouse)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs per 24-hour window, sliding every six hours."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals.track_trending_songs(dataset.event_stream, warehouse).awaitTermination()
    return totals.TRENDING_SONGS.current(warehouse)


def stream_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving plays per day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals.track_late_plays(
        dataset.log_record_stream, warehouse, dataset.json_paths
    ).awaitTermination()
    return totals.DAILY_PLAYS.current(warehouse)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on inactivity gaps of over 30 minutes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stretches.track_stretches(dataset.event_stream, warehouse).awaitTermination()
    return stretches.STRETCHES.current(warehouse)


def stream_upgrade_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's plays in the hour before a subscription upgrade."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upgrades.track_upgrade_contexts(dataset.event_stream, warehouse).awaitTermination()
    return upgrades.UPGRADE_CONTEXTS.current(warehouse)
