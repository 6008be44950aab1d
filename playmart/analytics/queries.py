"""Entry points that run the analytics queries on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import audience, charts, sequences, sessions, sketches, traffic
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse, new_load_id


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per listening session."""
    return sessions.session_summary(Dataset(spark, data_dir).events)


def session_length_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of session lengths for each subscription level."""
    return sessions.session_length_by_level(Dataset(spark, data_dir).events)


def return_gap_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's inactivity gaps between sessions."""
    return sessions.return_gap_by_user(Dataset(spark, data_dir).events)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day, for capacity planning."""
    return sessions.concurrent_sessions(Dataset(spark, data_dir).events)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users."""
    return audience.rolling_active_users(Dataset(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention in subsequent weeks."""
    return audience.cohort_retention(Dataset(spark, data_dir).events)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest and current streaks of consecutive active days."""
    return audience.listening_streaks(Dataset(spark, data_dir).events)


def subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly opening and closing subscriber counts, with additions and churn."""
    return audience.subscriber_movement(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from first free play to paid play."""
    return audience.upgrade_funnel(Dataset(spark, data_dir).events)


def listener_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of usage metrics per listener."""
    return audience.listener_profile(Dataset(spark, data_dir).events)


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by gender, level and month, with all subtotals."""
    return audience.demographic_cube(Dataset(spark, data_dir).events)


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by app, OS and device."""
    return audience.device_usage(Dataset(spark, data_dir).events)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by weekday and hour."""
    return traffic.weekday_hour_profile(Dataset(spark, data_dir).events)


def hourly_plays_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly plays with previous weeks to detect outages and spikes."""
    return traffic.hourly_plays_vs_baseline(Dataset(spark, data_dir).events)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 40 songs with their previous positions."""
    dataset = Dataset(spark, data_dir)
    return charts.weekly_song_chart(dataset.events, dataset.catalog)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three artists with the most listeners in each location."""
    dataset = Dataset(spark, data_dir)
    return charts.top_artists_by_location(dataset.events, dataset.catalog)


def artist_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly plays, listeners and growth per artist."""
    dataset = Dataset(spark, data_dir)
    return charts.artist_monthly_summary(dataset.events, dataset.catalog)


def catalog_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalog and played song counts by release decade."""
    dataset = Dataset(spark, data_dir)
    return charts.catalog_by_decade(dataset.events, dataset.catalog)


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate artists and their plays on a grid of artist coordinates."""
    dataset = Dataset(spark, data_dir)
    return charts.artist_origin_grid(dataset.events, dataset.catalog)


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of plays by song rank."""
    return charts.popularity_concentration(Dataset(spark, data_dir).events)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate."""
    return sequences.song_skip_rates(Dataset(spark, data_dir).events)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs that most often follow each song."""
    dataset = Dataset(spark, data_dir)
    return sequences.next_songs(dataset.events, dataset.catalog)


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over the song transition graph."""
    dataset = Dataset(spark, data_dir)
    return sequences.song_flow_rank(dataset.events, dataset.catalog)


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten nearest neighbours by Jaccard similarity of their sessions."""
    dataset = Dataset(spark, data_dir)
    return sequences.similar_songs(dataset.events, dataset.catalog)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that account for at least 0.1% of all plays, with estimated counts."""
    return sketches.heavy_hitter_songs(Dataset(spark, data_dir).events)


def approx_return_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between a listener's session starts."""
    return sketches.return_gap_quantiles(Dataset(spark, data_dir).events)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise listener overlap among the fifty most played artists."""
    return sketches.audience_overlap(Dataset(spark, data_dir).events)


def approx_listeners_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily listener sketches and estimate listeners per location from the sketches alone."""
    warehouse = Warehouse.scratch(spark)
    daily_sketches = sketches.daily_listener_sketches(Dataset(spark, data_dir).events)
    warehouse.append(sketches.LISTENER_SKETCHES, daily_sketches, new_load_id())
    return sketches.listeners_by_location(warehouse.read(sketches.LISTENER_SKETCHES))
