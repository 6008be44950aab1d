"""Data quality queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.quality import audits, identities, matching, profiles
from playmart.scratch import materialize
from playmart.sources.dataset import Dataset
from playmart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIMES,
    USERS,
    Table,
)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables."""
    data = Dataset(spark, data_dir)
    events_profile = profiles.compute_column_profile(STAGING_EVENTS, data.events)
    return events_profile.union(
        profiles.compute_column_profile(STAGING_SONGS, data.catalog)
    )


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types seen in the raw log each day."""
    data = Dataset(spark, data_dir)
    return profiles.detect_schema_drift(data.log_records, data.json_paths)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the five star schema tables."""
    return audits.find_duplicate_keys(_build_star_tables(Dataset(spark, data_dir)))


def star_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each star schema join would drop or duplicate."""
    return audits.check_join_integrity(_build_star_tables(Dataset(spark, data_dir)))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged song requests with fact rows by day."""
    data = Dataset(spark, data_dir)
    return audits.fact_reconciliation(data.events, data.catalog)


def ambiguous_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog entries that cause join fan-out in the fact table."""
    data = Dataset(spark, data_dir)
    return audits.find_ambiguous_matches(data.events, data.catalog)


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played songs that are missing from the catalog."""
    data = Dataset(spark, data_dir)
    return audits.find_missing_songs(data.events, data.catalog)


def lost_requests_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's item numbers."""
    return audits.find_sequence_gaps(Dataset(spark, data_dir).events)


def normalized_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog matches for unmatched plays, ignoring case, whitespace and Unicode form."""
    data = Dataset(spark, data_dir)
    return matching.match_by_normalized_text(data.events, data.catalog)


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog matches for unmatched plays by title edit distance."""
    data = Dataset(spark, data_dir)
    return matching.match_by_edit_distance(data.events, data.catalog)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs that are linked by shared names."""
    return identities.artist_identity_groups(Dataset(spark, data_dir).catalog)


def _build_star_tables(data: Dataset) -> dict[Table, DataFrame]:
    """Build the star tables, materializing the fact join once with only the audited key columns."""
    key_columns = [table.key for table in STAR_TABLES]
    fact = materialize(
        star.build_songplay_rows(data.events, data.catalog).select(*key_columns)
    )
    return {
        SONGPLAYS: fact,
        USERS: star.users(data.events).dropna(subset=[USERS.key]),
        SONGS: star.songs(data.catalog).dropna(subset=[SONGS.key]),
        ARTISTS: star.build_artist_rows(data.catalog).dropna(subset=[ARTISTS.key]),
        TIMES: star.times(fact),
    }
