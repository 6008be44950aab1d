"""Filters that define a play, and joins that match plays to catalog songs.

A client with a faulty clock can log a `ts` that is out of range for a date or timestamp, such as
one in nanoseconds. Such plays still count in results that need neither type. Other results apply
`filter_valid_timestamps` first. The fact table quarantines these plays, and `fact_reconciliation`
reports them as rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import skew_join

# Values of the activity log's `page` and `level` columns.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
FREE = "free"
PAID = "paid"

# Plays join to the catalog on title and artist name. Both must match exactly; nulls never match.
SONG_MATCH_KEYS = ["song", "artist"]
SESSION_KEYS = ["userid", "sessionid"]


def has_play_key() -> Column:
    return F.col("ts").isNotNull() & F.col("sessionid").isNotNull()


def is_paid() -> Column:
    return F.col("level").eqNullSafe(PAID)


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep requests whose `ts` fits a date or timestamp, with a margin for surrounding periods."""
    return events.filter(clock.is_valid_epoch_millis(limit=clock.CALENDAR_MILLIS))


def filter_play_requests(events: DataFrame) -> DataFrame:
    """Keep all song requests, including those too incomplete to count as plays."""
    return events.filter(F.col("page") == PLAY_PAGE)


def plays(events: DataFrame) -> DataFrame:
    """Keep song requests with a non-null timestamp and session id, without deduplicating."""
    return filter_play_requests(events).filter(has_play_key())


def filter_listener_plays(events: DataFrame) -> DataFrame:
    """Keep plays with a non-null user id."""
    return plays(events).filter(F.col("userid").isNotNull())


def get_day_range(df: DataFrame) -> DataFrame:
    """Return one row with the `first_day` and `last_day` of `ts` as epoch days; null if empty."""
    return df.agg(
        clock.epoch_day(F.min("ts")).alias("first_day"),
        clock.epoch_day(F.max("ts")).alias("last_day"),
    )


def filter_named_songs(df: DataFrame) -> DataFrame:
    """Keep rows where both `song` and `artist` are non-null."""
    return df.filter(F.col("song").isNotNull() & F.col("artist").isNotNull())


def count_plays_per_logged_song(events: DataFrame) -> DataFrame:
    """Count `plays` per song and artist, as spelled in the log."""
    return (
        filter_named_songs(plays(events))
        .groupBy(*SONG_MATCH_KEYS)
        .agg(F.count("*").alias("plays"))
    )


def get_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with non-null join keys, renamed to the log's column names."""
    return filter_named_songs(
        catalog.withColumnsRenamed({"title": "song", "artist_name": "artist"})
    )


def count_catalog_entries(catalog: DataFrame, *columns: str) -> DataFrame:
    """Count catalog rows as `matches`, grouped by title, artist name and `columns`."""
    return (
        get_catalog_entries(catalog)
        .groupBy(*SONG_MATCH_KEYS, *columns)
        .agg(F.count("*").alias("matches"))
    )


def build_song_lookup(catalog: DataFrame) -> DataFrame:
    """Build a lookup of one `song_id` per title and artist name, taking the minimum if several."""
    entries_with_id = get_catalog_entries(catalog).filter(F.col("song_id").isNotNull())
    return entries_with_id.groupBy(*SONG_MATCH_KEYS).agg(
        F.min("song_id").alias("song_id")
    )


def with_song_id(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `song_id` from the catalog without join fan-out, dropping unmatched rows."""
    return skew_join(df, build_song_lookup(catalog), SONG_MATCH_KEYS)


def with_artist_id(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each row once per matching `artist_id`, with the number of `fact_rows` it represents.

    Summing `fact_rows` gives the fact table row count without expanding duplicate matches.
    """
    entries_with_id = get_catalog_entries(catalog).filter(
        F.col("artist_id").isNotNull()
    )
    match_counts = entries_with_id.groupBy(*SONG_MATCH_KEYS, "artist_id").agg(
        F.count("*").alias("fact_rows")
    )
    return skew_join(df, match_counts, SONG_MATCH_KEYS)
