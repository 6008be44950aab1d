"""Build the songplay fact table and its four dimensions from the two staging tables.

The star schema preserves the source data. A play that matches several catalog rows fans out to
several fact rows, and dimensions are deduplicated by full row, not by key. `playmart.quality`
measures the effect, and `playmart.maintenance` builds variants with unique keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import lookup_join
from playmart.plays import SONG_MATCH_KEYS, get_catalog_entries, filter_play_requests
from playmart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)

# Maps each dimension to its source staging table and the source columns that populate it.
DIMENSIONS = {
    USERS: (STAGING_EVENTS, ["userid", "firstname", "lastname", "gender", "level"]),
    SONGS: (STAGING_SONGS, ["song_id", "title", "artist_id", "year", "duration"]),
    ARTISTS: (
        STAGING_SONGS,
        [
            "artist_id",
            "artist_name",
            "artist_location",
            "artist_latitude",
            "artist_longitude",
        ],
    ),
}


def build_songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one row per play and matching catalog row. Unmatched plays get null catalog ids."""
    return offered_songplays(events.filter(has_fact_key()), catalog).select(
        *SONGPLAYS.columns
    )


def offered_songplays(
    events: DataFrame, catalog: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build candidate songplay rows, keeping each request's `ts` and `passthrough_columns`.

    Requests without a valid timestamp or session are included with a null key. For a small load,
    a large catalog is pre-filtered to the rows that can match before the join.
    """
    catalog_ids = get_catalog_entries(catalog).select(
        *SONG_MATCH_KEYS, "song_id", "artist_id"
    )
    matched = lookup_join(
        filter_play_requests(events), catalog_ids, SONG_MATCH_KEYS, "left"
    )
    return with_fact_columns(matched).select(
        *SONGPLAYS.quarantine().columns, *passthrough_columns
    )


def with_fact_columns(requests: DataFrame) -> DataFrame:
    """Add the fact columns that need no catalog lookup. The id hashes session and start second."""
    key_text = F.concat(
        F.col("sessionid").cast("string"), F.col("start_time").cast("string")
    )
    return (
        requests.withColumn(
            "start_time", F.when(clock.is_valid_epoch_millis(), clock.start_time())
        )
        .withColumn("songplay_id", F.md5(key_text))
        .withColumnsRenamed({"userid": "user_id", "sessionid": "session_id"})
    )


def users(events: DataFrame) -> DataFrame:
    """Return distinct user profiles from song requests. Level or name changes yield extra rows."""
    return select_dimension_rows(USERS, events).distinct()


def songs(catalog: DataFrame) -> DataFrame:
    """Return every distinct version of each song in the catalog."""
    return select_dimension_rows(SONGS, catalog).distinct()


def build_artist_rows(catalog: DataFrame) -> DataFrame:
    """Return every distinct version of each artist in the catalog."""
    return select_dimension_rows(ARTISTS, catalog).distinct()


def select_dimension_rows(
    dimension: Table, staged: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Project staged rows onto the dimension's schema, keeping `passthrough_columns`."""
    source, columns = DIMENSIONS[dimension]
    source_rows = filter_play_requests(staged) if source == STAGING_EVENTS else staged
    return source_rows.select(*columns, *passthrough_columns).toDF(
        *dimension.columns, *passthrough_columns
    )


def times(fact: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one time dimension row per fact row, using the ISO week but the calendar year."""
    return fact.select(
        "start_time",
        F.hour("start_time").alias("hour"),
        F.dayofmonth("start_time").alias("day"),
        F.weekofyear("start_time").alias("week"),
        F.month("start_time").alias("month"),
        F.year("start_time").alias("year"),
        clock.weekday_of("start_time").alias("weekday"),
        *passthrough_columns,
    )


def has_fact_key() -> Column:
    return clock.is_valid_epoch_millis() & F.col("sessionid").isNotNull()
