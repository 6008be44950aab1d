"""Standard listening metrics, computed from play counts and the song dimension.

Each play count row represents `fact_rows` fact table rows and has only the columns its metric
needs. Counts come from the stored fact table, or directly from staging without building it.

Ties are broken by ascending grouping key, nulls last, so that results are deterministic.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import fits_broadcast, skew_join
from playmart.plays import (
    SONG_MATCH_KEYS,
    count_catalog_entries,
    plays,
    count_plays_per_logged_song,
)
from playmart.scratch import materialize

REPORT_COLUMNS = {
    "section": "string",
    "subject": "string",
    "title": "string",
    "row_count": "bigint",
    "active_users": "bigint",
    "value": "double",
}


def build_stored_counts(
    fact: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Build play counts for all metrics, including `rejected` plays with an out-of-range `ts`."""
    common_columns = ["user_id", "session_id", "level", "location", "song_id"]
    play_counts = fact.select(
        *common_columns,
        F.hour("start_time").alias("hour"),
        clock.epoch_seconds("start_time").alias("second"),
    )
    if rejected is not None:
        out_of_range = rejected.dropna(subset=["ts", "session_id"])
        play_counts = play_counts.union(
            out_of_range.select(
                *common_columns, clock.start_hour(), clock.millis_to_seconds()
            )
        )
    return play_counts.withColumn("fact_rows", F.lit(1))


def build_song_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build play counts by `song_id`, pre-aggregating to avoid join skew from popular songs."""
    matched = count_plays_per_logged_song(events).join(
        count_catalog_entries(catalog, "song_id"), SONG_MATCH_KEYS
    )
    return matched.select(
        "song_id", (F.col("plays") * F.col("matches")).alias("fact_rows")
    )


def build_hour_counts(events: DataFrame, catalog: DataFrame, hour: Column) -> DataFrame:
    """Build play counts by the given `hour` expression.

    If the duplicate catalog songs can be broadcast, plays are aggregated map-side, so each scan
    task shuffles at most 24 rows. Otherwise they are pre-aggregated before the join, which leaves
    at most 24 rows per song.
    """
    duplicate_songs = _find_duplicate_catalog_songs(catalog)
    play_hours = plays(events).select(*SONG_MATCH_KEYS, hour.alias("hour"))
    if fits_broadcast(duplicate_songs):
        counts = play_hours.withColumn("count", F.lit(1))
    else:
        counts = play_hours.groupBy(*play_hours.columns).count()
    matched = counts.join(duplicate_songs, SONG_MATCH_KEYS, "left")
    return matched.select(
        "hour", (F.col("count") * _rows_per_play()).alias("fact_rows")
    )


def build_listener_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per play with its `fact_rows` weight, for listener and session metrics."""
    matched = skew_join(
        build_session_plays(events),
        _find_duplicate_catalog_songs(catalog),
        SONG_MATCH_KEYS,
        "left",
    )
    return matched.withColumn("fact_rows", _rows_per_play())


def build_session_plays(events: DataFrame) -> DataFrame:
    """Return plays with their epoch `second`, which is all that `mean_return_gap` needs."""
    renamed = plays(events).withColumnsRenamed(
        {"userid": "user_id", "sessionid": "session_id"}
    )
    return renamed.withColumn("second", clock.millis_to_seconds())


def most_played_song(play_counts: DataFrame, songs: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` songs by play count, among plays that match the catalog."""
    return _select_top_k(
        _count_plays_by(play_counts, songs, ["song_id", "title"], "songs_played"),
        "songs_played",
        k,
    )


def most_played_title(
    play_counts: DataFrame, songs: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top `k` titles by play count, combining songs that share a title."""
    return _select_top_k(
        _count_plays_by(play_counts, songs, ["title"], "play_count"), "play_count", k
    )


def peak_hour(play_counts: DataFrame) -> DataFrame:
    """Return the UTC hour of the day with the most plays across all dates."""
    return _select_top_k(_sum_plays_by_hour(play_counts), "total_plays", 1)


def plays_by_hour(play_counts: DataFrame) -> DataFrame:
    """Return totals for each UTC hour of the day with plays, ranked busiest first in `position`."""
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("total_plays"), "hour", "total_plays"))
    )
    # At most 24 rows are collected into the array.
    ranked = _sum_plays_by_hour(play_counts).select(
        F.posexplode(ranking).alias("index", "entry")
    )
    return ranked.select(
        "entry.hour", "entry.total_plays", (F.col("index") + 1).alias("position")
    )


def top_locations(play_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` listener locations by play count, with active users and plays per user."""
    totals = play_counts.groupBy("location").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.sum("fact_rows").alias("total_plays"),
    )
    top_k = totals.orderBy(F.desc("total_plays"), F.asc_nulls_last("location")).limit(k)
    return top_k.withColumn(
        "avg_plays_per_user", F.try_divide("total_plays", "active_users")
    )


def plays_per_session_by_level(play_counts: DataFrame) -> DataFrame:
    """Return average plays per session id by level. A session that changes level counts in both."""
    ratio = F.try_divide(F.sum("fact_rows"), F.count_distinct("session_id"))
    return play_counts.groupBy("level").agg(ratio.alias("avg_plays_per_session"))


def mean_return_gap(session_plays: DataFrame) -> DataFrame:
    """Return the mean days between a user's session starts, to two decimals, or null if no gaps.

    A user's gaps add up to their last start minus their first, so no sorting is needed.
    """
    session_starts = session_plays.groupBy("user_id", "session_id").agg(
        F.min("second").alias("start")
    )
    per_user = session_starts.groupBy("user_id").agg(
        (F.max("start") - F.min("start")).cast("decimal(20,0)").alias("seconds"),
        (F.count("*") - 1).alias("gaps"),
    )
    # Round half up to hundredths of a day with integer division, as doubles can misround ties.
    divisor = F.nullif(F.sum("gaps"), F.lit(0)) * (clock.SECONDS_PER_DAY // 100)
    hundredths = F.call_function("div", 2 * F.sum("seconds") + divisor, 2 * divisor)
    return per_user.agg((hundredths / 100).alias("gap_in_days"))


def full_report(play_counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Union the five key metrics into one DataFrame, with a `section` for each."""
    sections = [
        build_report_section(
            "most_played_song",
            most_played_song(play_counts, songs),
            subject="song_id",
            title="title",
            row_count="songs_played",
        ),
        build_report_section(
            "peak_hour",
            peak_hour(play_counts),
            subject=F.format_string("%02d:00", "hour"),
            row_count="total_plays",
        ),
        build_report_section(
            "top_locations",
            top_locations(play_counts),
            subject="location",
            row_count="total_plays",
            active_users="active_users",
            value="avg_plays_per_user",
        ),
        build_report_section(
            "plays_per_session_by_level",
            plays_per_session_by_level(play_counts),
            subject="level",
            value="avg_plays_per_session",
        ),
        build_report_section(
            "mean_return_gap", mean_return_gap(play_counts), value="gap_in_days"
        ),
    ]
    return reduce(DataFrame.union, sections)


def build_report_section(
    section: str, df: DataFrame, **columns: Column | str
) -> DataFrame:
    """Project `df` onto the report schema. Fields not mapped in `columns` are null."""
    expressions = {
        name: F.col(column) if isinstance(column, str) else column
        for name, column in columns.items()
    }
    expressions["section"] = F.lit(section)
    return df.select(
        [
            expressions.get(name, F.lit(None)).cast(sql_type).alias(name)
            for name, sql_type in REPORT_COLUMNS.items()
        ]
    )


def _count_plays_by(
    play_counts: DataFrame, songs: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Sum plays by `keys`, pre-aggregating to one row per song to avoid join skew."""
    counts = play_counts.dropna(subset=["song_id"]).groupBy("song_id")
    counts = counts.agg(F.sum("fact_rows").alias("count"))
    return (
        counts.join(songs, "song_id")
        .groupBy(*keys)
        .agg(F.sum("count").alias(output_column))
    )


def _sum_plays_by_hour(play_counts: DataFrame) -> DataFrame:
    return play_counts.groupBy("hour").agg(F.sum("fact_rows").alias("total_plays"))


def _find_duplicate_catalog_songs(catalog: DataFrame) -> DataFrame:
    """Find songs with multiple catalog entries, the only ones whose fan-out changes play counts.

    They are rare, so once their size is known they can be broadcast even for a very large catalog.
    """
    duplicate_songs = count_catalog_entries(catalog).filter(F.col("matches") > 1)
    return (
        duplicate_songs
        if fits_broadcast(duplicate_songs)
        else materialize(duplicate_songs)
    )


def _rows_per_play() -> Column:
    return F.coalesce("matches", F.lit(1))


def _select_top_k(totals: DataFrame, measure: str, k: int) -> DataFrame:
    tie_breakers = [
        F.asc_nulls_last(name) for name in totals.columns if name != measure
    ]
    return totals.orderBy(F.desc(measure), *tie_breakers).limit(k)
