"""Audits for key integrity, log-to-fact reconciliation, and log and catalog completeness."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import skew_join
from playmart.operators.ordered import with_previous
from playmart.plans.star import has_fact_key
from playmart.plays import (
    SONG_MATCH_KEYS,
    filter_valid_timestamps,
    count_catalog_entries,
    get_catalog_entries,
    filter_named_songs,
    filter_play_requests,
    plays,
    count_plays_per_logged_song,
)
from playmart.tables import ARTISTS, SONGPLAYS, SONGS, TIMES, USERS, Table

# (child, parent) table pairs. Each foreign key column has the same name as the parent's key.
STAR_RELATIONSHIPS = [
    (SONGPLAYS, USERS),
    (SONGPLAYS, SONGS),
    (SONGPLAYS, ARTISTS),
    (SONGPLAYS, TIMES),
    (SONGS, ARTISTS),
]

ITEMS_PER_WORD = 64
ITEMS_PER_BUCKET = 1 << 20


def find_duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's duplicate primary keys, cast to string, with their row counts."""
    duplicate_dfs = [
        df.filter(F.col(table.key).isNotNull())
        .groupBy(table.key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("key_value"),
            "row_count",
        )
        for table, df in tables.items()
    ]
    return reduce(DataFrame.union, duplicate_dfs)


def check_join_integrity(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the child rows an inner join would drop or duplicate for each star schema relationship.

    Rows with null or orphaned keys are dropped, and rows whose key is duplicated in the dimension
    fan out. The metrics are derived from per-key counts on both sides, so the join itself is never
    executed.
    """
    audit_dfs = []
    for table, dimension in STAR_RELATIONSHIPS:
        key = dimension.key
        child_count = F.col("own")
        parent_count = F.col("theirs")
        child_keys = tables[table].select(key, F.lit(True).alias("is_own"))
        parent_keys = (
            tables[dimension].filter(F.col(key).isNotNull()).select(key, F.lit(False))
        )
        key_counts = (
            child_keys.union(parent_keys)
            .groupBy(key)
            .agg(
                F.count_if("is_own").alias("own"),
                F.count_if(~F.col("is_own")).alias("theirs"),
            )
        )
        metrics = {
            "row_count": child_count,
            "null_keys": F.when(F.col(key).isNull(), child_count),
            "orphans": F.when(
                F.col(key).isNotNull() & (parent_count == 0), child_count
            ),
            "multiplied": F.when(parent_count > 1, child_count),
            "joined_rows": child_count * parent_count,
        }
        audit_dfs.append(
            key_counts.agg(
                F.lit(table.name).alias("table_name"),
                F.lit(dimension.name).alias("dimension"),
                *(
                    F.coalesce(F.sum(expr), F.lit(0)).alias(name)
                    for name, expr in metrics.items()
                ),
            )
        )
    return reduce(DataFrame.union, audit_dfs)


def fact_reconciliation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile daily song requests with fact rows, counting rejects, lookup misses and fan-out.

    Requests with a null or out-of-range `ts` are counted as `refused` under a null day.
    """
    requests = skew_join(
        filter_play_requests(events),
        count_catalog_entries(catalog),
        SONG_MATCH_KEYS,
        "left",
    )
    is_play = has_fact_key()
    match_count = F.coalesce("matches", F.lit(0))
    return requests.groupBy(
        F.when(clock.is_valid_epoch_millis(), clock.day_of()).alias("day")
    ).agg(
        F.count("*").alias("logged"),
        F.count_if(~is_play).alias("refused"),
        F.count_if(is_play & (match_count == 0)).alias("unmatched"),
        F.count_if(is_play & (match_count > 1)).alias("multiplied"),
        F.sum(F.when(is_play, F.greatest(match_count, F.lit(1))).otherwise(0)).alias(
            "fact_rows"
        ),
        F.count_distinct("sessionid", F.when(is_play, clock.millis_to_seconds())).alias(
            "distinct_ids"
        ),
        F.try_divide(
            F.count_if(is_play & (match_count > 0)), F.count_if(is_play)
        ).alias("match_rate"),
    )


def find_ambiguous_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return duplicate (title, artist) pairs in the catalog and the extra fact rows they cause."""
    ambiguous_songs = (
        get_catalog_entries(catalog)
        .groupBy(*SONG_MATCH_KEYS)
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .filter(F.col("catalog_rows") > 1)
    )
    play_count = F.coalesce("plays", F.lit(0))
    return ambiguous_songs.join(
        count_plays_per_logged_song(events), SONG_MATCH_KEYS, "left"
    ).select(
        F.col("song").alias("title"),
        F.col("artist").alias("artist_name"),
        "catalog_rows",
        "song_ids",
        play_count.alias("plays"),
        (play_count * (F.col("catalog_rows") - 1)).alias("extra_fact_rows"),
    )


def find_missing_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played songs that are missing from the catalog, with play and listener counts."""
    song_plays = filter_named_songs(plays(filter_valid_timestamps(events)))
    catalog_keys = get_catalog_entries(catalog).select(*SONG_MATCH_KEYS).distinct()
    missing_songs = (
        skew_join(song_plays, catalog_keys, SONG_MATCH_KEYS, "left_anti")
        .groupBy(*SONG_MATCH_KEYS)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            clock.start_time(F.min("ts")).alias("first_played"),
            clock.start_time(F.max("ts")).alias("last_played"),
        )
    )
    known_artists = catalog.select(
        F.col("artist_name").alias("artist"), F.lit(True).alias("known")
    )
    return skew_join(
        missing_songs,
        known_artists.distinct(),
        ["artist"],
        "left",
        keys_from=song_plays,
    ).select(*missing_songs.columns, F.col("known").isNotNull().alias("artist_known"))


def find_sequence_gaps(events: DataFrame) -> DataFrame:
    """Return gaps in each session's item numbers, which indicate requests missing from the log.

    Item numbers are packed into 64-bit bitmaps, so a typical session is shuffled as a single row.
    """
    item = F.col("iteminsession")
    session_bitmaps = (
        events.filter(F.col("sessionid").isNotNull() & (item >= 0))
        .groupBy(
            F.col("sessionid").alias("session_id"),
            (item - item % ITEMS_PER_WORD).alias("base"),
        )
        .agg(
            F.bit_or(F.expr(f"shiftleft(1L, iteminsession % {ITEMS_PER_WORD})")).alias(
                "seen"
            )
        )
    )
    bitmap = F.col("seen")
    range_starts = _decode_item_bitmap(
        bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    )
    range_ends = _decode_item_bitmap(
        bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    )
    ranges = F.arrays_zip(range_starts.alias("first"), range_ends.alias("last"))
    # Fast path for the common case where the items are contiguous from the bitmap's base.
    is_contiguous = (
        F.shiftrightunsigned(bitmap, 1).bitwiseAND(F.bitwise_not(bitmap)) == 0
    )
    last_item = F.col("base") + (F.bit_count(bitmap) - 1)
    single_range = F.array(
        F.struct(F.col("base").alias("first"), last_item.alias("last"))
    )
    logged_ranges = session_bitmaps.select(
        "session_id", F.inline(F.when(is_contiguous, single_range).otherwise(ranges))
    )
    ranges_with_previous = with_previous(
        logged_ranges,
        ["last"],
        keys=["session_id"],
        order=["first"],
        bucket=clock.floor_div("first", ITEMS_PER_BUCKET),
    )
    expected_start = F.coalesce(F.col("previous.last") + 1, F.lit(0))
    return ranges_with_previous.filter(F.col("first") > expected_start).select(
        "session_id",
        expected_start.alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - expected_start).cast("long").alias("missing"),
    )


def _decode_item_bitmap(bitmap: Column) -> Column:
    """Return the item numbers for the set bits of a bitmap that starts at `base`."""
    positions = F.sequence(F.lit(0), F.lit(ITEMS_PER_WORD - 1))
    set_positions = F.filter(positions, lambda pos: F.getbit(bitmap, pos) == 1)
    return F.transform(set_positions, lambda pos: F.col("base") + pos)
