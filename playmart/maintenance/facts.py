"""Fact table variants: one deduplicated to a row per play, and one denormalized for export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.ordering import nulls_last
from playmart.operators.joins import fits_broadcast, popular_join, skew_join
from playmart.plans.deliveries import request_id
from playmart.plays import (
    SONG_MATCH_KEYS,
    get_catalog_entries,
    filter_named_songs,
    plays,
)
from playmart.scratch import materialize
from playmart.tables import ID_TEXT, TEXT, TIME, Table

UNIQUE_PLAYS = Table(
    "unique_plays",
    {
        "play_id": TEXT,
        "user_id": "BIGINT",
        "session_id": "BIGINT",
        "item_in_session": "INT",
        "ts": "BIGINT",
        "song_id": ID_TEXT,
        "artist_id": ID_TEXT,
        "candidates": "BIGINT",
    },
    key="play_id",
    partitioned_by=(),
)

WIDE_PLAYS = Table(
    "wide_plays",
    {
        "songplay_id": TEXT,
        "start_time": TIME,
        "user_id": "BIGINT",
        "level": TEXT,
        "song_id": TEXT,
        "artist_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": TEXT,
        "title": TEXT,
        "release_year": "INT",
        "artist_name": TEXT,
        "artist_location": TEXT,
        "weekday": "INT",
        "hour": "INT",
        "year": "INT",
        "month": "INT",
    },
    key="songplay_id",
    partitioned_by=("year", "month"),
)

_ID_COLUMNS = ["song_id", "artist_id"]


def build_unique_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per distinct play, with a stable id and the song match closest in duration."""
    length_key = F.coalesce(F.col("length").cast("string"), F.lit("unknown")).alias(
        "length_key"
    )
    join_keys = [*SONG_MATCH_KEYS, "length_key"]
    # Compute the fingerprint first, so that the other columns are pruned before any shuffle.
    projected = plays(events).select(
        request_id(),
        F.col("userid").alias("user_id"),
        F.col("sessionid").alias("session_id"),
        F.col("iteminsession").alias("item_in_session"),
        "ts",
        *SONG_MATCH_KEYS,
        "length",
        length_key,
    )
    song_matches = materialize(
        _match_songs_by_duration(filter_named_songs(projected), catalog)
    )
    matched = skew_join(
        projected.drop("length"), song_matches, join_keys, "left"
    ).fillna(0, ["candidates"])
    deduplicated = matched.drop(*join_keys).distinct()
    return deduplicated.withColumn("play_id", F.lower(F.hex("request_id"))).select(
        *UNIQUE_PLAYS.columns
    )


def _match_songs_by_duration(play_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each logged title, artist and length to the catalog song with the nearest duration.

    Logged lengths and catalog durations are sorted together, so each length is compared only with
    its two neighbours. A title's window grows with its distinct durations, not its play count.
    """
    catalog_songs = get_catalog_entries(catalog).filter(F.col("song_id").isNotNull())
    ids = nulls_last(*_ID_COLUMNS)
    title_stats = catalog_songs.groupBy(*SONG_MATCH_KEYS).agg(
        F.min(ids).alias("least_ids"), F.count_distinct("song_id").alias("candidates")
    )
    catalog_durations = (
        catalog_songs.filter(F.col("duration").isNotNull())
        .groupBy(*SONG_MATCH_KEYS, F.col("duration").alias("length"))
        .agg(F.min(ids).alias("ids"))
    )
    logged_lengths = play_events.select(
        *SONG_MATCH_KEYS, "length", "length_key"
    ).distinct()

    candidate = F.when(F.col("ids").isNotNull(), F.struct("length", "ids"))
    neighbours = []
    for direction in (F.asc_nulls_first, F.desc_nulls_first):
        window = Window.partitionBy(*SONG_MATCH_KEYS).orderBy(direction("length"))
        neighbour = F.last(candidate, ignorenulls=True).over(window)
        distance = F.abs(neighbour["length"] - F.col("length")).alias("distance")
        neighbours.append(
            F.when(
                neighbour.isNotNull(), F.struct(distance, neighbour["ids"].alias("ids"))
            )
        )
    return (
        logged_lengths.unionByName(catalog_durations, allowMissingColumns=True)
        .withColumn("nearest", F.least(*neighbours))
        .filter(F.col("length_key").isNotNull())
        .join(title_stats, SONG_MATCH_KEYS)
        .withColumn("chosen", F.coalesce("nearest.ids", "least_ids"))
        .select(
            *SONG_MATCH_KEYS,
            "length_key",
            "chosen.song_id",
            "chosen.artist_id",
            "candidates",
        )
    )


def build_wide_plays(
    fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join each fact row to its dimension attributes, using the smallest row if several match.

    If songs or artists are too large to broadcast, both are first joined to the fact table's
    distinct id pairs. A single join then adds both to the fact, shuffling only plays of rare songs.
    """
    songs = songs.withColumnRenamed("year", "release_year")
    artists = artists.withColumnsRenamed(
        {"name": "artist_name", "location": "artist_location"}
    )
    songs = _deduplicate_dimension(songs, ["song_id"], ["title", "release_year"])
    artists = _deduplicate_dimension(
        artists, ["artist_id"], ["artist_name", "artist_location"]
    )
    users = _deduplicate_dimension(
        users, ["user_id", "level"], ["first_name", "last_name", "gender"]
    )
    if fits_broadcast(songs) and fits_broadcast(artists):
        wide = fact.join(songs, "song_id", "left").join(artists, "artist_id", "left")
    else:
        export_columns = [name for name in fact.columns if name in WIDE_PLAYS.columns]
        fact = materialize(fact.select(*export_columns))
        id_pairs = materialize(fact.select(*_ID_COLUMNS).distinct())
        enriched_pairs = skew_join(id_pairs, songs, ["song_id"], "left")
        enriched_pairs = skew_join(
            enriched_pairs, artists, ["artist_id"], "left", keys_from=id_pairs
        )
        # Wrap the ids in a struct to make the join null-safe.
        join_key = F.struct(*_ID_COLUMNS).alias("_pair")
        enriched_pairs = materialize(
            enriched_pairs.select("*", join_key).drop(*_ID_COLUMNS)
        )
        wide = popular_join(
            fact.select("*", join_key), enriched_pairs, ["_pair"], "left"
        )
    wide = skew_join(wide, users, ["user_id", "level"], "left", keys_from=fact)
    calendar_columns = {
        "weekday": clock.weekday_of("start_time"),
        "hour": F.hour("start_time"),
        "year": F.year("start_time"),
        "month": F.month("start_time"),
    }
    return wide.withColumns(calendar_columns).select(*WIDE_PLAYS.columns)


def _deduplicate_dimension(
    dimension: DataFrame, keys: list[str], value_columns: list[str]
) -> DataFrame:
    """Keep the smallest row per key, materialized so that Spark knows its size before a join."""
    deduplicated = dimension.groupBy(*keys).agg(
        F.min(nulls_last(*value_columns)).alias("least")
    )
    return materialize(
        deduplicated.select(*keys, *(f"least.{name}" for name in value_columns))
    )
