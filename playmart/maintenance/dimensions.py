"""Dimensions with one row per key, and the upserts that keep them current.

An upsert keeps the highest-precedence version of each key, so it is idempotent and independent of
delivery order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.ordering import max_by_measure
from playmart.operators.joins import skew_join
from playmart.operators.ordered import with_run_number
from playmart.plays import filter_valid_timestamps, filter_play_requests
from playmart.scratch import materialize
from playmart.tables import ARTISTS, SONGS, TEXT, TIME, USERS, Table
from playmart.warehouse import Warehouse

# Sort each user's plays in one-minute buckets, so even a shared account's day spreads across tasks.
LEVEL_BUCKET_MILLIS = 60_000

CURRENT_USERS = Table(
    "current_users", {**USERS.columns, "last_ts": "BIGINT"}, "user_id", ()
)
CURRENT_SONGS = Table(
    "current_songs",
    {**SONGS.columns, "landed_at": TIME, "file_path": TEXT, "line_no": "BIGINT"},
    "song_id",
    (),
)
RESOLVED_ARTISTS = Table(
    "resolved_artists",
    {**ARTISTS.columns, "names": "BIGINT", "songs": "BIGINT"},
    "artist_id",
    (),
)
LEVEL_HISTORY = Table(
    "user_level_history",
    {
        "user_id": "BIGINT",
        "version": "INT",
        "level": TEXT,
        "valid_from": TIME,
        "valid_to": TIME,
        "is_current": "BOOLEAN",
        "plays": "BIGINT",
    },
    "user_id",
    (),
)

# Versions are compared on these columns in order, with nulls lowest. The greatest version is kept.
_USER_PRECEDENCE = ["last_ts", "level", "last_name", "first_name", "gender"]
_SONG_PRECEDENCE = [
    "landed_at",
    "file_path",
    "line_no",
    "year",
    "duration",
    "title",
    "artist_id",
]

_VOTE_VALUE_COLUMNS = ["text", "latitude", "longitude"]


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert each user's latest profile into `current_users`.

    Late-arriving events never overwrite a newer profile. Returns the updated table with the merge
    `action` for each row.
    """
    profiles = (
        filter_play_requests(events)
        .filter(F.col("userid").isNotNull() & F.col("ts").isNotNull())
        .groupBy(
            F.col("userid").alias("user_id"),
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "gender",
            "level",
        )
        .agg(F.max("ts").alias("last_ts"))
    )
    return _merge(
        warehouse, CURRENT_USERS, profiles, _USER_PRECEDENCE, USERS.column_names[1:]
    )


def merge_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert catalog rows into `current_songs` and return the table with each row's `action`.

    Rows with delivery metadata (`landed_at`, `file_path` and `line_no`) replace rows that landed
    earlier and rows without that metadata.
    """
    missing_columns = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in CURRENT_SONGS.columns.items()
        if name not in catalog.columns
    }
    versions = catalog.filter(F.col("song_id").isNotNull()).withColumns(missing_columns)
    return _merge(
        warehouse, CURRENT_SONGS, versions, _SONG_PRECEDENCE, SONGS.column_names[1:]
    )


def _merge(
    warehouse: Warehouse,
    table: Table,
    versions: DataFrame,
    precedence_columns: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    warehouse.create(table)
    existing = warehouse.read(table).withColumn("is_stored", F.lit(True))
    incoming = versions.select(*table.columns).withColumn("is_stored", F.lit(False))
    compared = (
        existing.union(incoming)
        .groupBy(table.key)
        .agg(
            F.max(F.struct(*precedence_columns)).alias("after"),
            F.max(F.when(F.col("is_stored"), F.struct(*tracked_columns))).alias(
                "before"
            ),
        )
        .select(table.key, "after.*", "before")
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*tracked_columns), "unchanged")
        .otherwise("updated")
    )
    merged = materialize(compared.select(*table.columns, action.alias("action")))
    warehouse.replace(table, merged.drop("action"))
    return merged


def resolve_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates."""

    def build_candidate(field: str, is_valid: Column, **values: Column) -> Column:
        value_columns = [
            values.get(column, F.lit(None)).alias(column)
            for column in _VOTE_VALUE_COLUMNS
        ]
        return F.when(is_valid, F.struct(F.lit(field).alias("field"), *value_columns))

    name = F.col("artist_name")
    location = F.col("artist_location")
    song_id = F.col("song_id")
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    # Invalid candidates are null. They count toward no field but retain artists with no valid ones.
    candidates = F.array(
        build_candidate("name", name != "", text=name),
        build_candidate("location", location != "", text=location),
        build_candidate("song", song_id.isNotNull(), text=song_id),
        build_candidate(
            "place", has_coordinates, latitude=latitude, longitude=longitude
        ),
    )
    value_counts = (
        catalog.filter(F.col("artist_id").isNotNull())
        .select("artist_id", F.inline(candidates))
        .groupBy("artist_id", "field", *_VOTE_VALUE_COLUMNS)
        .count()
    )
    field = F.col("field")
    coordinates = max_by_measure(
        "count", "latitude", "longitude", among=field == "place"
    )
    return value_counts.groupBy("artist_id").agg(
        max_by_measure("count", "text", among=field == "name")["text"].alias("name"),
        max_by_measure("count", "text", among=field == "location")["text"].alias(
            "location"
        ),
        coordinates["latitude"].alias("latitude"),
        coordinates["longitude"].alias("longitude"),
        F.count_if(field == "name").alias("names"),
        F.count_if(field == "song").alias("songs"),
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 subscription history, ending each version as the next starts."""
    numbered = with_run_number(
        _get_level_observations(events),
        ["level"],
        lambda previous, current: previous != current,
        keys=["user_id"],
        order=["ts", "level"],
        bucket=clock.floor_div("ts", LEVEL_BUCKET_MILLIS),
    )
    # Also emit each row for the previous version, whose `valid_to` is the earliest such row's time.
    versions = numbered.select(
        "*",
        F.posexplode(F.array(F.col("run") - 1, F.col("run"))).alias(
            "is_own", "version"
        ),
    ).filter(F.col("version") > 0)
    is_own_version = F.col("is_own") == 1
    valid_to = clock.timestamp_from_epoch(
        F.min(F.when(~is_own_version, F.col("ts"))), "MILLISECOND"
    )
    return versions.groupBy(
        "user_id", F.col("version").cast("int").alias("version")
    ).agg(
        F.max(F.when(is_own_version, F.col("level"))).alias("level"),
        clock.timestamp_from_epoch(
            F.min(F.when(is_own_version, F.col("ts"))), "MILLISECOND"
        ).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.sum(F.when(is_own_version, F.col("plays"))).alias("plays"),
    )


def _get_level_observations(events: DataFrame) -> DataFrame:
    """Pre-aggregate `plays` per `level` starting at `ts`, preserving the order of level changes.

    Nearly all user-days have a single level and collapse to one row. Only days with several levels
    are read again for individual play timestamps.
    """
    user_day_keys = ["user_id", "day"]
    requests = (
        filter_play_requests(filter_valid_timestamps(events))
        .dropna(subset=["userid", "level"])
        .select(
            F.col("userid").alias("user_id"),
            clock.epoch_day().alias("day"),
            "ts",
            "level",
        )
    )
    daily_levels = materialize(
        requests.groupBy(*user_day_keys, "level")
        .agg(F.min("ts").alias("ts"), F.count("*").alias("plays"))
        .withColumn(
            "is_mixed", F.count("*").over(Window.partitionBy(*user_day_keys)) > 1
        )
    )
    mixed_days = materialize(
        daily_levels.filter("is_mixed").select(*user_day_keys).distinct()
    )
    mixed_day_plays = (
        skew_join(requests, mixed_days, user_day_keys, "left_semi")
        .groupBy("user_id", "ts", "level")
        .agg(F.count("*").alias("plays"))
    )
    return mixed_day_plays.unionByName(
        daily_levels.filter(~F.col("is_mixed")).select(*mixed_day_plays.columns)
    )
