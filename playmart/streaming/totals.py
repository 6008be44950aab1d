"""Streaming aggregates: hourly plays, trending songs, and daily on-time and late play counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import clock
from playmart.operators.ordered import top_k
from playmart.plays import (
    SONG_MATCH_KEYS,
    filter_valid_timestamps,
    filter_named_songs,
    plays,
)
from playmart.scratch import stored
from playmart.sources import records as json_records
from playmart.streaming import batches
from playmart.streaming.batches import Changelog
from playmart.tables import STAGING_EVENTS, TEXT, TIME, Table
from playmart.warehouse import Warehouse

SLOT_HOURS = 6
SLOTS_PER_WINDOW = 4

HOURLY_LISTENERS = Table(
    "hourly_listeners", {"hour": "BIGINT", "level": TEXT, "userid": "BIGINT"}
)
HOURLY_PLAYS = Changelog(
    Table(
        "hourly_plays",
        {"hour_start": TIME, "level": TEXT, "plays": "BIGINT", "listeners": "BIGINT"},
    ),
    key=("hour_start", "level"),
)
SLOT_PLAYS = Table(
    "slot_plays", {"slot": "BIGINT", "song": TEXT, "artist": TEXT, "plays": "BIGINT"}
)
TRENDING_SONGS = Changelog(
    Table(
        "trending_songs",
        {
            "window_start": TIME,
            "position": "INT",
            "song": TEXT,
            "artist": TEXT,
            "plays": "BIGINT",
        },
    ),
    key=("window_start", "position"),
)
LATE_PLAYS = Table("late_plays", STAGING_EVENTS.with_origin().columns)
DAILY_PLAYS = Changelog(
    Table(
        "daily_plays",
        {
            "day": "DATE",
            "on_time": "BIGINT",
            "late": "BIGINT",
            "max_delay_ms": "BIGINT",
        },
    ),
    key=("day",),
)


def track_hourly_plays(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain play counts and exact distinct listener counts per hour and level in `HOURLY_PLAYS`.

    Counted listeners are kept in a state table, from which each batch reads only the affected hours.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        counts_df = batch_df.groupBy(*HOURLY_LISTENERS.columns).agg(
            F.count("*").alias("plays")
        )
        with stored(counts_df) as incoming_df:
            hours = batches.collect_distinct_periods(incoming_df, "hour")
            new_listeners_df = _record_new_listeners(
                warehouse, incoming_df, hours, load_id
            )
            hour_start = clock.timestamp_from_epoch("hour", "HOUR").alias("hour_start")
            play_increments_df = incoming_df.select(
                hour_start, "level", "plays", F.lit(0).alias("listeners")
            )
            listener_increments_df = new_listeners_df.select(
                hour_start, "level", F.lit(0), F.lit(1)
            )
            earliest_hour = clock.timestamp_from_epoch(
                F.lit(min(hours, default=None)), "HOUR"
            )
            existing_df = HOURLY_PLAYS.current(
                warehouse, F.col("hour_start") >= earliest_hour, before=load_id
            )
            totals_df = (
                existing_df.union(play_increments_df)
                .union(listener_increments_df)
                .groupBy(*HOURLY_PLAYS.key)
                .agg(
                    F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners")
                )
            )
            HOURLY_PLAYS.apply(warehouse, totals_df, load_id)

    stream = plays(filter_valid_timestamps(events)).select(
        clock.epoch_hour().alias("hour"), "level", "userid"
    )
    tables = [HOURLY_LISTENERS, HOURLY_PLAYS.table]
    state_tables = {HOURLY_LISTENERS: "hour"}
    return batches.start(
        stream, warehouse, "hourly_plays", tables, process_batch, every, state_tables
    )


def _record_new_listeners(
    warehouse: Warehouse, incoming_df: DataFrame, hours: list[int], load_id: str
) -> DataFrame:
    """Store and return listeners not seen in an earlier batch for the same hour and level."""
    earlier_loads = batches.get_earlier_loads(warehouse, HOURLY_LISTENERS, load_id)
    seen_df = warehouse.read(HOURLY_LISTENERS, earlier_loads).filter(
        clock.in_periods("hour", hours, 1)
    )
    listeners_df = incoming_df.filter(F.col("userid").isNotNull()).select(
        *HOURLY_LISTENERS.columns
    )
    warehouse.append(HOURLY_LISTENERS, listeners_df.subtract(seen_df), load_id)
    return warehouse.read(HOURLY_LISTENERS, [load_id])


def track_trending_songs(
    events: DataFrame, warehouse: Warehouse, every: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain the top `k` songs per 24-hour window, sliding every six hours, in `TRENDING_SONGS`.

    Play counts are stored in a table per six-hour slot. Each batch re-ranks only the affected
    windows from those counts, so arbitrarily late plays are included without growing executor state.
    """
    offsets = range(SLOTS_PER_WINDOW)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(
            SLOT_PLAYS, batch_df.groupBy(*batch_df.columns).count(), load_id
        )
        slots = batches.collect_distinct_periods(
            warehouse.read(SLOT_PLAYS, [load_id]), "slot"
        )
        affected_windows = {slot - offset for slot in slots for offset in offsets}
        required_slots = {
            window + offset for window in affected_windows for offset in offsets
        }
        counts_df = (
            warehouse.read(SLOT_PLAYS)
            .filter(clock.in_periods("slot", required_slots, 1))
            .withColumn(
                "first_slot", F.explode(F.array(*(F.col("slot") - n for n in offsets)))
            )
            .filter(clock.in_periods("first_slot", affected_windows, 1))
            .groupBy("first_slot", *SONG_MATCH_KEYS)
            .agg(F.sum("plays").alias("plays"))
            .withColumn(
                "window_start",
                clock.timestamp_from_epoch(F.col("first_slot") * SLOT_HOURS, "HOUR"),
            )
        )
        top_songs_df = top_k(
            counts_df, ["window_start"], [F.desc("plays"), "artist", "song"], k
        )
        TRENDING_SONGS.apply(warehouse, top_songs_df, load_id)

    slot = clock.floor_div("ts", SLOT_HOURS * clock.MILLIS_PER_HOUR).alias("slot")
    stream = filter_named_songs(plays(filter_valid_timestamps(events))).select(
        slot, *SONG_MATCH_KEYS
    )
    tables = [SLOT_PLAYS, TRENDING_SONGS.table]
    state_tables = {SLOT_PLAYS: "slot"}
    return batches.start(
        stream, warehouse, "trending_songs", tables, process_batch, every, state_tables
    )


def track_late_plays(
    records: DataFrame,
    warehouse: Warehouse,
    json_paths: Sequence[str],
    every: str | None = None,
    grace_hours: int = 24,
) -> StreamingQuery:
    """Maintain daily play counts in `DAILY_PLAYS` and write late-arriving plays to `LATE_PLAYS`.

    The cutoff is `grace_hours` after the end of the day. Lateness is based on file arrival time
    rather than a watermark, so it is independent of micro-batch boundaries.
    """
    arrival_ms = clock.epoch_millis("landed_at")
    day_end_ms = (clock.epoch_day().cast("long") + 1) * clock.MILLIS_PER_DAY
    is_late = arrival_ms >= day_end_ms + grace_hours * clock.MILLIS_PER_HOUR

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with stored(batch_df) as incoming_df:
            warehouse.append(LATE_PLAYS, incoming_df.filter(is_late), load_id)
            increments_df = incoming_df.select(
                clock.day_of().alias("day"),
                (~is_late).cast("long").alias("on_time"),
                is_late.cast("long").alias("late"),
                (arrival_ms - F.col("ts")).alias("max_delay_ms"),
            )
            totals_df = (
                increments_df.union(DAILY_PLAYS.current(warehouse, before=load_id))
                .groupBy("day")
                .agg(
                    F.sum("on_time").alias("on_time"),
                    F.sum("late").alias("late"),
                    F.max("max_delay_ms").alias("max_delay_ms"),
                )
            )
            DAILY_PLAYS.apply(warehouse, totals_df, load_id)

    table = STAGING_EVENTS.with_decimal_places(warehouse.decimal_places)
    valid_df = json_records.good(
        json_records.validate_log_records(records, json_paths, table)
    )
    stream = plays(filter_valid_timestamps(valid_df)).select(*LATE_PLAYS.columns)
    tables = [LATE_PLAYS, DAILY_PLAYS.table]
    return batches.start(stream, warehouse, "late_plays", tables, process_batch, every)
