"""Sessionize each listener's plays into stretches, split on inactivity gaps of over 30 minutes.

An arbitrarily late play can merge two stretches, but a watermark would drop it. Instead, each batch
is sessionized independently and merged with the stored stretches within the inactivity gap. Only
the app session count needs history, and each batch looks up just the relevant session ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import clock
from playmart.operators.joins import skew_join
from playmart.operators.ordered import with_run_number
from playmart.plays import filter_valid_timestamps, filter_listener_plays
from playmart.scratch import Scratch
from playmart.streaming import batches
from playmart.streaming.batches import IS_REMOVED, Changelog
from playmart.tables import TIME, Table
from playmart.warehouse import Warehouse

INACTIVITY_GAP_SECONDS = 1_800
SLOTS_PER_BUCKET = 48

# An app session's plays per `INACTIVITY_GAP_SECONDS` slot, which always belong to a single stretch.
FRAGMENTS = Table(
    "stretch_fragments",
    dict.fromkeys(
        ["user_id", "slot", "session_id", "first", "last", "plays"], "BIGINT"
    ),
)
STRETCHES = Changelog(
    Table(
        "stretches",
        {
            "user_id": "BIGINT",
            "first_play": TIME,
            "last_play": TIME,
            "plays": "BIGINT",
            "app_sessions": "BIGINT",
        },
    ),
    key=("user_id", "first_play"),
)


def build_fragments(plays_df: DataFrame) -> DataFrame:
    epoch_seconds = clock.millis_to_seconds()
    return plays_df.groupBy(
        F.col("userid").alias("user_id"),
        clock.floor_div(epoch_seconds, INACTIVITY_GAP_SECONDS).alias("slot"),
        F.col("sessionid").alias("session_id"),
    ).agg(
        F.min(epoch_seconds).alias("first"),
        F.max(epoch_seconds).alias("last"),
        F.count("*").alias("plays"),
    )


def merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge each user's fragments into stretches, splitting on inactivity gaps."""
    slots_df = fragments_df.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    numbered_df = with_run_number(
        slots_df,
        ["first", "last"],
        lambda previous, current: current["first"] - previous["last"]
        > INACTIVITY_GAP_SECONDS,
        keys=["user_id"],
        order=["slot"],
        bucket=clock.floor_div("slot", SLOTS_PER_BUCKET),
    )
    return (
        fragments_df.join(
            numbered_df.select("user_id", "slot", "run"), ["user_id", "slot"]
        )
        .groupBy("user_id", "run")
        .agg(
            clock.timestamp_from_epoch(F.min("first"), "SECOND").alias("first_play"),
            clock.timestamp_from_epoch(F.max("last"), "SECOND").alias("last_play"),
            F.sum("plays").alias("plays"),
            F.count_distinct("session_id").alias("app_sessions"),
        )
        .drop("run")
    )


def track_stretches(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each listener's stretches in `STRETCHES`, including any still in progress."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(FRAGMENTS, build_fragments(batch_df), load_id)
        incoming_df = warehouse.read(FRAGMENTS, [load_id])
        if not batches.get_earlier_loads(warehouse, FRAGMENTS, load_id):
            STRETCHES.apply(warehouse, merge_fragments(incoming_df), load_id)
            return
        with Scratch(warehouse.spark) as scratch:
            STRETCHES.apply(
                warehouse,
                _compute_stretch_changes(warehouse, scratch, incoming_df, load_id),
                load_id,
            )

    stream = filter_listener_plays(filter_valid_timestamps(events)).select(
        "userid", "sessionid", "ts"
    )
    tables = [FRAGMENTS, STRETCHES.table]
    state_tables = {FRAGMENTS: "session_id"}
    return batches.start(
        stream, warehouse, "stretches", tables, process_batch, every, state_tables
    )


def _compute_stretch_changes(
    warehouse: Warehouse, scratch: Scratch, incoming_df: DataFrame, load_id: str
) -> DataFrame:
    """Return upserts for stretches affected by new fragments, and tombstones for superseded keys.

    Each merged stretch's session count starts from its `base`, the stored stretch with the most
    sessions. Sessions from its other segments are added only if they are not already in the base.
    """
    segments_df = scratch.store(
        _assign_merged_stretches(warehouse, incoming_df, load_id)
    )
    base_candidate = F.when(
        F.col("is_stored"), F.struct("app_sessions", "first", "last")
    )
    merged_df = scratch.store(
        segments_df.groupBy("user_id", "stretch").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("plays").alias("plays"),
            F.max(base_candidate).alias("base"),
        )
    )
    existing_df = segments_df.filter("is_stored").join(
        merged_df.select(
            "user_id", "stretch", "base", F.col("first").alias("merged_first")
        ),
        ["user_id", "stretch"],
    )
    history_df = warehouse.read(
        FRAGMENTS, batches.get_earlier_loads(warehouse, FRAGMENTS, load_id)
    )

    non_base_df = existing_df.filter(F.col("first") != F.col("base.first"))
    non_base_history_df = history_df.filter(
        _build_range_filter("first", non_base_df, "first", "last")
    )
    candidates_df = _get_sessions_in_spans(incoming_df, merged_df).union(
        _get_sessions_in_spans(non_base_history_df, non_base_df)
    )
    candidates_df = scratch.store(candidates_df.distinct())
    base_df = merged_df.filter(F.col("base").isNotNull()).select(
        "user_id", "stretch", "base.*"
    )
    seen_df = history_df.filter(
        _build_range_filter("session_id", candidates_df, "session_id", "session_id")
    )
    increments_df = (
        candidates_df.subtract(_get_sessions_in_spans(seen_df, base_df))
        .groupBy("user_id", "stretch")
        .count()
    )

    session_count = F.coalesce("base.app_sessions", F.lit(0)) + F.coalesce(
        "count", F.lit(0)
    )
    upserts_df = merged_df.join(
        increments_df, ["user_id", "stretch"], "left"
    ).withColumn("app_sessions", session_count)
    deletes_df = existing_df.filter(F.col("first") != F.col("merged_first"))
    return _to_changelog_rows(upserts_df, removed=False).union(
        _to_changelog_rows(deletes_df, removed=True)
    )


def _assign_merged_stretches(
    warehouse: Warehouse, incoming_df: DataFrame, load_id: str
) -> DataFrame:
    """Assign a shared `stretch` number to the batch's stretches and the stored ones they merge with.

    Stretches are over 30 minutes apart, so the time span bounds each listener's window partition.
    """
    earliest, latest = (
        F.lit(bound).cast("long") for bound in _get_bounds(incoming_df, "first", "last")
    )
    is_within_gap = (
        F.col("last_play")
        >= clock.timestamp_from_epoch(earliest - INACTIVITY_GAP_SECONDS, "SECOND")
    ) & (
        F.col("first_play")
        <= clock.timestamp_from_epoch(latest + INACTIVITY_GAP_SECONDS, "SECOND")
    )
    existing_df = STRETCHES.current(warehouse, is_within_gap, before=load_id)
    existing_df = existing_df.withColumn("is_stored", F.lit(True))
    segments_df = existing_df.union(
        merge_fragments(incoming_df).withColumn("is_stored", F.lit(False))
    ).withColumns(
        {
            "first": clock.epoch_seconds("first_play"),
            "last": clock.epoch_seconds("last_play"),
        }
    )
    user_window = Window.partitionBy("user_id").orderBy("first", "is_stored")
    max_previous_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_new_plays = F.bool_or(~F.col("is_stored")).over(
        Window.partitionBy("user_id", "stretch")
    )
    return (
        segments_df.withColumn(
            "follows_silence",
            F.col("first") - max_previous_end > INACTIVITY_GAP_SECONDS,
        )
        .withColumn("stretch", F.count_if("follows_silence").over(user_window))
        .withColumn("is_touched", has_new_plays)
        .filter("is_touched")
    )


def _get_sessions_in_spans(fragments_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Range join fragments to their user's spans and return `user_id`, `stretch` and `session_id`."""
    days = F.sequence(
        *(clock.floor_div(bound, clock.SECONDS_PER_DAY) for bound in ("first", "last"))
    )
    spans_by_day_df = spans_df.select(
        "user_id", "stretch", "first", "last", F.explode(days).alias("day")
    )
    fragment_starts_df = fragments_df.select(
        "user_id",
        "session_id",
        F.col("first").alias("second"),
        clock.floor_div("first", clock.SECONDS_PER_DAY).alias("day"),
    )
    joined_df = skew_join(fragment_starts_df, spans_by_day_df, ["user_id", "day"])
    joined_df = joined_df.filter(F.col("second").between(F.col("first"), F.col("last")))
    return joined_df.select("user_id", "stretch", "session_id")


def _get_bounds(
    df: DataFrame, min_column: str, max_column: str
) -> tuple[int | None, int | None]:
    return tuple(df.agg(F.min(min_column), F.max(max_column)).first())


def _build_range_filter(
    column: str, df: DataFrame, min_column: str, max_column: str
) -> Column:
    """Build a filter on `column` from the bounds of `df`, using literals to allow file skipping."""
    return F.col(column).between(
        *(
            F.lit(bound).cast("long")
            for bound in _get_bounds(df, min_column, max_column)
        )
    )


def _to_changelog_rows(df: DataFrame, removed: bool) -> DataFrame:
    return df.select(
        "user_id",
        clock.timestamp_from_epoch("first", "SECOND").alias("first_play"),
        clock.timestamp_from_epoch("last", "SECOND").alias("last_play"),
        "plays",
        "app_sessions",
        F.lit(removed).alias(IS_REMOVED),
    )
