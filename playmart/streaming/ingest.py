"""Streaming ingestion of raw log files into staging, and of events into the fact table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.maintenance.discovery import stage_arrivals
from playmart.maintenance.incremental import (
    append_pending_star_loads,
    refresh_daily_totals,
)
from playmart.plans import etl, staging
from playmart.plays import SONG_MATCH_KEYS, filter_play_requests
from playmart.sources import records as json_records
from playmart.streaming import batches
from playmart.tables import (
    LOG_REJECTS,
    RECEIPTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.warehouse import Warehouse

_COMPACTION_SORT_COLUMNS = {RECEIPTS: "landed_at"}


def ingest_log_files(
    warehouse: Warehouse,
    uri: str,
    json_paths: Sequence[str],
    every: str | None = None,
    files_per_load: int = 10_000,
    closed_after: timedelta | None = None,
    to_star: bool = False,
    to_totals: bool = False,
) -> StreamingQuery:
    """Stage new JSON Lines files under `uri`, deduplicating requests.

    Spark's file source would list the feed's entire history for every batch. Instead, each batch
    polls with `stage_arrivals`, which lists only changed directories, on the executors. After each
    poll, update the star schema if `to_star` is set and the daily totals if `to_totals` is set.
    """
    json_records.split_paths(STAGING_EVENTS, json_paths)
    warehouse.create(STAGING_EVENTS, LOG_REJECTS, RECEIPTS)

    def poll() -> None:
        result = stage_arrivals(
            warehouse, uri, json_paths, files_per_load, closed_after
        )
        if result.loads:
            batches.compact_history(
                warehouse, _COMPACTION_SORT_COLUMNS, result.loads[-1]
            )
        if to_star:
            append_pending_star_loads(warehouse)
        if to_totals:
            refresh_daily_totals(warehouse)

    return batches.start_periodic_job(warehouse.spark, poll, every)


def ingest_log(
    records: DataFrame,
    warehouse: Warehouse,
    json_paths: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Stage a stream of raw log records, deduplicating requests and quarantining invalid records.

    Deduplication uses the staged data for the days in each batch rather than streaming state, so
    duplicates can arrive arbitrarily late.
    """
    json_records.split_paths(STAGING_EVENTS, json_paths)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        staging.stage_new_records(
            warehouse, batch_df, json_paths, load_id, receipts=True
        )

    tables = [STAGING_EVENTS, LOG_REJECTS, RECEIPTS]
    return batches.start(
        records,
        warehouse,
        "log",
        tables,
        process_batch,
        every,
        _COMPACTION_SORT_COLUMNS,
    )


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Count the first-seen requests, duplicates and rejected records in each file.

    The first occurrence is chosen by arrival time, file and line, regardless of batch order.
    """
    receipts_df = warehouse.read(RECEIPTS)
    first_seen_counts_df = (
        json_records.good(receipts_df)
        .groupBy("request_id")
        .agg(
            F.min(F.struct("landed_at", "file_path", "line_no"))["file_path"].alias(
                "file_path"
            )
        )
        .groupBy("file_path")
        .agg(F.count("*").alias("stored"))
    )
    status_counts_df = receipts_df.groupBy("file_path").agg(
        F.count("request_id").alias("good"),
        F.count_if(json_records.is_bad()).alias("rejected"),
    )
    summary_df = status_counts_df.join(
        first_seen_counts_df, "file_path", "left"
    ).fillna(0, ["stored"])
    duplicate_count = F.col("good") - F.col("stored")
    return summary_df.select(
        "file_path", "stored", duplicate_count.alias("repeats"), "rejected"
    )


def grow_fact(
    events: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append plays from an event stream to the fact table, quarantining those with missing keys.

    If no static `catalog` is given, each batch is joined to the currently staged catalog.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        songs_df = warehouse.read(STAGING_SONGS) if catalog is None else catalog
        etl.fill_star(warehouse, batch_df, songs_df, load_id, [SONGPLAYS])

    required_columns = [
        "page",
        "ts",
        "sessionid",
        "userid",
        "level",
        "location",
        "useragent",
        *SONG_MATCH_KEYS,
    ]
    required_columns += [
        column.name
        for column in warehouse.added_columns()
        if column.name in events.columns
    ]
    stream = filter_play_requests(events).select(*required_columns)
    tables = [SONGPLAYS, SONGPLAYS.quarantine()]
    return batches.start(stream, warehouse, "fact", tables, process_batch, every)
