"""Exactly-once incremental loading that handles late-arriving and duplicate requests.

`stage_new_requests` appends only requests not yet in staging, and `stage_new_songs` only catalog
files not yet loaded. `append_pending_star_loads` and `refresh_daily_totals` then process the
pending staged loads. Each step depends only on persisted state, so rerunning all of them recovers
from an interruption at any point.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.maintenance.backlog import catch_up
from playmart.operators.joins import repartition_if_large, lookup_join, skew_join
from playmart.plans import deliveries, staging, star
from playmart.plans.deliveries import request_id
from playmart.plays import filter_valid_timestamps, plays
from playmart.scratch import Scratch, stored
from playmart.session import run_together
from playmart.sources.files import read_listed_files, read_listed_lines
from playmart.sources.listing import Listing, list_feed
from playmart.tables import (
    BEGUN_CATALOG_LOADS,
    CATALOG_REJECTS,
    LOAD_ID,
    LOADED_CATALOG_FILES,
    LOADED_FILES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TEXT,
    TIMES,
    Table,
)
from playmart.warehouse import Rewrite, Warehouse, new_load_id

FILES_PER_LOAD = 100_000
# Parsing is expensive: this many bytes of a stored table of raw lines take a task several seconds.
PARSED_BYTES_PER_TASK = 1 << 20
LINES_PER_CHUNK = 1024

REFRESHED_DAYS = Table("refreshed_days", {"day": "DATE"})
OUTDATED_DAYS = Table("outdated_days", {"day": "DATE"})
DAILY_TOTALS = Table(
    "daily_totals",
    {
        "level": TEXT,
        "plays": "BIGINT",
        "listeners": "BIGINT",
        "sessions": "BIGINT",
        "day": "DATE",
    },
    partitioned_by=("day",),
)

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def stage_new_files(
    warehouse: Warehouse,
    uri: str,
    json_paths: Sequence[str],
    files_per_load: int = FILES_PER_LOAD,
) -> list[str]:
    """List all files under `uri` and stage the new ones with `stage_listed_files`."""
    with Scratch(warehouse.spark) as scratch:
        listing = list_feed(warehouse.spark, uri, scratch)
        return stage_listed_files(warehouse, listing, json_paths, files_per_load)


def stage_listed_files(
    warehouse: Warehouse,
    listing: Listing,
    json_paths: Sequence[str],
    files_per_load: int = FILES_PER_LOAD,
    receipts: bool = False,
) -> list[str]:
    """Stage new requests from the listed log files, in loads of about `files_per_load` files.

    Previously loaded files are skipped without being opened. Returns the new load ids.
    """
    load_ids = []
    with stored(
        _exclude_loaded_files(warehouse, listing.files, LOADED_FILES, STAGING_EVENTS)
    ) as new_files:
        num_loads = math.ceil(new_files.count() / files_per_load)
        for bucket in range(num_loads):
            files = new_files.filter(
                F.pmod(F.xxhash64("file_path"), F.lit(num_loads)) == bucket
            )
            records = read_listed_lines(replace(listing, files=files))
            load_ids.append(new_load_id())
            staging.stage_new_records(
                warehouse, records, json_paths, load_ids[-1], receipts=receipts
            )
    return load_ids


def stage_new_requests(
    warehouse: Warehouse, records: DataFrame, json_paths: Sequence[str]
) -> str:
    """Stage new requests from log files not yet loaded, and return the new load id."""
    new_records = _exclude_loaded_files(
        warehouse, records, LOADED_FILES, STAGING_EVENTS
    )
    load_id = new_load_id()
    if "line_no" in new_records.columns:
        # New lines are contiguous in the source table, so they are skewed into a few scan tasks.
        chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK)
        new_records = repartition_if_large(
            new_records, ["file_path", chunk_id], PARSED_BYTES_PER_TASK
        )
    staging.stage_new_records(warehouse, new_records, json_paths, load_id)
    return load_id


def stage_new_song_files(
    warehouse: Warehouse, uri: str, line_delimited: bool = False
) -> str | None:
    """Read and stage only the new catalog files. Return the load id, or None if there are none."""
    with Scratch(warehouse.spark) as scratch:
        listing = list_feed(warehouse.spark, uri, scratch)
        new_files = _exclude_loaded_files(
            warehouse, listing.files, LOADED_CATALOG_FILES, STAGING_SONGS
        )
        listing = replace(listing, files=scratch.store(new_files))
        if listing.files.isEmpty():
            return None
        return _stage_songs(
            warehouse,
            (
                read_listed_lines(listing)
                if line_delimited
                else read_listed_files(listing)
            ),
        )


def stage_new_songs(warehouse: Warehouse, records: DataFrame) -> str:
    """Stage records from catalog files not yet loaded, and return the new load id."""
    new_records = _exclude_loaded_files(
        warehouse, records, LOADED_CATALOG_FILES, STAGING_SONGS
    )
    return _stage_songs(warehouse, new_records)


def append_pending_fact_loads(warehouse: Warehouse) -> list[str]:
    """Append plays from staged loads missing from the fact table, and return those load ids."""
    return catch_up(warehouse, STAGING_EVENTS, SONGPLAYS)


def append_pending_star_loads(warehouse: Warehouse) -> list[str]:
    """Run `append_pending_fact_loads` and append the missing rows to the four dimensions."""

    def append_fact_and_times() -> list[str]:
        load_ids = append_pending_fact_loads(warehouse)
        catch_up(warehouse, SONGPLAYS, TIMES)
        return load_ids

    dimension_tasks = [
        partial(catch_up, warehouse, source, table)
        for table, (source, _) in star.DIMENSIONS.items()
    ]
    return run_together(warehouse.spark, [append_fact_and_times, *dimension_tasks])[0]


def compute_fact_growth(warehouse: Warehouse, load_ids: Sequence[str]) -> DataFrame:
    """Count fact rows per day: those added by `load_ids`, those from other loads, and the total."""
    is_added = warehouse.in_loads(SONGPLAYS, load_ids)
    day = F.col("start_time").cast("date").alias("day")
    return (
        warehouse.read_by_load(SONGPLAYS)
        .groupBy(day)
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions per day and level, after deduplicating requests."""
    keys = ["day", "level"]
    distinct_plays = (
        plays(filter_valid_timestamps(events))
        .select(
            clock.day_of().alias("day"), "level", "userid", "sessionid", request_id()
        )
        .distinct()
    )
    return distinct_plays.groupBy(*keys).agg(
        F.count("*").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        F.count_distinct("sessionid").alias("sessions"),
    )


def refresh_daily_totals(warehouse: Warehouse) -> list[date]:
    """Recompute the totals for days whose plays have changed since the last refresh.

    Processes all pending loads in one pass. Returns the refreshed days within Python's date range.
    """
    staged = warehouse.loads(STAGING_EVENTS)
    processed = set(warehouse.loads(REFRESHED_DAYS))
    if not processed <= set(staged):
        raise ValueError(
            "The totals count loads that staging no longer holds; drop them first"
        )
    pending = [load_id for load_id in staged if load_id not in processed]
    outdated = warehouse.loads(OUTDATED_DAYS)
    warehouse.create(DAILY_TOTALS)
    if not (pending or outdated):
        return []
    new_plays = plays(
        filter_valid_timestamps(warehouse.read_by_load(STAGING_EVENTS, pending))
    )
    with Scratch(warehouse.spark) as scratch:
        days_by_load = scratch.store(
            new_plays.select(clock.day_of().alias("day"), LOAD_ID).distinct()
        )
        days = days_by_load.select("day")
        if outdated:
            outdated_days = scratch.store(
                warehouse.read(OUTDATED_DAYS, outdated).distinct()
            )
            partition_values = outdated_days.selectExpr("string(day)").toLocalIterator()
            # These days may have no plays left, in which case the overwrite would skip them.
            warehouse.drop_partitions(
                DAILY_TOTALS, (value for (value,) in partition_values)
            )
            days = days.union(outdated_days)
        days = days.select(F.unix_date("day").alias("day")).distinct()

        totals = daily_totals(_filter_by_days(warehouse.read(STAGING_EVENTS), days))
        warehouse.overwrite_partitions(
            DAILY_TOTALS, totals.select(*DAILY_TOTALS.columns)
        )
        warehouse.drop_loads(OUTDATED_DAYS, outdated)
        warehouse.append_loads(REFRESHED_DAYS, days_by_load, pending)
        ordinal = F.col("day") + _EPOCH_ORDINAL
        ordinals = (
            days.filter(ordinal.between(1, date.max.toordinal()))
            .select(ordinal)
            .collect()
        )
    return sorted(date.fromordinal(day) for (day,) in ordinals)


def outdating_totals(warehouse: Warehouse, requests: DataFrame) -> list[Rewrite]:
    """Return rewrites that mark the days of changed `requests` as outdated, if totals exist.

    Commit them together with the change itself.
    """
    if not warehouse.exists(DAILY_TOTALS):
        return []
    load_id = new_load_id()
    days = (
        plays(filter_valid_timestamps(requests))
        .select(clock.day_of(), F.lit(load_id))
        .distinct()
    )
    return [Rewrite(OUTDATED_DAYS, [load_id], days)]


def refresh_outdated_totals(warehouse: Warehouse) -> None:
    if warehouse.loads(OUTDATED_DAYS):
        refresh_daily_totals(warehouse)


def drop_daily_totals(warehouse: Warehouse) -> None:
    """Drop the totals and their state, so the next refresh rebuilds them from all of staging."""
    warehouse.drop(REFRESHED_DAYS, OUTDATED_DAYS, DAILY_TOTALS)


def _filter_by_days(events: DataFrame, days: DataFrame) -> DataFrame:
    """Filter events to the given epoch days.

    Falls back to a semi join, as bad timestamps can produce too many days for a scan predicate.
    """
    epoch_days = [day for (day,) in days.take(deliveries.MAX_NAMED_DAYS + 1)]
    if len(epoch_days) <= deliveries.MAX_NAMED_DAYS:
        return events.filter(clock.in_periods("ts", epoch_days, clock.MILLIS_PER_DAY))
    events_with_day = filter_valid_timestamps(events).withColumn(
        "day", clock.epoch_day()
    )
    return skew_join(events_with_day, days, ["day"], "left_semi").drop("day")


def _stage_songs(warehouse: Warehouse, records: DataFrame) -> str:
    auxiliary_tables = [CATALOG_REJECTS, LOADED_CATALOG_FILES, BEGUN_CATALOG_LOADS]
    staging.drop_orphaned_loads(warehouse, STAGING_SONGS, auxiliary_tables)
    load_id = new_load_id()
    # Mark the load as started, so partial output can be identified as orphaned if it is interrupted.
    warehouse.mark(BEGUN_CATALOG_LOADS, load_id)
    staging.stage_catalog(warehouse, records, load_id)
    return load_id


def _exclude_loaded_files(
    warehouse: Warehouse, rows: DataFrame, files: Table, staging_table: Table
) -> DataFrame:
    """Return rows from new files. A file counts as new again after redelivery or a staging reset."""
    warehouse.create(files)
    loaded_files = warehouse.read(files, warehouse.loads(staging_table))
    return lookup_join(rows, loaded_files, files.column_names, "left_anti")
