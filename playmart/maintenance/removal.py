"""Delete rows from a warehouse to erase listeners or retract a bad delivery.

Each job updates all incrementally loaded tables in one atomic rewrite, and deletes the files that
contained the removed rows. If a job is interrupted, rerun it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.maintenance import dimensions, facts, incremental
from playmart.maintenance.restatement import restate
from playmart.maintenance.rewrites import (
    LOCATION_COLUMNS,
    applying,
    matches,
    without_matches,
)
from playmart.operators.joins import COPIES, skew_join
from playmart.plans import deliveries, lineage, star, suppression
from playmart.plays import SESSION_KEYS
from playmart.scratch import Scratch
from playmart.session import run_together
from playmart.streaming import stretches, totals, upgrades
from playmart.tables import (
    DELIVERIES,
    FEED_FOLDERS,
    LOAD_ID,
    LOADED_FILES,
    LOG_REJECTS,
    RECEIPTS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    USERS,
    Table,
)
from playmart.warehouse import Rewrite, Warehouse

# The listener id columns, and every table that contains one of them.
LISTENER_COLUMNS = ("userid", "user_id")
LISTENER_TABLES = (
    STAGING_EVENTS,
    SONGPLAYS,
    SONGPLAYS.quarantine(),
    USERS,
    dimensions.CURRENT_USERS,
    dimensions.LEVEL_HISTORY,
    facts.UNIQUE_PLAYS,
    facts.WIDE_PLAYS,
    stretches.FRAGMENTS,
    stretches.STRETCHES.table,
    totals.HOURLY_LISTENERS,
    totals.LATE_PLAYS,
    upgrades.PLAYS_AND_UPGRADES,
    upgrades.UPGRADE_CONTEXTS.table,
)


def erase_listeners(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete all rows for each `userid` in `requests`. Null, duplicate and unknown ids are safe.

    This covers the `LISTENER_TABLES`, delivery metadata, rejected log lines that reference the
    listener, and the daily totals. Deleting a play cascades to its rows in the time dimension.
    Exports and other full-refresh tables are overwritten right after the commit. Streaming counts
    and listener sketches contain no user ids and are left unchanged.

    Later log loads suppress a listener's events up to their `requested_at`, if `requests` has that
    column, or up to their last erased event if that is later.
    """
    warehouse.create(
        STAGING_EVENTS, SONGPLAYS, SONGPLAYS.quarantine(), USERS, LOG_REJECTS
    )
    tables = list(filter(warehouse.exists, LISTENER_TABLES))
    erasure_requests = _parse_erasure_requests(requests)
    with Scratch(warehouse.spark) as scratch:
        user_ids = scratch.store(erasure_requests.select("userid").distinct())

        def get_user_keys(table: Table) -> DataFrame:
            return user_ids.toDF(
                *(name for name in LISTENER_COLUMNS if name in table.columns)
            )

        def find_user_rows(table: Table, *columns: Column | str) -> DataFrame:
            return scratch.store(
                matches(warehouse, table, get_user_keys(table)).select(
                    *columns, *LOCATION_COLUMNS
                )
            )

        # Several rewrites reuse these rows, so scan the staging and fact tables for them only once.
        scan_tasks = [
            partial(
                find_user_rows,
                STAGING_EVENTS,
                *SESSION_KEYS,
                "ts",
                "page",
                deliveries.request_id(),
            ),
            partial(find_user_rows, SONGPLAYS, "start_time"),
        ]
        user_events, user_plays = run_together(warehouse.spark, scan_tasks)
        matches_by_table = {STAGING_EVENTS: user_events, SONGPLAYS: user_plays}

        def plan_row_deletes(table: Table) -> Rewrite:
            return without_matches(
                warehouse, table, get_user_keys(table), matches_by_table.get(table)
            )

        def plan_time_deletes() -> Rewrite:
            times = star.times(user_plays, LOAD_ID)
            delta = lineage.expand_rows_by_build(warehouse, times, SONGPLAYS, TIMES)
            delta = delta.withColumn(COPIES, F.lit(-1))
            return applying(warehouse, scratch, TIMES, delta, missing_ok=True)

        def plan_reject_deletes() -> Rewrite:
            hashed_ids = user_ids.select(suppression.hash_listener_id(F.col("userid")))
            lines = suppression.find_lines_with_listeners(
                warehouse.read(LOG_REJECTS), hashed_ids
            )
            return without_matches(warehouse, LOG_REJECTS, scratch.store(lines))

        def plan_delivery_deletes() -> Rewrite:
            request_ids = scratch.store(user_events.select("request_id").distinct())
            return without_matches(warehouse, DELIVERIES, request_ids)

        suppression_times = erasure_requests.union(user_events.select("userid", "ts"))
        rewrite_tasks = [
            partial(suppression.noting, warehouse, scratch, suppression_times)
        ]
        overwrite_tasks = []
        for table in tables:
            if table.grows_by_loads:
                rewrite_tasks.append(partial(plan_row_deletes, table))
            else:
                overwrite_tasks.append(
                    partial(
                        _overwrite_without_users, warehouse, table, get_user_keys(table)
                    )
                )
        warehouse.rewrite(
            *run_together(
                warehouse.spark,
                [
                    *rewrite_tasks,
                    plan_time_deletes,
                    plan_reject_deletes,
                    plan_delivery_deletes,
                ],
            ),
            *incremental.outdating_totals(warehouse, user_events),
        )
        run_together(warehouse.spark, overwrite_tasks)
    incremental.refresh_outdated_totals(warehouse)


def _parse_erasure_requests(requests: DataFrame) -> DataFrame:
    """Return the `userid` and `ts` of each erasure request, treating naive timestamps as UTC."""
    dtype = dict(requests.dtypes).get("requested_at")
    requested_at = F.col("requested_at") if dtype else F.lit(None)
    ntz_millis = clock.epoch_millis(requested_at.cast("timestamp_ntz"))
    ts = F.unix_millis(requested_at) if dtype == "timestamp" else ntz_millis
    return requests.select(F.col("userid").cast("long"), ts.alias("ts")).dropna(
        subset=["userid"]
    )


def _overwrite_without_users(
    warehouse: Warehouse, table: Table, ids: DataFrame
) -> None:
    """Overwrite a full-refresh table without the rows matching `ids`, unless none match."""
    warehouse.drop_leftovers(table)
    rows = warehouse.read(table)
    if not skew_join(rows, ids, ids.columns, "left_semi").isEmpty():
        remaining_rows = skew_join(rows, ids, ids.columns, "left_anti")
        warehouse.replace(table, remaining_rows.select(*table.columns))


def retract_log_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Roll back each `file_path` in `files` as if it had never been loaded. Unknown paths are safe.

    This works for any mix of batch runs, daily loads and streams into staging, without rereading
    source files. A request duplicated in a later file is kept and reattributed to that file.
    Retracted files count as new afterwards, so remove or correct them before the next load.
    """

    def plan_feed_folders_reset() -> Rewrite:
        warehouse.create(FEED_FOLDERS)
        empty_df = warehouse.read_by_load(FEED_FOLDERS, [])
        return Rewrite(
            FEED_FOLDERS, [], empty_df, forgotten=warehouse.loads(FEED_FOLDERS)
        )

    with Scratch(warehouse.spark) as scratch:
        paths = scratch.store(files.select("file_path").distinct())
        file_tables = filter(
            warehouse.exists, [DELIVERIES, LOADED_FILES, LOG_REJECTS, RECEIPTS]
        )
        rewrite_tasks = [
            partial(without_matches, warehouse, table, paths) for table in file_tables
        ]
        delta = deliveries.compute_retraction_delta(warehouse, scratch, paths)
        restate(
            warehouse, scratch, delta, also=[*rewrite_tasks, plan_feed_folders_reset]
        )
