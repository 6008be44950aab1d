"""Repair rejected records and replay them into their original loads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.maintenance.restatement import restate
from playmart.maintenance.rewrites import applying
from playmart.operators.joins import COPIES, skew_join
from playmart.plans import deliveries, suppression
from playmart.plans.staging import get_log_format
from playmart.scratch import Scratch
from playmart.session import run_together
from playmart.sources import records as json_records
from playmart.tables import (
    ADDED_COLUMNS,
    CATALOG_REJECTS,
    DELIVERIES,
    LOAD_ID,
    LOADED_CATALOG_FILES,
    LOADED_FILES,
    LOG_REJECTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.warehouse import Warehouse

REPAIRABLE_VERDICTS = (json_records.BAD_NUMBER, json_records.TOO_LONG)


def replay_rejects(warehouse: Warehouse, json_paths: Sequence[str]) -> None:
    """Load records rejected for invalid numbers or overlong text, setting those values to null.

    The result is the same as if the records had originally arrived repaired: a repaired song
    matches existing plays, and daily loads still deduplicate requests. The records are removed from
    quarantine in the same commit, so the job is idempotent and safe to rerun after an interruption.
    Records rejected before a staging reset remain in quarantine.
    """
    spark = warehouse.spark
    warehouse.create(STAGING_EVENTS, STAGING_SONGS, LOG_REJECTS, CATALOG_REJECTS)
    log, log_paths = get_log_format(warehouse, json_paths)
    catalog = STAGING_SONGS.with_decimal_places(warehouse.decimal_places)
    repairable = {
        quarantine: warehouse.read_by_load(quarantine, warehouse.loads(table)).filter(
            F.col("reason").isin(*REPAIRABLE_VERDICTS)
        )
        for table, quarantine in [(log, LOG_REJECTS), (catalog, CATALOG_REJECTS)]
    }
    log_records, catalog_records = (
        rows.drop("reason", "column_name") for rows in repairable.values()
    )

    with Scratch(spark) as scratch:

        def repair_records(
            validated: DataFrame, table: Table, files_table: Table
        ) -> DataFrame:
            records = json_records.nullify_overlong_text(validated, table)
            if table.follows_log:
                records = _nullify_later_columns(warehouse, records)
                records = suppression.suppress_erased_requests(warehouse, records)
            if warehouse.as_stored(table).has_origin:
                warehouse.create(files_table)
                arrival_times = warehouse.read(files_table).groupBy("file_path")
                arrival_times = arrival_times.agg(F.min("landed_at").alias("landed_at"))
                records = skew_join(records, arrival_times, ["file_path"], "left")
            return scratch.store(records)

        feeds = [
            (
                json_records.check_records(log_records, log, log_paths),
                log,
                LOADED_FILES,
            ),
            (
                json_records.validate_catalog_records(catalog_records, catalog),
                catalog,
                LOADED_CATALOG_FILES,
            ),
        ]
        requests, songs = run_together(
            spark, [partial(repair_records, *feed) for feed in feeds]
        )

        tracked_requests = requests.filter(
            warehouse.in_loads(log, warehouse.loads(DELIVERIES))
        )
        delivery_rows = deliveries.notes(
            tracked_requests, warehouse.as_stored(log), F.col(LOAD_ID)
        )
        deltas = {
            table: rows.withColumn(COPIES, F.lit(-1))
            for table, rows in repairable.items()
        }
        deltas[DELIVERIES] = delivery_rows.withColumns(
            {LOAD_ID: F.col("delivered_in"), COPIES: F.lit(1)}
        )
        rewrite_tasks = [
            partial(applying, warehouse, scratch, *pair) for pair in deltas.items()
        ]
        replay_delta = deliveries.compute_replay_delta(warehouse, scratch, requests)
        restate(warehouse, scratch, replay_delta, songs, also=rewrite_tasks)


def _nullify_later_columns(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Set columns added after a record's load to null, matching the other rows in that load."""
    added_columns = zip(warehouse.added_columns(), warehouse.loads(ADDED_COLUMNS))
    return records.withColumns(
        {
            column.name: F.when(F.col(LOAD_ID) > added_in, F.col(column.name))
            for column, added_in in added_columns
        }
    )
