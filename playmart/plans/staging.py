"""Load raw records from the log and catalog feeds into their staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.plans import deliveries, suppression
from playmart.scratch import Scratch, materialize
from playmart.sources import records as json_records
from playmart.tables import (
    CATALOG_REJECTS,
    DEDUPLICATED_LOADS,
    DELIVERIES,
    LOADED_CATALOG_FILES,
    LOADED_FILES,
    LOG_REJECTS,
    RECEIPTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.warehouse import Warehouse


class BadRecordError(ValueError):
    """A strict load encountered an invalid record and wrote nothing."""


def get_log_format(
    warehouse: Warehouse, json_paths: Sequence[str]
) -> tuple[Table, list[str]]:
    """Return the log schema and its JSON paths, with declared columns before added ones."""
    json_records.split_paths(STAGING_EVENTS, json_paths)
    added_columns = warehouse.added_columns()
    table = STAGING_EVENTS.with_decimal_places(warehouse.decimal_places)
    table = table.with_columns(
        {column.name: column.sql_type for column in added_columns}
    )
    return table, [*json_paths, *(column.json_path for column in added_columns)]


def stage_log(
    warehouse: Warehouse,
    records: DataFrame,
    json_paths: Sequence[str],
    load_id: str,
    *,
    strict: bool = False,
    keep_origin: bool = False,
) -> Table:
    """Append valid activity records to staging, track source files, and quarantine bad records.

    With `strict`, one bad record fails the whole load. With `keep_origin`, a new staging table also
    stores each row's source file and line. Returns the staging table. It commits last, so any load
    present in staging is complete. Records covered by an erasure are dropped: see `suppression`.
    """
    table = warehouse.as_stored(
        STAGING_EVENTS.with_origin() if keep_origin else STAGING_EVENTS
    )
    if load_id in warehouse.loads(table):
        return table
    validated = json_records.check_records(
        records, *get_log_format(warehouse, json_paths)
    )
    with json_records.parsed_once(validated) as parsed:
        unsuppressed = suppression.suppress_erased_records(warehouse, parsed)
        valid_records = json_records.good(unsuppressed)
        side_outputs = _files(parsed, LOADED_FILES) | _route_bad_records(
            unsuppressed, LOG_REJECTS, strict
        )
        if not table.has_origin:
            side_outputs[DELIVERIES] = deliveries.notes(
                valid_records, table, F.lit(load_id)
            )
        warehouse.append_last(
            table, valid_records.select(*table.columns), load_id, side_outputs
        )
    return table


def stage_new_records(
    warehouse: Warehouse,
    records: DataFrame,
    json_paths: Sequence[str],
    load_id: str,
    *,
    receipts: bool = False,
) -> None:
    """Like `stage_log`, but deduplicate requests and bad records against the warehouse.

    With `receipts`, the outcome of each line is also recorded. After an interruption, the next
    deduplicated load cleans up the partial writes, regardless of its id.
    """
    table = warehouse.as_stored(STAGING_EVENTS)
    staged_loads = warehouse.loads(STAGING_EVENTS)
    if load_id in staged_loads:
        return
    validated = json_records.check_records(
        records, *get_log_format(warehouse, json_paths)
    )
    side_tables = [RECEIPTS, LOG_REJECTS, LOADED_FILES, DELIVERIES, DEDUPLICATED_LOADS]
    drop_orphaned_loads(warehouse, table, side_tables)
    warehouse.create(table, LOG_REJECTS)
    warehouse.mark(DEDUPLICATED_LOADS, load_id)
    with json_records.parsed_once(validated) as parsed, Scratch(
        warehouse.spark
    ) as scratch:
        unsuppressed = suppression.suppress_erased_records(warehouse, parsed)
        valid_records = json_records.good(unsuppressed)
        side_outputs = _files(parsed, LOADED_FILES) | _route_bad_records(
            unsuppressed, LOG_REJECTS
        )
        existing_rejects = warehouse.read(LOG_REJECTS, staged_loads)
        join_keys = ["file_path", "line_no", "raw"]
        new_rejects = side_outputs[LOG_REJECTS].join(
            existing_rejects, join_keys, "left_anti"
        )
        side_outputs[LOG_REJECTS] = new_rejects.select(*LOG_REJECTS.columns)
        side_outputs[DELIVERIES] = deliveries.notes(
            valid_records, table, F.lit(load_id)
        )
        if receipts:
            id_if_valid = F.when(
                F.col("verdict") == json_records.GOOD, deliveries.request_id()
            )
            lines = unsuppressed.withColumn("request_id", id_if_valid)
            side_outputs[RECEIPTS] = lines.select(*RECEIPTS.columns)
        new_requests = deliveries.deduplicate_new_requests(
            valid_records, warehouse.read(table), table, scratch
        )
        warehouse.append_last(table, new_requests, load_id, side_outputs)


def stage_catalog(
    warehouse: Warehouse,
    records: DataFrame,
    load_id: str,
    *,
    strict: bool = False,
    keep_origin: bool = False,
) -> Table:
    """Append valid catalog records to staging, as `stage_log` does for the log."""
    declared_table = STAGING_SONGS.with_decimal_places(warehouse.decimal_places)
    table = warehouse.as_stored(
        declared_table.with_origin() if keep_origin else declared_table
    )
    if load_id in warehouse.loads(table):
        return table
    with json_records.parsed_once(
        json_records.validate_catalog_records(records, declared_table)
    ) as parsed:
        valid_records = json_records.good(parsed).select(*table.columns)
        side_outputs = _files(parsed, LOADED_CATALOG_FILES) | _route_bad_records(
            parsed, CATALOG_REJECTS, strict
        )
        warehouse.append_last(table, valid_records, load_id, side_outputs)
    return table


def drop_orphaned_loads(
    warehouse: Warehouse, staging_table: Table, tables: Sequence[Table]
) -> None:
    """Drop from `tables` the loads that exist in `tables[-1]` but never committed to staging."""
    if orphaned_loads := sorted(
        set(warehouse.loads(tables[-1])) - set(warehouse.loads(staging_table))
    ):
        for table in filter(warehouse.exists, tables):
            warehouse.drop_loads(table, orphaned_loads)


def stage_clean_log_files(
    warehouse: Warehouse, records: DataFrame, json_paths: Sequence[str], load_id: str
) -> DataFrame:
    """Load each log file atomically, with origin columns, and return one status row per file."""
    table = STAGING_EVENTS.with_origin()
    is_bad = json_records.is_bad()
    with json_records.parsed_once(
        json_records.validate_log_records(records, json_paths)
    ) as validated:
        file_stats = materialize(
            validated.groupBy("file_path").agg(
                F.count_if(F.col("verdict") != json_records.BLANK).alias("records"),
                F.count_if(is_bad).alias("bad_records"),
                F.min(F.when(is_bad, F.col("line_no"))).alias("first_bad_line"),
            )
        )
        has_bad_records = F.col("bad_records") > 0
        failed_files = file_stats.filter(has_bad_records).select("file_path")
        clean_records = skew_join(
            json_records.good(validated), failed_files, ["file_path"], "left_anti"
        )
        clean_records = suppression.suppress_erased_requests(
            warehouse, clean_records.select(*table.columns)
        )
        warehouse.append(table, clean_records, load_id)
    staged_counts = warehouse.read(table, [load_id]).groupBy("file_path").count()
    return file_stats.join(staged_counts, "file_path", "left").select(
        *file_stats.columns,
        F.when(has_bad_records, "failed").otherwise("loaded").alias("status"),
        F.coalesce("count", F.lit(0)).alias("stored_rows"),
    )


def read_rejected_records(warehouse: Warehouse) -> DataFrame:
    """Read all quarantined records, labeled with their source `feed`."""
    warehouse.create(LOG_REJECTS, CATALOG_REJECTS)
    log_rejects, catalog_rejects = (
        warehouse.read(table).select(F.lit(feed).alias("feed"), "*")
        for feed, table in [("log", LOG_REJECTS), ("catalog", CATALOG_REJECTS)]
    )
    return log_rejects.union(catalog_rejects)


def _files(parsed: DataFrame, manifest_table: Table) -> dict[Table, DataFrame]:
    """Return a load's distinct source files, keyed by their target table."""
    return {manifest_table: parsed.select(*manifest_table.columns).distinct()}


def _route_bad_records(
    parsed: DataFrame, quarantine: Table, strict: bool = False
) -> dict[Table, DataFrame]:
    """Return rejected records keyed by their quarantine table. With `strict`, raise on any."""
    rejects = json_records.rejects(parsed)
    if not strict:
        return {quarantine: rejects}
    if first_reject := rejects.orderBy("file_path", "line_no").first():
        column_suffix = (
            f" in {first_reject.column_name}" if first_reject.column_name else ""
        )
        raise BadRecordError(
            f"{first_reject.file_path}, line {first_reject.line_no}: {first_reject.reason}{column_suffix}"
        )
    return {}
