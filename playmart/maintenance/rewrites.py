"""Plan table changes so that only the files containing the affected rows are rewritten.

A change is a DataFrame with a table's columns, a load id and `COPIES`: the number of copies of the
row to insert into that load, or to delete if negative. Changes are expressed as counts because
tables can contain exact duplicates.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import (
    COPIES,
    fits_broadcast,
    replicate_rows,
    bloom_join,
    bloom_split,
)
from playmart.scratch import Scratch
from playmart.tables import LOAD_ID, Table
from playmart.warehouse import Rewrite, Warehouse

# If a change affects more files than this, the affected loads are rewritten in full.
MAX_NAMED_FILES = 50_000

_ROW_KEY = "_row_key"
_FILE = "_file"
_LEFT = "_left"
_BALANCE = "_balance"
# The columns that identify the load and file containing a row.
LOCATION_COLUMNS = (LOAD_ID, _FILE)


def matches(warehouse: Warehouse, table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Return the rows matching the materialized `lookup_keys`, with their `LOCATION_COLUMNS`."""
    return bloom_join(
        _read_with_file_names(warehouse, table),
        lookup_keys,
        lookup_keys.columns,
        "left_semi",
    )


def without_matches(
    warehouse: Warehouse,
    table: Table,
    unwanted: DataFrame,
    found: DataFrame | None = None,
) -> Rewrite:
    """Plan a rewrite that deletes rows matching the materialized `unwanted` on all its columns.

    If the result of `matches` is already materialized, pass it as `found` to skip the lookup.
    """
    rows = _read_with_file_names(warehouse, table)
    join_keys = unwanted.columns
    load_ids, files = _find_affected_files(
        matches(warehouse, table, unwanted) if found is None else found
    )
    table = warehouse.as_stored(table)
    affected_rows = rows.filter(
        _build_location_filter(warehouse, table, load_ids, files)
    )
    retained_rows = bloom_join(affected_rows, unwanted, join_keys, "left_anti")
    return Rewrite(
        table, load_ids, retained_rows.select(*table.columns, LOAD_ID), files=files
    )


def applying(
    warehouse: Warehouse,
    scratch: Scratch,
    table: Table,
    change: DataFrame,
    missing_ok: bool = False,
) -> Rewrite:
    """Plan a rewrite that applies `change` to the table.

    Reads only the loads referenced by `change`, falling back to a full scan if they do not contain
    all rows to delete. Raises `ValueError` if any are still missing, unless `missing_ok` is set.
    """
    rows = _read_with_file_names(warehouse, table)
    copies = F.col(COPIES)
    table = warehouse.as_stored(table)
    columns = [*table.columns, LOAD_ID]
    types = dict(rows.dtypes)
    net_change = change.groupBy(
        *(F.col(name).cast(types[name]).alias(name) for name in columns)
    )
    net_change = scratch.store(
        net_change.agg(F.sum(copies).alias(COPIES)).filter(copies != 0)
    )
    load_operations = net_change.select(LOAD_ID, copies > 0).distinct().collect()
    insert_load_ids = [load_id for load_id, is_insert in load_operations if is_insert]
    if len(insert_load_ids) == len(load_operations):
        return Rewrite(table, insert_load_ids, replicate_rows(net_change), files=[])

    deletes = net_change.filter(copies < 0)
    row_key = F.xxhash64(*table.columns).alias(_ROW_KEY)
    delete_keys = deletes.select(row_key)
    if not fits_broadcast(delete_keys):
        delete_keys = scratch.store(delete_keys.distinct())

    in_changed_loads = warehouse.in_loads(
        table, [load_id for load_id, _ in load_operations]
    )
    for scanned_rows, match_columns in [
        (rows.filter(in_changed_loads), columns),
        (rows, table.column_names),
    ]:
        matched, unmatched = bloom_split(
            scanned_rows.select("*", row_key), delete_keys, [_ROW_KEY], scratch
        )
        row_counts = matched.groupBy(*columns, _FILE)
        row_counts = scratch.store(
            _with_remaining_copies(
                row_counts.agg(F.count("*").alias(COPIES)), deletes, match_columns
            )
        )
        if all_deletes_matched := row_counts.filter(F.col(_BALANCE) < 0).isEmpty():
            break
    if not (all_deletes_matched or missing_ok):
        raise ValueError(f"{table.name} lacks rows that staging says it has")
    load_ids, files = _find_affected_files(
        row_counts.filter(F.col(_LEFT) < copies), insert_load_ids
    )
    is_affected = _build_location_filter(warehouse, table, load_ids, files)
    remaining_counts = row_counts.filter(is_affected).select(
        *columns, F.col(_LEFT).alias(COPIES)
    )
    # The scan covered every affected file, so their unmatched rows are already split out.
    unmatched = unmatched.filter(is_affected).select(*columns)
    return Rewrite(
        table,
        load_ids,
        unmatched.union(replicate_rows(remaining_counts.union(net_change))),
        files=files,
    )


def rows_after(warehouse: Warehouse, rewrite: Rewrite) -> DataFrame:
    """Return the table's rows, with load ids, as they will be once `rewrite` is committed."""
    is_affected = _build_location_filter(
        warehouse, rewrite.table, rewrite.loads, rewrite.files
    )
    return (
        _read_with_file_names(warehouse, rewrite.table)
        .filter(~is_affected)
        .drop(_FILE)
        .union(rewrite.rows)
    )


def _with_remaining_copies(
    row_counts: DataFrame, lost: DataFrame, match_columns: list[str]
) -> DataFrame:
    """Add each row's remaining copies per file and overall balance after the deletes in `lost`.

    A delete applies to rows that are equal on `match_columns`: first in its own load, then in later
    loads (where compaction moves rows), and finally in earlier ones. Both inputs are aggregated
    counts, so window size is bounded by the number of files.
    """
    row_window = Window.partitionBy(*match_columns)
    running_window = row_window.orderBy(LOAD_ID, _FILE)
    balances = row_counts.unionByName(lost, allowMissingColumns=True).withColumns(
        {
            _BALANCE: F.sum(COPIES).over(row_window),
            _LEFT: F.sum(COPIES).over(running_window),
        }
    )
    cumulative_remaining = F.greatest(
        F.least(F.max(_LEFT).over(running_window), F.col(_BALANCE)), F.lit(0)
    )
    balances = balances.withColumn(_LEFT, cumulative_remaining)
    return balances.withColumn(
        _LEFT, F.col(_LEFT) - F.lag(_LEFT, default=0).over(running_window)
    )


def _read_with_file_names(warehouse: Warehouse, table: Table) -> DataFrame:
    warehouse.create(table)
    return warehouse.read_by_load(table).withColumn(_FILE, F.col("_metadata.file_name"))


def _find_affected_files(
    rows: DataFrame, extra_load_ids: Iterable[str] = ()
) -> tuple[list[str], list[str] | None]:
    """Return the load ids of `rows` plus `extra_load_ids`, and the file names (None if too many)."""
    locations = rows.select(LOAD_ID, _FILE).distinct().take(MAX_NAMED_FILES + 1)
    files = sorted({name for _, name in locations})
    if len(locations) > MAX_NAMED_FILES:
        locations, files = rows.select(LOAD_ID).distinct().collect(), None
    return sorted({*(location[0] for location in locations), *extra_load_ids}), files


def _build_location_filter(
    warehouse: Warehouse,
    table: Table,
    load_ids: Iterable[str],
    files: Iterable[str] | None,
) -> Column:
    in_loads = warehouse.in_loads(table, load_ids)
    if files is None:
        return in_loads
    file_names = "', r'".join(files)
    return in_loads & F.expr(f"{_FILE} IN (r'{file_names}')")
