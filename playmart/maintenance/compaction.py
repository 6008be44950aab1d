"""Compact the small files produced by frequent loads into a few large files.

Rows from small loads are merged into the last of those loads. The others stay registered as empty
loads, so that no job treats them as missing.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import functions as F

from playmart.maintenance.incremental import REFRESHED_DAYS
from playmart.plans import lineage
from playmart.session import run_together
from playmart.tables import (
    ARTISTS,
    DELIVERIES,
    LOAD_ID,
    LOADED_CATALOG_FILES,
    LOADED_FILES,
    SONG_FILLS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIMES,
    USERS,
    Table,
)
from playmart.warehouse import Rewrite, Warehouse

TARGET_BYTES = 128 << 20

# The tables built incrementally from each source table's loads.
DOWNSTREAM_TABLES = {
    STAGING_EVENTS.name: (SONGPLAYS, USERS, REFRESHED_DAYS),
    STAGING_SONGS.name: (SONGS, ARTISTS, SONG_FILLS),
    SONGPLAYS.name: (TIMES,),
}
# Tracking tables whose loads are valid only once the corresponding staging table has them too.
LOAD_TRACKING_TABLES = {
    DELIVERIES: STAGING_EVENTS,
    LOADED_FILES: STAGING_EVENTS,
    LOADED_CATALOG_FILES: STAGING_SONGS,
}


def compact(
    warehouse: Warehouse, tables: Iterable[Table], target_bytes: int = TARGET_BYTES
) -> None:
    """Compact each table's small files into files of about `target_bytes`, leaving rows unchanged.

    Each merge is atomic, and a rerun rewrites nothing. Loads that a downstream table has not yet
    processed are skipped.
    """

    def compact_table(table: Table) -> None:
        for loads in _mergeable_load_groups(warehouse, table):
            merge_small_loads(
                warehouse, warehouse.as_stored(table), loads, target_bytes
            )

    run_together(warehouse.spark, [partial(compact_table, table) for table in tables])


def merge_small_loads(
    warehouse: Warehouse,
    table: Table,
    loads: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    *,
    order: str | None = None,
    forget: bool = False,
    at_least: int = 1,
) -> None:
    """Merge the `loads` whose average file size is under a quarter of `target_bytes`.

    Does nothing if fewer than `at_least` loads qualify. Each output file covers a contiguous range
    of the loads, so adjacent rows stay together. Files are sorted only if an `order` column is
    given, since sorting needs many times the file size in memory. With `forget`, emptied loads are
    unregistered.
    """
    while True:
        load_sizes = {load_id: warehouse.load_size(table, load_id) for load_id in loads}
        small_loads = [
            load_id
            for load_id, (n_files, n_bytes) in load_sizes.items()
            if 4 * n_bytes < n_files * target_bytes or (forget and not n_files)
        ]
        n_files, n_bytes = (
            sum(load_sizes[load_id][i] for load_id in small_loads) for i in (0, 1)
        )
        n_output_files = max(math.ceil(n_bytes / target_bytes), 1)
        dropped_loads = small_loads[:-1] if forget else []
        if len(small_loads) < at_least or (
            n_files <= n_output_files and not dropped_loads
        ):
            return
        partition_keys = [order] if order else [LOAD_ID, "_position"]
        rows = (
            warehouse.read_by_load(table, small_loads)
            .withColumn("_position", F.monotonically_increasing_id())
            .repartitionByRange(n_output_files, *partition_keys)
        )
        if order:
            rows = rows.sortWithinPartitions(order)
        rows = rows.select(*table.columns, F.lit(small_loads[-1]))
        warehouse.rewrite(
            Rewrite(table, small_loads[len(dropped_loads) :], rows, dropped_loads)
        )
        # Check the output too: merged rows can compress so well that the files are still small.
        loads = small_loads[-1:]


def _mergeable_load_groups(warehouse: Warehouse, table: Table) -> list[list[str]]:
    """Return groups of loads that can be merged without changing downstream results."""
    loads = warehouse.loads(table)
    if table in LOAD_TRACKING_TABLES:
        return [sorted(set(loads) & set(warehouse.loads(LOAD_TRACKING_TABLES[table])))]
    for downstream_table in DOWNSTREAM_TABLES.get(table.name, ()):
        if processed_loads := set(warehouse.loads(downstream_table)):
            loads = [load_id for load_id in loads if load_id in processed_loads]
    if table.name in (STAGING_EVENTS.name, STAGING_SONGS.name):
        return lineage.group_equivalent_loads(warehouse, table, loads)
    return [loads]
