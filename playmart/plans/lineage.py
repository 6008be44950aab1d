"""Load-level lineage between the staging tables and the star schema.

Each star row is stored in the load that built it, under the id of the staging load that triggered
the build. A daily build reads only that staging load. A full build, as run by the batch job, reads
all staging loads up to its id and is recorded in `FULL_BUILDS`. Both join plays to the catalog
loads up to their own id, so the load lists are enough to derive the lineage of any staged row.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.tables import (
    DELIVERIES,
    FULL_BUILDS,
    LOAD_ID,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.warehouse import Warehouse


def read_as_of(warehouse: Warehouse, table: Table, load_id: str) -> DataFrame:
    """Read a snapshot of the table as of `load_id`. Later loads do not affect the result."""
    warehouse.create(table)
    return warehouse.read(
        table, [load for load in warehouse.loads(table) if load <= load_id]
    )


def read_by_build(warehouse: Warehouse, source: Table, load_id: str) -> DataFrame:
    """Read the `source` rows that are the input to the build with this `load_id`."""
    if load_id in warehouse.loads(FULL_BUILDS):
        return read_as_of(warehouse, source, load_id)
    return warehouse.read(source, [load_id])


def list_full_builds(warehouse: Warehouse, table: Table) -> list[str]:
    """List the loads of a star table that were built from its entire source."""
    return sorted(set(warehouse.loads(FULL_BUILDS)) & set(warehouse.loads(table)))


def list_pending_loads(warehouse: Warehouse, source: Table, table: Table) -> list[str]:
    """List the `source` loads not yet processed by any build of the star `table`."""
    processed = set(warehouse.loads(table))
    watermark = max(list_full_builds(warehouse, table), default="")
    return [
        load
        for load in warehouse.loads(source)
        if load not in processed and load > watermark
    ]


def group_loads_by_catalog(
    warehouse: Warehouse, loads: Iterable[str]
) -> list[list[str]]:
    """Group consecutive log loads whose plays are joined to the same catalog snapshot."""
    catalog_loads = warehouse.loads(STAGING_SONGS)
    return [
        list(group)
        for _, group in groupby(loads, lambda load: bisect_right(catalog_loads, load))
    ]


def list_untraced_loads(warehouse: Warehouse) -> list[str]:
    """The loads of the fact that were not built from staging, such as those of a stream."""
    traceable_loads = {*warehouse.loads(STAGING_EVENTS), *warehouse.loads(FULL_BUILDS)}
    return [load for load in warehouse.loads(SONGPLAYS) if load not in traceable_loads]


def expand_rows_by_build(
    warehouse: Warehouse, df: DataFrame, source: Table, table: Table
) -> DataFrame:
    """Explode each `source` row in `df` into one row per build of `table` that read it.

    `df` must include the load id column, which is overwritten with the build's id.
    """
    full_builds = list_full_builds(warehouse, table)
    load_id_col = F.col(LOAD_ID)
    in_daily_build = warehouse.in_loads(
        source, set(warehouse.loads(table)) - set(full_builds)
    )
    covering_builds = F.filter(
        F.lit(full_builds).cast("array<string>"), lambda build: build >= load_id_col
    )
    builds = F.when(
        in_daily_build, F.array_prepend(covering_builds, load_id_col)
    ).otherwise(covering_builds)
    return df.withColumn(LOAD_ID, F.explode(builds))


def group_equivalent_loads(
    warehouse: Warehouse, table: Table, loads: Iterable[str]
) -> list[list[str]]:
    """Group consecutive staging loads with the same lineage, so rows can safely move among them."""
    full_builds = warehouse.loads(FULL_BUILDS)
    if table.name == STAGING_EVENTS.name:
        catalog_loads = warehouse.loads(STAGING_SONGS)
        delivery_loads = set(warehouse.loads(DELIVERIES))

        def lineage_key(load: str) -> tuple:
            return bisect_right(catalog_loads, load), load in delivery_loads

    else:
        consumer_loads = sorted(
            {*warehouse.loads(STAGING_EVENTS), *warehouse.loads(SONGPLAYS)}
        )

        def lineage_key(load: str) -> tuple:
            return (bisect_left(consumer_loads, load),)

    groups = groupby(
        loads,
        lambda load: (
            bisect_left(full_builds, load),
            load in full_builds,
            *lineage_key(load),
        ),
    )
    return [list(group) for _, group in groups]
