"""Process a backlog of staged loads into a star schema table in a single pass.

Streaming, or a week without builds, leaves many small loads. Building them one at a time would
repeat the expensive steps: shuffling the catalog and scanning a whole dimension to find missing
rows. Instead, rows carry their load id through a single plan. Each load still gets exactly the rows
that a separate build would produce, which retraction and replay rely on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans import etl, lineage, star
from playmart.tables import FULL_BUILDS, LOAD_ID, SONGPLAYS, STAGING_SONGS, TIMES, Table
from playmart.warehouse import Warehouse


def catch_up(warehouse: Warehouse, source: Table, table: Table) -> list[str]:
    """Process all pending loads of `source` into a star schema table and return their ids.

    The fact table needs an extra pass for each catalog load that falls between them.
    """
    warehouse.create(table)
    pending_loads = lineage.list_pending_loads(warehouse, source, table)
    full_builds = warehouse.loads(FULL_BUILDS)
    # Resume an interrupted full build as a full build, which also covers all earlier loads.
    for load_id in sorted(set(pending_loads) & set(full_builds)):
        etl.fill_star_from_staging(warehouse, load_id, [table])
    if incremental_loads := lineage.list_pending_loads(warehouse, source, table):
        for loads in (
            lineage.group_loads_by_catalog(warehouse, incremental_loads)
            if table == SONGPLAYS
            else [incremental_loads]
        ):
            rows = _build_candidate_rows(
                warehouse, table, warehouse.read_by_load(source, loads), loads[-1]
            )
            warehouse.append_loads(table, rows, loads, routed=table != TIMES)
    return pending_loads


def _build_candidate_rows(
    warehouse: Warehouse, table: Table, source_rows: DataFrame, last_load: str
) -> DataFrame:
    """Build a star schema table's candidate rows from `source_rows`, tagged with their load id."""
    if table == TIMES:
        return star.times(source_rows, LOAD_ID)
    if table == SONGPLAYS:
        added_columns = [
            name
            for name in warehouse.as_stored(table).columns
            if name not in table.columns
        ]
        catalog = lineage.read_as_of(warehouse, STAGING_SONGS, last_load)
        return etl.build_candidate_rows(
            table, source_rows, catalog, [*added_columns, LOAD_ID]
        )
    return _unprocessed_versions(warehouse, table, source_rows)


def _unprocessed_versions(
    warehouse: Warehouse, dimension: Table, staged: DataFrame
) -> DataFrame:
    """Return dimension rows not yet stored or quarantined, each with its earliest load id."""
    warehouse.create(dimension.quarantine())
    quarantined = warehouse.read(dimension.quarantine(), warehouse.loads(dimension))
    processed = warehouse.read(dimension).union(quarantined)
    grouped = star.select_dimension_rows(dimension, staged, LOAD_ID).groupBy(
        *dimension.columns
    )
    first_seen = grouped.agg(F.min(LOAD_ID).alias(LOAD_ID))
    join_conditions = [
        first_seen[name].eqNullSafe(processed[name]) for name in dimension.columns
    ]
    return first_seen.join(processed, join_conditions, "left_anti")
