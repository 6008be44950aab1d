"""Restate previously staged loads and propagate the changes to downstream tables.

Retracting a file and replaying a rejected record both reduce to a staging delta. Lineage records
which builds read the changed loads, and which catalog version their plays were joined to. The delta
for each star table is derived from that lineage, without rebuilding any table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.maintenance import incremental
from playmart.maintenance.backfill import (
    ID_COLUMNS,
    read_applied_backfills,
    compute_song_backfills,
)
from playmart.maintenance.rewrites import applying, rows_after
from playmart.operators.joins import COPIES, lookup_join, popular_join, skew_join
from playmart.plans import lineage, star
from playmart.plays import SONG_MATCH_KEYS, get_catalog_entries, filter_play_requests
from playmart.scratch import Scratch
from playmart.session import run_together
from playmart.tables import (
    LOAD_ID,
    SONG_FILLS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIMES,
    Table,
)
from playmart.warehouse import Rewrite, Warehouse


def restate(
    warehouse: Warehouse,
    scratch: Scratch,
    requests: DataFrame,
    new_songs: DataFrame | None = None,
    also: Sequence[Callable[[], Rewrite]] = (),
) -> None:
    """Atomically apply a retroactive change to staging and the tables derived from it.

    `requests` is a materialized delta of the staged requests, and `new_songs` holds materialized
    catalog rows to insert, with their load IDs. Rewrites returned by the `also` callables are part
    of the same commit. Daily totals, if maintained, are refreshed afterwards. Raises ValueError if
    the fact table has loads without lineage, since those might contain changed requests.
    """
    _require_lineage(warehouse)
    warehouse.create(STAGING_EVENTS, STAGING_SONGS)
    tasks = [
        partial(
            _plan_staging_and_dimension_rewrites,
            warehouse,
            scratch,
            STAGING_EVENTS,
            requests,
        ),
        partial(_plan_fact_and_time_rewrites, warehouse, scratch, requests, new_songs),
        partial(incremental.outdating_totals, warehouse, requests),
        partial(run_together, warehouse.spark, also),
    ]
    if new_songs is not None:
        songs_delta = new_songs.withColumn(COPIES, F.lit(1))
        tasks.append(
            partial(
                _plan_staging_and_dimension_rewrites,
                warehouse,
                scratch,
                STAGING_SONGS,
                songs_delta,
            )
        )
    warehouse.rewrite(
        *(
            rewrite
            for rewrites in run_together(warehouse.spark, tasks)
            for rewrite in rewrites
        )
    )
    incremental.refresh_outdated_totals(warehouse)


def derive_expected_rows(
    warehouse: Warehouse, scratch: Scratch
) -> dict[Table, DataFrame]:
    """Derive each star table's rows, including quarantined ones, from lineage as an insert delta."""
    _require_lineage(warehouse)
    warehouse.create(STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)
    catalog = get_catalog_entries(warehouse.read_by_load(STAGING_SONGS)).select(
        *SONG_FILLS.columns, LOAD_ID
    )
    id_lookup, _, _ = _resolve_song_id_changes(warehouse, catalog, catalog.limit(0))
    requests = warehouse.read_by_load(STAGING_EVENTS).withColumn(COPIES, F.lit(1))
    fact_delta = _compute_fact_delta(warehouse, scratch, requests, id_lookup)
    is_quarantined = F.isnull(SONGPLAYS.key)
    evidence_columns = {
        name: F.when(is_quarantined, F.col(name)) for name in SONGPLAYS.evidence
    }
    time_delta = star.times(fact_delta.filter(~is_quarantined), LOAD_ID, COPIES)
    expected_by_table = {
        SONGPLAYS: fact_delta.withColumns(evidence_columns),
        TIMES: lineage.expand_rows_by_build(warehouse, time_delta, SONGPLAYS, TIMES),
    }
    for dimension, (source, _) in star.DIMENSIONS.items():
        first_seen_df = _get_first_seen_loads(dimension, warehouse.read_by_load(source))
        dimension_df = lineage.expand_rows_by_build(
            warehouse, first_seen_df, source, dimension
        )
        expected_by_table[dimension] = dimension_df.withColumn(COPIES, F.lit(1))
    return expected_by_table


def _require_lineage(warehouse: Warehouse) -> None:
    if untraced_loads := lineage.list_untraced_loads(warehouse):
        raise ValueError(
            f"Load {untraced_loads[0]} of the fact was not built from staging"
        )


def _get_first_seen_loads(dimension: Table, staging_df: DataFrame) -> DataFrame:
    """Return each distinct dimension row with the earliest staging load that contains it."""
    grouped = star.select_dimension_rows(dimension, staging_df, LOAD_ID).groupBy(
        *dimension.columns
    )
    return grouped.agg(F.min(LOAD_ID).alias(LOAD_ID))


def _plan_staging_and_dimension_rewrites(
    warehouse: Warehouse, scratch: Scratch, source: Table, change: DataFrame
) -> list[Rewrite]:
    staging_rewrite = applying(warehouse, scratch, source, change)
    staging_df = rows_after(warehouse, staging_rewrite)

    def plan_dimension_rewrites(dimension: Table) -> list[Rewrite]:
        """Assign each changed row version to its first load's build and to later full builds."""
        changed_df = scratch.store(
            star.select_dimension_rows(dimension, change).distinct()
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            join_conditions = [
                df[name].eqNullSafe(changed_df[name]) for name in dimension.columns
            ]
            return df.join(changed_df, join_conditions, "left_semi")

        first_seen_df = filter_affected_rows(
            _get_first_seen_loads(dimension, staging_df)
        )
        expected_df = scratch.store(
            lineage.expand_rows_by_build(warehouse, first_seen_df, source, dimension)
        )

        def plan_table_rewrite(table: Table) -> Rewrite:
            warehouse.create(table)
            old_df = filter_affected_rows(
                warehouse.read_by_load(table, warehouse.loads(dimension))
            )
            new_df = _filter_for_target(expected_df, dimension, table).withColumn(
                COPIES, F.lit(1)
            )
            return applying(
                warehouse,
                scratch,
                table,
                new_df.union(old_df.withColumn(COPIES, F.lit(-1))),
            )

        tables = (dimension, dimension.quarantine())
        return run_together(
            warehouse.spark, [partial(plan_table_rewrite, table) for table in tables]
        )

    dimensions = [
        table
        for table, (table_source, _) in star.DIMENSIONS.items()
        if table_source == source
    ]
    rewrite_pairs = run_together(
        warehouse.spark,
        [partial(plan_dimension_rewrites, table) for table in dimensions],
    )
    return [staging_rewrite, *(rewrite for pair in rewrite_pairs for rewrite in pair)]


def _plan_fact_and_time_rewrites(
    warehouse: Warehouse,
    scratch: Scratch,
    requests: DataFrame,
    new_songs: DataFrame | None,
) -> list[Rewrite]:
    """Plan the fact and time rewrites by joining changed requests to the updated catalog.

    Other requests are affected only if they match one of `new_songs`.
    """
    columns = [*SONG_FILLS.columns, LOAD_ID]
    catalog = get_catalog_entries(warehouse.read_by_load(STAGING_SONGS)).select(
        *columns
    )
    new_entries = (
        catalog.limit(0)
        if new_songs is None
        else get_catalog_entries(new_songs).select(*columns)
    )
    song_keys = (
        filter_play_requests(requests)
        .select(*SONG_MATCH_KEYS)
        .union(new_entries.select(*SONG_MATCH_KEYS))
    )
    existing_entries = scratch.store(
        lookup_join(scratch.store(song_keys.distinct()), catalog, SONG_MATCH_KEYS)
    )
    old_lookup, new_lookup, deltas = _resolve_song_id_changes(
        warehouse, existing_entries, new_entries
    )

    fact_delta = _compute_fact_delta(warehouse, scratch, requests, new_lookup)
    if new_songs is not None:
        plays = filter_play_requests(warehouse.read_by_load(STAGING_EVENTS))
        affected_plays = scratch.store(
            skew_join(plays, new_entries, SONG_MATCH_KEYS, "left_semi")
        )
        for id_lookup, sign in [(new_lookup, 1), (old_lookup, -1)]:
            plays_delta = affected_plays.withColumn(COPIES, F.lit(sign))
            fact_delta = fact_delta.union(
                _compute_fact_delta(warehouse, scratch, plays_delta, id_lookup)
            )
    fact_delta = scratch.store(fact_delta)

    for table in (SONGPLAYS, SONGPLAYS.quarantine()):
        deltas[table] = _filter_for_target(fact_delta, SONGPLAYS, table)
    time_delta = star.times(deltas[SONGPLAYS], LOAD_ID, COPIES)
    deltas[TIMES] = lineage.expand_rows_by_build(
        warehouse, time_delta, SONGPLAYS, TIMES
    )
    tasks = [partial(applying, warehouse, scratch, *pair) for pair in deltas.items()]
    return run_together(warehouse.spark, tasks)


def _resolve_song_id_changes(
    warehouse: Warehouse, existing_entries: DataFrame, new_entries: DataFrame
) -> tuple[DataFrame, DataFrame, dict[Table, DataFrame]]:
    """Return the song ID lookups before and after adding `new_entries`, and the backfill delta.

    A lookup row applies either to builds from its `_listed_in` load onward or, as a backfill, to
    builds before its title's `_first_listed` load.
    """
    catalogs = (existing_entries, existing_entries.union(new_entries))
    id_lookups = [
        catalog.selectExpr(
            *SONG_FILLS.columns, f"{LOAD_ID} _listed_in", "string(NULL) _first_listed"
        )
        for catalog in catalogs
    ]
    if not (backfill_loads := warehouse.loads(SONG_FILLS)):
        return *id_lookups, {}

    applied_backfills = read_applied_backfills(warehouse)
    valid_backfills, stale_backfills = (
        applied_backfills.join(new_entries, SONG_MATCH_KEYS, how)
        for how in ("anti", "semi")
    )
    backfills = [
        compute_song_backfills(warehouse, catalog, backfill_loads, prior_backfills)
        for catalog, prior_backfills in zip(
            catalogs, (applied_backfills, valid_backfills)
        )
    ]
    first_build = min(warehouse.loads(SONGPLAYS), default="")
    new_backfills = backfills[1].filter(
        F.col("_is_new") & (F.col("_first_listed") > first_build)
    )
    new_backfills = new_backfills.select(*SONG_FILLS.columns, "_delivery", F.lit(1))
    id_lookups = [
        lookup.unionByName(backfill, allowMissingColumns=True)
        for lookup, backfill in zip(id_lookups, backfills)
    ]
    return *id_lookups, {
        SONG_FILLS: stale_backfills.withColumn(COPIES, F.lit(-1)).union(new_backfills)
    }


def _compute_fact_delta(
    warehouse: Warehouse, scratch: Scratch, requests: DataFrame, id_lookup: DataFrame
) -> DataFrame:
    """Convert a delta of staged requests into a delta for the fact table and its quarantine."""
    build_id = F.col(LOAD_ID)
    join_keys = [*SONG_MATCH_KEYS, LOAD_ID]
    plays = lineage.expand_rows_by_build(
        warehouse, filter_play_requests(requests), STAGING_EVENTS, SONGPLAYS
    )
    applies_to_build = (build_id >= F.col("_listed_in")) | (
        build_id < F.col("_first_listed")
    )
    matched_ids = scratch.store(
        plays.select(*join_keys)
        .distinct()
        .join(id_lookup, SONG_MATCH_KEYS)
        .filter(applies_to_build)
    )
    fact_df = star.with_fact_columns(
        popular_join(plays, matched_ids, join_keys, "left")
    )
    # Backfills do not apply to quarantined rows.
    has_ids = F.isnotnull("_listed_in") | F.isnotnull(SONGPLAYS.key)
    fact_df = fact_df.withColumns(
        {name: F.when(has_ids, F.col(name)) for name in ID_COLUMNS}
    )
    return fact_df.select(
        *warehouse.as_stored(SONGPLAYS.quarantine()).columns, LOAD_ID, COPIES
    )


def _filter_for_target(df: DataFrame, table: Table, target: Table) -> DataFrame:
    """Return the input rows routed to `target`, which is either `table` or its quarantine."""
    return df.filter(F.isnotnull(table.key) == (target == table))
