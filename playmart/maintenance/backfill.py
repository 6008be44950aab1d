"""Backfill the song and artist ids of stored plays from late-arriving catalog records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.ordering import nulls_last
from playmart.maintenance.rewrites import applying
from playmart.operators.joins import COPIES, bloom_join
from playmart.plans import lineage, star
from playmart.plays import (
    SONG_MATCH_KEYS,
    SESSION_KEYS,
    get_catalog_entries,
    filter_play_requests,
)
from playmart.scratch import Scratch, materialize
from playmart.tables import (
    LOAD_ID,
    SONG_FILLS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.warehouse import Rewrite, Warehouse

ID_COLUMNS = ["song_id", "artist_id"]


def backfill_song_ids(warehouse: Warehouse) -> DataFrame:
    """Backfill unmatched fact rows with ids from new catalog loads and return the updated rows.

    A title gets the smallest ids from the first load that has any, and that mapping is final.
    Mappings are stored under their catalog load, in the same commit that rewrites the affected fact
    files, so each catalog load is applied once and none survives a reset. Only plays loaded through
    staging can be backfilled.
    """
    warehouse.create(SONG_FILLS, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS)
    pending_loads = sorted(
        set(warehouse.loads(STAGING_SONGS)) - set(warehouse.loads(SONG_FILLS))
    )
    prior_event_loads = [
        load
        for load in warehouse.loads(STAGING_EVENTS)
        if pending_loads and load < pending_loads[-1]
    ]
    if set(prior_event_loads) & set(
        lineage.list_pending_loads(warehouse, STAGING_EVENTS, SONGPLAYS)
    ):
        raise ValueError(
            "Staging holds plays that the fact lacks; extend the fact first"
        )
    eligible_loads = [
        load
        for load in pending_loads
        if prior_event_loads and load > prior_event_loads[0]
    ]
    fact = warehouse.as_stored(SONGPLAYS)

    with Scratch(warehouse.spark) as scratch:
        catalog = warehouse.read_by_load(STAGING_SONGS)
        backfills = compute_song_backfills(
            warehouse, catalog, eligible_loads, read_applied_backfills(warehouse)
        )
        first_build = min(warehouse.loads(SONGPLAYS), default="")
        backfills = scratch.store(
            backfills.filter("_is_new").filter(F.col("_first_listed") > first_build)
        )
        # The fact table has no titles, so find unmatched plays in staging: those built before the
        # first catalog load that contains their title.
        staged_plays = filter_play_requests(
            warehouse.read_by_load(STAGING_EVENTS, prior_event_loads)
        )
        passthrough_columns = [
            name for name in fact.columns if name in staged_plays.columns
        ]
        required_columns = [
            *SONG_MATCH_KEYS,
            *SESSION_KEYS,
            "ts",
            *passthrough_columns,
            LOAD_ID,
        ]
        staged_plays = staged_plays.filter(star.has_fact_key()).select(
            *required_columns
        )
        matched = bloom_join(staged_plays, backfills, SONG_MATCH_KEYS, scratch=scratch)
        matched = lineage.expand_rows_by_build(
            warehouse, matched, STAGING_EVENTS, SONGPLAYS
        )
        updates = star.with_fact_columns(
            matched.filter(F.col(LOAD_ID) < F.col("_first_listed"))
        )
        updates = materialize(
            updates.select(*fact.columns, LOAD_ID, *SONG_MATCH_KEYS, "_delivery")
        )
        retractions = updates.withColumns(
            dict.fromkeys(ID_COLUMNS, F.lit(None)) | {COPIES: F.lit(-1)}
        )
        changes = updates.withColumn(COPIES, F.lit(1)).union(retractions)
        used_backfills = updates.select(*SONG_FILLS.columns, "_delivery").distinct()
        warehouse.rewrite(
            applying(warehouse, scratch, SONGPLAYS, changes),
            Rewrite(SONG_FILLS, pending_loads, used_backfills),
        )
    return updates.select(*fact.columns)


def read_applied_backfills(warehouse: Warehouse) -> DataFrame:
    """Read the title-to-id mappings already applied, each with its source catalog load."""
    return warehouse.read_by_load(SONG_FILLS, warehouse.loads(STAGING_SONGS))


def compute_song_backfills(
    warehouse: Warehouse,
    catalog: DataFrame,
    loads: Sequence[str],
    applied_backfills: DataFrame,
) -> DataFrame:
    """Return the ids for plays that predate their title's `_first_listed` load in `catalog`.

    Mappings in `applied_backfills` take precedence. Any others come from `loads` and are flagged
    `_is_new`. `_delivery` is the load that supplied the ids.
    """
    entries = get_catalog_entries(catalog).select(*SONG_FILLS.columns, LOAD_ID)
    candidates = entries.filter(
        warehouse.in_loads(STAGING_SONGS, loads) & F.isnotnull("song_id")
    )
    first_listed = entries.groupBy(*SONG_MATCH_KEYS).agg(
        F.min(LOAD_ID).alias("_first_listed")
    )
    return (
        applied_backfills.withColumn("_is_new", F.lit(False))
        .union(candidates.withColumn("_is_new", F.lit(True)))
        .withColumnRenamed(LOAD_ID, "_delivery")
        .groupBy(*SONG_MATCH_KEYS)
        .agg(F.min(nulls_last("_is_new", "_delivery", *ID_COLUMNS)).alias("least"))
        .select(
            *SONG_MATCH_KEYS,
            *(f"least.{name}" for name in [*ID_COLUMNS, "_is_new", "_delivery"]),
        )
        .join(first_listed, SONG_MATCH_KEYS)
    )
