"""Row-level lineage from the fact table back to its builds and source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.bloom import may_be_among
from playmart.operators.joins import skew_join
from playmart.plans import deliveries, lineage, star
from playmart.plays import filter_play_requests
from playmart.scratch import materialize
from playmart.tables import DELIVERIES, LOAD_ID, SONGPLAYS, STAGING_EVENTS
from playmart.warehouse import Warehouse


def trace_play_origins(
    warehouse: Warehouse, target_plays: DataFrame | None = None
) -> DataFrame:
    """Trace each `songplay_id` in `target_plays`, or all by default. Unknown ids produce no rows.

    Returns one row per fact load (`built_in`), source file containing a request with the id
    (`file_path`) and load that ingested the file (`delivered_in`), with the count of matching
    `records`. Files whose records were skipped as duplicates are included. Rows staged without a
    source file have a null path. A daily load merged by staging compaction is reported under the
    load it was merged into, and plays that bypassed staging cannot be traced.
    """
    warehouse.create(STAGING_EVENTS, DELIVERIES)
    key = SONGPLAYS.key
    needs_lookup = _may_have_other_deliveries(warehouse)
    target_ids = (
        None
        if target_plays is None
        else materialize(target_plays.select(key).distinct())
    )

    def resolve_builds(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
        keyed = star.with_fact_columns(requests).select(
            key, LOAD_ID, *passthrough_columns
        )
        if target_ids is not None:
            keyed = skew_join(keyed, target_ids, [key], "left_semi")
        builds = lineage.expand_rows_by_build(
            warehouse, keyed, STAGING_EVENTS, SONGPLAYS
        )
        return builds.withColumnRenamed(LOAD_ID, "built_in")

    staged_plays = filter_play_requests(warehouse.read_by_load(STAGING_EVENTS)).filter(
        star.has_fact_key()
    )
    origin_columns = ["file_path", "delivered_in"]
    lookup_plays = staged_plays.filter(needs_lookup).select(
        "*", deliveries.request_id()
    )
    builds = materialize(resolve_builds(lookup_plays, "request_id").distinct())
    delivery_records = (
        deliveries.read_deliveries(warehouse)
        .filter(needs_lookup)
        .select("request_id", *origin_columns)
    )
    # Each remaining row is the only record of its delivery, so skip the fingerprint and the join.
    direct_plays = staged_plays.filter(~needs_lookup).withColumn(
        "delivered_in", F.col(LOAD_ID)
    )
    if not warehouse.as_stored(STAGING_EVENTS).has_origin:
        direct_plays = direct_plays.withColumn("file_path", F.lit(None).cast("string"))
    return (
        skew_join(delivery_records, builds, ["request_id"])
        .drop("request_id")
        .unionByName(resolve_builds(direct_plays, *origin_columns))
        .groupBy(key, "built_in", *origin_columns)
        .agg(F.count("*").alias("records"))
    )


def _may_have_other_deliveries(warehouse: Warehouse) -> Column:
    """Build a Bloom filter predicate on `ts` for requests that may have other deliveries.

    It is false only for requests exclusive to the largest load not tracked in `DELIVERIES`.
    """
    staged_loads = set(warehouse.loads(STAGING_EVENTS))
    if not (untracked_loads := sorted(staged_loads - set(warehouse.loads(DELIVERIES)))):
        return F.lit(True)
    largest_load = max(
        untracked_loads,
        key=lambda load_id: warehouse.load_size(STAGING_EVENTS, load_id)[1],
    )
    other_timestamps = warehouse.read(
        STAGING_EVENTS, staged_loads - {largest_load}
    ).select("ts")
    return may_be_among(
        other_timestamps.union(warehouse.read(DELIVERIES).select("ts")), ["ts"]
    )
