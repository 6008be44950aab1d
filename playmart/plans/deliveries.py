"""Track which files delivered each request, and derive staging changes from that lineage.

Every load of log files records its valid records in `DELIVERIES` as narrow rows with a request
fingerprint, including records skipped as duplicates. This history determines the staging contents:
a regular load has one row per record, and a load marked in `DEDUPLICATED_LOADS` has one row per
request not seen in an earlier load. The effect of retracting or adding deliveries can therefore be
computed without rereading the source files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.text import fingerprint
from playmart.operators.bloom import may_be_among
from playmart.operators.joins import COPIES, fits_broadcast, bloom_join, skew_join
from playmart.scratch import Scratch, materialize
from playmart.tables import (
    DEDUPLICATED_LOADS,
    DELIVERIES,
    LOAD_ID,
    STAGING_EVENTS,
    Table,
)
from playmart.warehouse import Warehouse

# Skip the day filter when the requests cover more distinct days than this.
MAX_NAMED_DAYS = 1000

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def request_id() -> Column:
    """Return a fingerprint that identifies a request by its 18 declared columns, nulls included."""
    return fingerprint(STAGING_EVENTS.column_names).alias("request_id")


def notes(records: DataFrame, table: Table, load_id: Column) -> DataFrame:
    """Build `DELIVERIES` rows from valid `records` that have the staging table's columns."""
    return records.select(
        "file_path",
        request_id(),
        "ts",
        _serialize_details(table),
        load_id.alias("delivered_in"),
    )


def read_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return one row per delivery of a request, with its source file and load (`delivered_in`).

    Loads missing from `DELIVERIES` fall back to their staged rows. Their file path is null unless
    staging stores origin columns.
    """
    warehouse.create(STAGING_EVENTS, DELIVERIES)
    table = warehouse.as_stored(STAGING_EVENTS)
    load_ids = warehouse.loads(STAGING_EVENTS)
    untracked = warehouse.read_by_load(
        table, set(load_ids) - set(warehouse.loads(DELIVERIES))
    )
    if not table.has_origin:
        untracked = untracked.withColumn("file_path", F.lit(None).cast("string"))
    return warehouse.read(DELIVERIES, load_ids).union(
        notes(untracked, table, F.col(LOAD_ID))
    )


def compute_file_provenance(warehouse: Warehouse) -> DataFrame:
    """Count the valid `records`, distinct `requests` and `sole_requests` in each log file.

    `sole_requests` have no other source, so they would be lost by retracting that file alone.
    """
    with Scratch(warehouse.spark) as scratch:
        delivery_counts = scratch.store(
            read_deliveries(warehouse).groupBy("request_id", "file_path").count()
        )
        single_source = (
            delivery_counts.groupBy("request_id")
            .agg(F.count("*").alias("ways"), F.min("file_path").alias("file_path"))
            .filter(F.col("ways") == 1)
        )
        combined = delivery_counts.unionByName(
            single_source, allowMissingColumns=True
        ).dropna(subset=["file_path"])
        return materialize(
            combined.groupBy("file_path").agg(
                F.sum("count").alias("records"),
                F.count("count").alias("requests"),
                F.count("ways").alias("sole_requests"),
            )
        )


def deduplicate_new_requests(
    requests: DataFrame, staged: DataFrame, table: Table, scratch: Scratch | None = None
) -> DataFrame:
    """Deduplicate `requests` and return those not already in `staged`, with the columns of `table`.

    The staging scan reads only the days that the requests cover and reduces rows to fingerprints.
    If `scratch` is given, these are materialized, and only requests whose timestamp may match one
    of them go through the anti join.
    """
    existing = (
        staged.filter(_build_timestamp_prefilter(requests, staged))
        .select(request_id(), "ts")
        .distinct()
    )
    if detail_cols := _get_detail_schema(table).column_names:
        min_details = F.min_by(F.struct(*detail_cols), _serialize_details(table)).alias(
            "details"
        )
        deduped = (
            requests.groupBy(*STAGING_EVENTS.columns)
            .agg(min_details)
            .select("*", "details.*")
        )
    else:
        deduped = requests.select(*STAGING_EVENTS.columns).distinct()

    def exclude_existing(df: DataFrame, existing: DataFrame) -> DataFrame:
        unmatched = df.select("*", request_id()).join(
            existing.drop("ts"), "request_id", "left_anti"
        )
        return unmatched.select(*table.columns)

    if scratch is None or fits_broadcast(staged):
        return exclude_existing(deduped, existing)
    existing = scratch.store(existing)
    may_exist = may_be_among(existing, ["ts"])
    definitely_new = deduped.filter(~may_exist).select(*table.columns)
    return definitely_new.union(exclude_existing(deduped.filter(may_exist), existing))


def compute_retraction_delta(
    warehouse: Warehouse, scratch: Scratch, paths: DataFrame
) -> DataFrame:
    """Compute the staging delta as if the files in the materialized `paths` were never loaded."""
    retracted = skew_join(read_deliveries(warehouse), paths, ["file_path"], "left_semi")
    before, requests = _get_delivery_history(warehouse, scratch, retracted)
    after = skew_join(before, paths, ["file_path"], "left_anti")
    return scratch.store(_compute_staging_delta(warehouse, before, after, requests))


def compute_replay_delta(
    warehouse: Warehouse, scratch: Scratch, records: DataFrame
) -> DataFrame:
    """Compute the staging delta as if the materialized `records` had been valid in their loads."""
    replayed = notes(records, warehouse.as_stored(STAGING_EVENTS), F.col(LOAD_ID))
    before, _ = _get_delivery_history(warehouse, scratch, replayed)
    requests = records.select(*STAGING_EVENTS.columns, request_id())
    return scratch.store(
        _compute_staging_delta(
            warehouse, before, before.unionByName(replayed), requests
        )
    )


def _get_delivery_history(
    warehouse: Warehouse, scratch: Scratch, deliveries: DataFrame
) -> tuple[DataFrame, ...]:
    """Return the full delivery history and the staged rows of the requests in `deliveries`."""
    request_keys = scratch.store(deliveries.select("request_id", "ts").distinct())
    staged = warehouse.read(STAGING_EVENTS)
    prefilter = _build_timestamp_prefilter(request_keys, staged)

    def filter_to_requests(df: DataFrame) -> DataFrame:
        return bloom_join(
            df.filter(prefilter), request_keys.drop("ts"), ["request_id"], "left_semi"
        )

    staged = staged.select(*STAGING_EVENTS.columns, request_id())
    return scratch.store(
        filter_to_requests(read_deliveries(warehouse))
    ), filter_to_requests(staged)


def _compute_staging_delta(
    warehouse: Warehouse, before: DataFrame, after: DataFrame, requests: DataFrame
) -> DataFrame:
    """Diff two delivery histories into staging rows with a load ID and a signed `COPIES` count."""
    table = warehouse.as_stored(STAGING_EVENTS)
    delivery_cols = ["delivered_in", "details"]
    in_deduped_load = warehouse.in_loads(
        table, warehouse.loads(DEDUPLICATED_LOADS), "delivered_in"
    )

    def derive_staged_rows(history: DataFrame, sign: int) -> DataFrame:
        earliest = history.groupBy("request_id").agg(
            F.min(F.struct(*delivery_cols)).alias("first")
        )
        deduped_rows = earliest.select("request_id", "first.*").filter(in_deduped_load)
        regular_rows = history.filter(~in_deduped_load).select(
            "request_id", *delivery_cols
        )
        return deduped_rows.union(regular_rows).withColumn(COPIES, F.lit(sign))

    delta = (
        derive_staged_rows(after, 1)
        .union(derive_staged_rows(before, -1))
        .groupBy("request_id", *delivery_cols)
    )
    delta = delta.agg(F.sum(COPIES).alias(COPIES)).filter(F.col(COPIES) != 0)
    rows = delta.join(requests.distinct(), "request_id")
    if schema := _get_detail_schema(table).schema:
        parsed = F.from_json("details", schema, _LOSSLESS_JSON_OPTIONS)
        rows = rows.withColumn("details", parsed).select("*", "details.*")
    return rows.select(*table.columns, F.col("delivered_in").alias(LOAD_ID), COPIES)


def _build_timestamp_prefilter(requests: DataFrame, staged: DataFrame) -> Column:
    """Build a `ts` predicate that matches all duplicates of `requests` and few other `staged` rows.

    This is much cheaper than fingerprinting. Filtering by day alone is not enough, because a few
    late-arriving requests can cover every stored day.
    """
    day_filter = _build_day_filter(requests)
    if fits_broadcast(staged):
        return day_filter
    return day_filter & may_be_among(requests.select(F.col("ts").cast("long")), ["ts"])


def _build_day_filter(requests: DataFrame) -> Column:
    """Build a `ts` predicate for the days in `requests` that can be pushed down to the scan."""
    day_col = clock.floor_div("ts", clock.MILLIS_PER_DAY)
    days = [
        day for (day,) in requests.select(day_col).distinct().take(MAX_NAMED_DAYS + 1)
    ]
    if len(days) > MAX_NAMED_DAYS:
        return F.lit(True)
    return clock.in_periods("ts", days, clock.MILLIS_PER_DAY)


def _get_detail_schema(table: Table) -> Table:
    """Return the columns that can differ between duplicates: origin columns and any added later."""
    detail_cols = {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in STAGING_EVENTS.columns
    }
    return Table("details", detail_cols)


def _serialize_details(table: Table) -> Column:
    detail_cols = _get_detail_schema(table).column_names
    return (
        F.to_json(F.struct(*detail_cols), _LOSSLESS_JSON_OPTIONS)
        if detail_cols
        else F.lit("{}")
    ).alias("details")
