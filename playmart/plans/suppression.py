"""Suppress late-arriving or redelivered requests from erased listeners.

Once a request is erased, a redelivered copy would look new, as would the whole raw log after a
reset. To prevent re-ingestion, an erasure writes a tombstone with a cutoff timestamp for each
listener to `ERASED_LISTENERS`, and every log load drops the records that these tombstones cover.
Requests made after the cutoff are loaded as usual.

A tombstone stores a hash instead of the id. Anyone who knows or guesses an id can match its hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import bloom_join, skew_join
from playmart.scratch import Scratch
from playmart.sources import records as json_records
from playmart.tables import ERASED_LISTENERS, LOAD_ID
from playmart.warehouse import Rewrite, Warehouse, new_load_id

# Extracts the user id from a raw log line, even if the rest of the line is malformed.
USER_ID_PATTERN = r'"userId":[ "]*(-?[0-9]+)'


def hash_listener_id(user_id: Column) -> Column:
    """Hash a user id with SHA-256. A numeric id and its decimal string have the same hash."""
    return F.unhex(F.sha2(user_id.cast("string"), 256)).alias("listener")


def noting(warehouse: Warehouse, scratch: Scratch, covered: DataFrame) -> Rewrite:
    """Plan a tombstone for each `userid` in `covered` at its latest valid `ts`, unless redundant."""
    warehouse.create(ERASED_LISTENERS)
    cutoffs = covered.groupBy(hash_listener_id(F.col("userid"))).agg(
        F.max(_valid_ts()).alias("ts")
    )
    new_tombstones = cutoffs.join(
        _read_tombstones(warehouse), "listener", "left"
    ).filter(~_is_suppressed())
    new_tombstones = scratch.store(new_tombstones.select("listener", "ts"))
    load_id = new_load_id()
    loads = [] if new_tombstones.isEmpty() else [load_id]
    return Rewrite(
        ERASED_LISTENERS, loads, new_tombstones.withColumn(LOAD_ID, F.lit(load_id))
    )


def suppress_erased_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Drop typed requests covered by an erasure. An invalid `ts` is assumed to precede the cutoff."""
    if not warehouse.loads(ERASED_LISTENERS):
        return requests
    keyed = requests.withColumn("_listener", hash_listener_id(F.col("userid")))
    tombstones = _read_tombstones(warehouse).withColumnRenamed("listener", "_listener")
    joined = bloom_join(keyed, tombstones, ["_listener"], "left")
    return joined.filter(~_is_suppressed()).select(*requests.columns)


def suppress_erased_records(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Apply `suppress_erased_requests`, and drop bad records that mention an erased listener."""
    if not warehouse.loads(ERASED_LISTENERS):
        return validated
    bad_records = validated.filter(json_records.is_bad())
    erased_lines = find_lines_with_listeners(
        bad_records, _read_tombstones(warehouse).select("listener")
    )
    remaining_bad_records = skew_join(bad_records, erased_lines, ["raw"], "left_anti")
    return suppress_erased_requests(
        warehouse, validated.filter(~json_records.is_bad())
    ).unionByName(remaining_bad_records)


def find_lines_with_listeners(lines: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the distinct `raw` lines containing any user id whose hash is in `listeners`."""
    user_id = F.explode(F.regexp_extract_all("raw", F.lit(USER_ID_PATTERN))).alias(
        "userid"
    )
    mentions = lines.select("raw", user_id).select(
        "raw", hash_listener_id(F.col("userid"))
    )
    return (
        skew_join(mentions, listeners, ["listener"], "left_semi")
        .select("raw")
        .distinct()
    )


def _read_tombstones(warehouse: Warehouse) -> DataFrame:
    by_listener = warehouse.read(ERASED_LISTENERS).groupBy("listener")
    return by_listener.agg(
        F.max("through_ts").alias("_through"), F.lit(True).alias("_is_noted")
    )


def _valid_ts() -> Column:
    return F.when(clock.is_valid_epoch_millis(limit=clock.CALENDAR_MILLIS), F.col("ts"))


def _is_suppressed() -> Column:
    is_after_cutoff = F.coalesce(
        _valid_ts() > F.col("_through"), _valid_ts().isNotNull()
    )
    return F.isnotnull("_is_noted") & ~is_after_cutoff
