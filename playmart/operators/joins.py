"""Join strategies for skewed keys and for selective joins that match few rows of one side."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.bloom import may_be_among
from playmart.scratch import Scratch, materialize, stored

COPIES = "_copies"
SAMPLE_FRACTION = 0.02
COPIES_PER_CHUNK = 100_000
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")
# Conservative size of a narrow Parquet row. Spark also bases broadcast decisions on Parquet size.
STORED_ROW_BYTES = 64
# Cap on the shuffled rows saved per broadcast row. Keys above the cap rank equally.
MAX_COMPRESSION_RATIO = 1000

_SALT, _KEY = "_salt", "_key"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting hot keys to avoid skewed tasks.

    If `right` is below the session's broadcast threshold, Spark broadcasts it and no salt is needed.
    Otherwise the hot keys of `left` are salted across several tasks and the matching rows of `right`
    are replicated to each. Detecting hot keys requires a scan. If `left` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as `keys_from`. To share one scan across joins
    on the same keys, pass the result of `find_keys_to_salt` as `hot`.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"Cannot salt a {how} join; use one of {SALTABLE_JOINS}")
    on = list(on)
    key_source = left if keys_from is None else keys_from
    tasks_by_key = find_keys_to_salt(key_source, right, on) if hot is None else hot
    if not tasks_by_key:
        return left.join(right, on, how)

    lookup = F.map_from_arrays(
        F.lit(list(tasks_by_key)).cast("array<bigint>"),
        F.lit(list(tasks_by_key.values())),
    )
    num_salts = F.coalesce(F.try_element_at(lookup, F.xxhash64(*on)), F.lit(1))
    # Salting by input partition ID also spreads exact duplicates and is stable across task retries.
    salted_left = left.withColumn(_SALT, F.pmod(F.spark_partition_id(), num_salts))
    replicated_right = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right, [*on, _SALT], how).drop(_SALT)


def popular_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `skew_join` with a partial broadcast to avoid shuffling the most frequent keys.

    If `right` is too large to broadcast in full, the rows that `left` references most often are
    broadcast, up to the session's threshold. Only the long tail is shuffled. Both inputs are read
    three times, so they should be little more than scans.
    """
    row_budget = _get_broadcast_threshold(left) // STORED_ROW_BYTES
    if (
        row_budget <= 0
        or how not in SALTABLE_JOINS
        or fits_broadcast(right)
        or _key_types_differ(left, right, on)
    ):
        return skew_join(left, right, on, how)
    key_hash = F.xxhash64(*on)
    with Scratch(left.sparkSession) as scratch:
        left_keys = left.select(key_hash.alias(_KEY), F.lit(True).alias("is_asked"))
        by_key = left_keys.union(right.select(key_hash, F.lit(False))).groupBy(_KEY)
        counts = by_key.agg(
            F.expr("count_if(is_asked) AS asked"),
            F.expr("greatest(count_if(NOT is_asked), 1) AS held"),
        )
        savings_ratio = F.expr(f"least(asked div held, {MAX_COMPRESSION_RATIO})").alias(
            "saving"
        )
        counts = scratch.store(counts.filter("asked > 0").select("*", savings_ratio))
        histogram = (
            counts.groupBy("saving").agg(F.sum("held"), F.sum("asked")).collect()
        )
        min_ratio = MAX_COMPRESSION_RATIO + 1
        for ratio, right_count, _ in sorted(histogram, reverse=True):
            if ratio < 2 or (row_budget := row_budget - right_count) < 0:
                break
            min_ratio = ratio
        is_frequent = F.col("saving") >= min_ratio
        tail_count = sum(
            left_count for ratio, _, left_count in histogram if ratio < min_ratio
        )
        num_tasks = F.ceil(
            F.col("asked") * (2 * get_shuffle_partitions(left) / max(tail_count, 1))
        )
        hot = dict(
            counts.filter(~is_frequent & (num_tasks > 1))
            .select(_KEY, num_tasks)
            .collect()
        )
        if min_ratio > MAX_COMPRESSION_RATIO:
            return skew_join(left, right, on, how, hot=hot)
        frequent_keys = F.broadcast(
            materialize(counts.filter(is_frequent).select(_KEY))
        )

    def filter_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(frequent_keys, key_hash == F.col(_KEY), join_type)

    head = filter_keys(left, "left_semi").join(
        F.broadcast(filter_keys(right, "left_semi")), list(on), how
    )
    # Force a sort-merge join so Spark does not broadcast a tail whose size it underestimates.
    right_tail = filter_keys(right, "left_anti").hint("merge")
    return head.unionByName(
        skew_join(filter_keys(left, "left_anti"), right_tail, on, how, hot=hot)
    )


def lookup_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `skew_join` against a lookup table that may be much larger than `left`.

    If `right` is too large to broadcast and larger than the join keys of `left`, a Bloom filter on
    those keys drops non-matching rows during the scan, before the shuffle. The filter and the hot
    keys come from one pass over `left`. Inner and left joins use `popular_join` instead when `left`
    is the larger side.
    """
    left_keys = left.select(*on)
    if fits_broadcast(right) or _estimate_size_bytes(left_keys) > _estimate_size_bytes(
        right
    ):
        return (popular_join if how in ("inner", "left") else skew_join)(
            left, right, on, how
        )
    with stored(left_keys) as stored_keys:
        filtered_right = right.filter(may_be_among(stored_keys, on))
        hot = hot_keys(stored_keys, on)
    return skew_join(left, filtered_right, on, how, hot=hot)


def bloom_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Run a `skew_join` against a materialized `right` that matches a small fraction of `left`.

    If `right` is too large to broadcast, a Bloom filter on its keys selects the candidate rows of
    `left`. The rest are dropped or passed through without a shuffle. If `scratch` is given, the
    candidates are materialized so that hot key detection does not rescan `left`. All their columns
    are stored, so prune unused columns first.
    """
    if fits_broadcast(right) or _key_types_differ(left, right, on):
        return skew_join(left, right, on, how)
    key_hash = F.xxhash64(*on)
    # The predicate references the hash many times. Wrapping it in a generator ensures that an
    # expensive key is evaluated only once.
    hashed = left.select("*", F.explode(F.array(key_hash)).alias(_KEY))
    may_match = may_be_among(right.select(key_hash.alias(_KEY)), [_KEY])
    candidates = hashed.filter(may_match).drop(_KEY)
    joined = skew_join(
        scratch.store(candidates) if scratch else candidates, right, on, how
    )
    if how in ("left", "left_anti"):
        return joined.unionByName(
            hashed.filter(~may_match).drop(_KEY), allowMissingColumns=True
        )
    return joined


def bloom_split(
    left: DataFrame, right: DataFrame, on: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split `left` into rows that match the materialized `right` and rows that do not.

    Equivalent to a semi and an anti `bloom_join` that share the Bloom filter, candidate rows and
    hot keys, so each output costs one scan of `left`.
    """
    if fits_broadcast(right) or _key_types_differ(left, right, on):
        return bloom_join(left, right, on, "left_semi"), bloom_join(
            left, right, on, "left_anti"
        )
    key_hash = F.xxhash64(*on)
    hashed = left.select("*", F.explode(F.array(key_hash)).alias(_KEY))
    may_match = may_be_among(right.select(key_hash.alias(_KEY)), [_KEY])
    candidates = scratch.store(hashed.filter(may_match).drop(_KEY))
    hot = hot_keys(candidates, on)
    matched = skew_join(candidates, right, on, "left_semi", hot=hot)
    unmatched = skew_join(candidates, right, on, "left_anti", hot=hot)
    return matched, unmatched.unionByName(hashed.filter(~may_match).drop(_KEY))


def find_keys_to_salt(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> dict[int, int]:
    """Return the `hot_keys` of `left`, or an empty dict if Spark will broadcast `right`."""
    return {} if fits_broadcast(right) else hot_keys(left, on)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for `rows` is within the broadcast threshold."""
    return _estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks it needs.

    A key is hot if it would fill over half a shuffle partition, which bounds the result by twice
    the number of partitions. Sampling only affects task assignment, never query results.
    """
    num_slots = 2 * get_shuffle_partitions(rows)
    top_counts = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("key"))
        .take(num_slots + 1)
    )
    if not top_counts:
        return {}
    (_, total), *candidates = top_counts
    tasks_by_key = {
        key: math.ceil(num_slots * count / total) for key, count in candidates
    }
    return {key: count for key, count in tasks_by_key.items() if count > 1}


def replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each of the materialized `rows` `COPIES` times, splitting large counts across tasks."""
    copies = F.col(COPIES)
    chunk_offsets = F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK))
    chunks = (
        rows.filter(copies > COPIES_PER_CHUNK)
        .withColumn("_start", F.explode(chunk_offsets))
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_start")
        .withColumn(COPIES, F.least(copies - F.col("_start"), F.lit(COPIES_PER_CHUNK)))
        .drop("_start")
    )
    all_chunks = rows.filter(copies.between(1, COPIES_PER_CHUNK)).union(chunks)
    return all_chunks.withColumn(COPIES, F.explode(F.sequence(F.lit(1), copies))).drop(
        COPIES
    )


def repartition_if_large(
    rows: DataFrame, keys: Sequence[Column | str], bytes_per_task: int
) -> DataFrame:
    """Repartition `rows` by `keys`, unless the data is too small to justify a shuffle."""
    max_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(rows)
    )
    num_partitions = min(_estimate_size_bytes(rows) // bytes_per_task, max_partitions)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_types_differ(left: DataFrame, right: DataFrame, on: Sequence[str]) -> bool:
    """Check whether the join key types differ, in which case equal values may hash differently."""
    return left.select(*on).dtypes != right.select(*on).dtypes


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
