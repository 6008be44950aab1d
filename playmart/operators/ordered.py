"""Window functions for skewed keys with too many rows for a single task.

A standard window sorts all rows of a key in one task. These operators split each key's rows into
buckets, such as hours, process the buckets in parallel, and pass only a row or two per bucket
through a second window to carry values across buckets. `bucket` must be non-decreasing in `order`.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.scratch import materialize

AggregateFunction = Callable[[Column | str], Column]

_BUCKET = "_bucket"
_IS_CARRY = "_is_carry"


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with a 1-based row number in `position`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def with_previous(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    names: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add a struct of `columns` from the previous row of the same key, or null if there is none.

    With multiple `names`, the first has lag 1, the second lag 2, and so on. Rows of a key that tie
    in `order` must be identical.
    """
    max_lag = len(names)

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("_row", lag).over(window)
            for lag, name in enumerate(names, start=1)
        }

    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    lagged = rows.withColumns(
        {_BUCKET: bucket, "_row": F.struct(*columns)}
    ).withColumns(
        {
            **build_lags(bucket_window),
            "_place": F.row_number().over(bucket_window),
            "_is_tail": F.lead(_BUCKET, max_lag).over(bucket_window).isNull(),
        }
    )
    is_head = F.col("_place") <= max_lag
    key_window = Window.partitionBy(*keys).orderBy(_BUCKET, "_place")
    # Both branches read the same columns of `lagged`, so Spark reuses its shuffle.
    head_rows = (
        lagged.filter(is_head | F.col("_is_tail"))
        .withColumns(build_lags(key_window))
        .filter(is_head)
    )
    return lagged.filter(~is_head).union(head_rows).select(*rows.columns, *names)


def with_running(
    rows: DataFrame,
    aggs: Mapping[str, tuple[AggregateFunction, str]],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add a running `F.sum`, `F.min` or `F.max` over preceding rows for each entry in `aggs`.

    The result is null if there is no preceding row. `order` is either one numeric column, in which
    case ties are allowed and tied rows exclude each other, or several columns that are together
    unique within a key. Its first column must not be null.
    """
    input_cols = {name: f"_input_{name}" for name in aggs}
    bucketed = rows.withColumns(
        {
            _BUCKET: bucket,
            **{input_cols[name]: F.col(source) for name, (_, source) in aggs.items()},
        }
    )

    def build_aggs(window: WindowSpec | None = None) -> dict[str, Column]:
        columns = {
            name: agg_func(input_cols[name]) for name, (agg_func, _) in aggs.items()
        }
        return {
            name: column.over(window) if window else column
            for name, column in columns.items()
        }

    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        bucketed.groupBy(*keys, _BUCKET)
        .agg(*(column.alias(input_cols[name]) for name, column in build_aggs().items()))
        .select(
            *keys,
            _BUCKET,
            (F.count("*").over(prior_buckets) > 0).alias(_IS_CARRY),
            *(
                column.alias(input_cols[name])
                for name, column in build_aggs(prior_buckets).items()
            ),
        )
        .filter(_IS_CARRY)
    )
    # A carry row has nulls in `order`, so it sorts first in its bucket.
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    frame = bucket_window.rangeBetween if len(order) == 1 else bucket_window.rowsBetween
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(build_aggs(frame(Window.unboundedPreceding, -1)))
        .filter(F.col(_IS_CARRY).isNull())
        .select(*rows.columns, *aggs)
    )


def with_run_number(
    rows: DataFrame,
    columns: Sequence[str],
    is_boundary: Callable[[Column, Column], Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add `run`, a 1-based number for each run of consecutive rows per key (gaps and islands).

    `is_boundary(previous, current)` receives structs of `columns` from two adjacent rows and returns
    whether a new run starts between them. `order` must be unique within a key, and keys must not be
    null.
    """
    current = F.struct(*columns)
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    follows_boundary = F.col("_previous").isNotNull() & is_boundary(
        F.col("_previous"), current
    )
    numbered = (
        rows.withColumn(_BUCKET, bucket)
        .withColumn("_previous", F.lag(current).over(bucket_window))
        .withColumns(
            {
                "_breaks": F.count_if(follows_boundary).over(running_window),
                "_first": F.first(current).over(running_window),
                "_is_last": F.lead(_BUCKET).over(bucket_window).isNull(),
            }
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(_BUCKET)
    starts_run = F.col("_before").isNull() | is_boundary(
        F.col("_before"), F.col("_first")
    )
    cumulative_runs = F.sum(starts_run.cast("long") + F.col("_breaks")).over(key_window)
    first_runs = (
        numbered.filter("_is_last")
        .withColumn("_before", F.lag(current).over(key_window))
        .select(
            *keys, _BUCKET, (cumulative_runs - F.col("_breaks")).alias("_first_run")
        )
    )
    return numbered.join(first_runs, [*keys, _BUCKET]).select(
        *rows.columns, (F.col("_first_run") + F.col("_breaks")).alias("run")
    )


def with_overall_position(
    rows: DataFrame, order: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add a global 1-based row number in `position`, without shuffling to a single partition.

    If `weight` is given, also add its inclusive `running_total` and its `grand_total`. The rows are
    range-partitioned, and only per-partition totals are collected to the driver.
    """
    weight_col = F.col(weight) if weight else F.lit(0)
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn(_BUCKET, F.spark_partition_id())
    )
    stats = partitioned.groupBy(_BUCKET).agg(
        F.count("*").alias("rows"), F.sum(weight_col).alias("total")
    )
    stats = stats.toArrow().sort_by(_BUCKET)
    offsets = {
        f"_{name}_before": pc.subtract(pc.cumulative_sum(stats[name]), stats[name])
        for name in ("rows", "total")
    }
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table({_BUCKET: stats[_BUCKET], **offsets})
    )

    bucket_window = Window.partitionBy(_BUCKET).orderBy(*order)
    new_cols = {"position": F.col("_rows_before") + F.row_number().over(bucket_window)}
    if weight:
        running_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_cols["running_total"] = F.col("_total_before") + F.sum(weight_col).over(
            running_window
        )
        new_cols["grand_total"] = F.lit(pc.sum(stats["total"]).as_py()).cast("long")
    joined = partitioned.join(F.broadcast(offsets_df), _BUCKET)
    return joined.withColumns(new_cols).select(*rows.columns, *new_cols)


def first_free_positions(
    ranges: DataFrame,
    occupied: DataFrame,
    keys: Sequence[str],
    k: int,
    bucket_width: int = 65_536,
) -> DataFrame:
    """Find the `k` lowest unoccupied positions from `first` to `last` for each key of `ranges`.

    Returns the key columns and `free`. Only gaps between occupied positions are examined, so the
    cost is independent of range width. `occupied` must have `keys` and distinct `position` values.
    """
    sentinels = ranges.select(
        *keys,
        F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("position"),
    )
    lagged = with_previous(
        sentinels.union(occupied.select(*keys, "position")),
        ["position"],
        keys=keys,
        order=["position"],
        bucket=F.floor(F.col("position") / bucket_width),
    )
    gaps = lagged.withColumns(
        {"low": F.col("previous.position") + 1, "high": F.col("position") - 1}
    ).select(*keys, "low", "high")
    first_gaps = top_k(gaps.filter(F.col("low") <= F.col("high")), keys, ["low"], k)
    gap_positions = F.sequence("low", F.least("high", F.col("low") + k - 1))
    free_positions = first_gaps.select(*keys, F.explode(gap_positions).alias("free"))
    return top_k(free_positions, keys, ["free"], k).drop("position")


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    bucket_width: int = 4096,
) -> DataFrame:
    """Compute linearly interpolated percentiles per key from a histogram of `value` and `count`.

    Unlike `F.percentile`, this never holds a key's distinct values in one task's memory.
    """
    group_key = F.struct(*keys).alias("_group")
    cumulative = with_running(
        histogram.select(group_key, "value", "count"),
        {"before": (F.sum, "count")},
        keys=["_group"],
        order=["value"],
        bucket=F.floor(F.col("value") / bucket_width),
    )
    totals = histogram.groupBy(group_key).agg(F.sum("count").alias("total"))
    offset = F.coalesce("before", F.lit(0))

    def get_value_at(index: Column) -> Column:
        return F.max(
            F.when(index.between(offset, offset + F.col("count") - 1), F.col("value"))
        )

    def interpolate(quantile: float) -> Column:
        rank = (F.col("total") - 1) * quantile
        low = get_value_at(F.floor(rank))
        high = get_value_at(F.ceil(rank))
        return low + F.max(rank - F.floor(rank)) * (high - low)

    return (
        skew_join(cumulative, totals, ["_group"], keys_from=histogram.select(group_key))
        .groupBy("_group")
        .agg(
            *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
        )
        .select("_group.*", *quantiles)
    )
