"""Weekly traffic seasonality and hourly anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import get_shuffle_partitions
from playmart.plays import filter_valid_timestamps, plays
from playmart.scratch import materialize

BASELINE_WEEKS = 4
WEEKDAY_OF_EPOCH = 4
CALENDAR_CHUNK_HOURS = 1 << 16


def weekday_hour_profile(events: DataFrame) -> DataFrame:
    """Count plays and listeners for all 168 combinations of weekday (Sunday = 0) and UTC hour.

    `mean_plays` averages over all occurrences of that weekday between the first and last play.
    """

    def to_weekday(epoch_day: Column) -> Column:
        return F.pmod(epoch_day + WEEKDAY_OF_EPOCH, 7).cast("int")

    play_events = plays(events).withColumn(
        "day", clock.floor_div("ts", clock.MILLIS_PER_DAY)
    )
    counts = play_events.groupBy(
        to_weekday(F.col("day")).alias("weekday"), clock.hour_of_day().alias("hour")
    ).agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("listeners"))

    first_occurrence = F.col("first_day") + F.pmod(
        F.col("weekday") - to_weekday(F.col("first_day")), 7
    )
    grid = (
        play_events.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn(
            "dates", clock.floor_div(F.col("last_day") - first_occurrence, 7) + 1
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    return (
        grid.join(F.broadcast(counts), ["weekday", "hour"], "left")
        .fillna(0, ["plays", "listeners"])
        .select(
            "weekday",
            "hour",
            "plays",
            "listeners",
            F.try_divide("plays", "dates").alias("mean_plays"),
        )
    )


def count_plays_by_hour(events: DataFrame) -> tuple[DataFrame, range]:
    """Return `plays` per non-empty epoch `hour`, and the hour range padded to whole days."""
    counts = plays(filter_valid_timestamps(events)).groupBy(
        clock.epoch_hour().alias("hour")
    )
    counts = materialize(counts.agg(F.count("*").alias("plays")))
    min_hour, max_hour = counts.agg(F.min("hour"), F.max("hour")).first()
    return counts, (
        range(0)
        if min_hour is None
        else range(min_hour // 24 * 24, (max_hour // 24 + 1) * 24)
    )


def hourly_plays(events: DataFrame) -> DataFrame:
    """Return zero-filled `plays` for every epoch `hour` from the first play date through the last."""
    counts, hours = count_plays_by_hour(events)
    num_partitions = min(
        len(hours) // CALENDAR_CHUNK_HOURS + 1, get_shuffle_partitions(events)
    )
    hour_spine = events.sparkSession.range(
        hours.start, hours.stop, numPartitions=num_partitions
    )
    return hour_spine.toDF("hour").join(counts, "hour", "left").fillna(0, ["plays"])


def hourly_plays_vs_baseline(events: DataFrame) -> DataFrame:
    """Compare each hour's plays with the median for that hour of the week over the prior four weeks.

    A ratio near 0 suggests a logging outage, and a high ratio suggests a traffic spike.
    """
    baseline_window = (
        Window.partitionBy(F.pmod("hour", clock.HOURS_PER_WEEK))
        .orderBy("hour")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    prior_counts = F.col("earlier")
    middle_values = [
        F.get(
            prior_counts, clock.floor_div(F.size(prior_counts) - offset, 2).cast("int")
        )
        for offset in (0, 1)
    ]
    return (
        hourly_plays(events)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("plays").over(baseline_window))
        )
        .select(
            clock.timestamp_from_epoch("hour", "HOUR").alias("hour_start"),
            "plays",
            ((middle_values[0] + middle_values[1]) / 2).alias("baseline"),
        )
        .withColumn("ratio", F.try_divide("plays", "baseline"))
    )
