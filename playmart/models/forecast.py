"""Forecast one week of hourly play counts from the preceding weeks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.analytics.traffic import count_plays_by_hour
from playmart.functions import clock

# Exponential decay factors per week: the seasonal profile changes slowly, the level quickly.
SHAPE_DECAY = 0.85
LEVEL_DECAY = 0.4
# Weight of an hour's own history, which is noisy, in the seasonal profile.
OWN_HISTORY_WEIGHT = 1 / 3


def forecast_last_week(events: DataFrame) -> DataFrame:
    """Return `actual`, `week_before` and `forecast` play counts for the log's last 168 hours.

    The forecast is a weekly seasonal profile scaled by the recent level, using earlier weeks only.
    The profile blends each hour's own history with a smoother estimate: the hour-of-day mean times
    a day-of-week factor.
    """
    # These windows span a day's 24 hours and an hour's 7 days, so chaining them covers the week.
    day_window = Window.partitionBy(clock.floor_div("test_hour", 24))
    hour_window = Window.partitionBy(F.pmod("test_hour", 24))
    hourly_df = _build_hourly_features(events).withColumns(
        {
            "usual_of_day": F.avg("usual").over(day_window),
            "recent_of_day": F.avg("recent").over(day_window),
        }
    )
    baseline_weekly_mean = F.avg("usual_of_day").over(hour_window)
    recent_weekly_mean = F.avg("recent_of_day").over(hour_window)
    weekday_factor = F.coalesce(
        F.try_divide("usual_of_day", baseline_weekly_mean), F.lit(1)
    )
    smoothed = F.avg("usual").over(hour_window) * weekday_factor
    seasonal_profile = smoothed + OWN_HISTORY_WEIGHT * (
        F.coalesce("usual", smoothed) - smoothed
    )
    level = F.try_divide(recent_weekly_mean, baseline_weekly_mean)
    return hourly_df.select(
        clock.timestamp_from_epoch("test_hour", "HOUR").alias("hour_start"),
        "actual",
        "week_before",
        F.coalesce(seasonal_profile * level, F.lit(0.0)).alias("forecast"),
    )


def _build_hourly_features(events: DataFrame) -> DataFrame:
    """Return each `test_hour` with its plays, one-week lag and two weighted means of past weeks."""
    hours_per_week = clock.HOURS_PER_WEEK
    hourly_counts, hour_range = count_plays_by_hour(events)
    test_start = hour_range.stop - hours_per_week
    # Include every hour of the test week, even if the log starts during that week.
    hour_spine = events.sparkSession.range(
        test_start if hour_range else 0, hour_range.stop, numPartitions=1
    )

    offset = F.col("hour") - test_start
    weeks_ago = -clock.floor_div(offset, hours_per_week)
    history_weeks = clock.floor_div(
        F.col("test_hour") - hour_range.start, hours_per_week
    )

    def sum_plays_at_lag(lag_weeks: int) -> Column:
        return F.coalesce(
            F.sum(F.when(weeks_ago == lag_weeks, F.col("plays"))), F.lit(0)
        )

    def compute_weighted_mean(decay: float) -> Column:
        """Return the exponentially weighted mean of plays over past weeks.

        Hours without plays have no row but count as 0, so the total weight is a geometric series.
        """
        weighted_sum = F.sum(
            F.when(weeks_ago > 0, F.pow(F.lit(decay), weeks_ago) * F.col("plays"))
        )
        total_weight = decay * (1 - F.pow(F.lit(decay), history_weeks)) / (1 - decay)
        return F.when(
            history_weeks > 0, F.coalesce(weighted_sum, F.lit(0.0)) / total_weight
        )

    return (
        hourly_counts.unionByName(hour_spine.toDF("hour"), allowMissingColumns=True)
        .withColumn("test_hour", test_start + F.pmod(offset, hours_per_week))
        .groupBy("test_hour")
        .agg(
            sum_plays_at_lag(0).alias("actual"),
            sum_plays_at_lag(1).alias("week_before"),
            compute_weighted_mean(SHAPE_DECAY).alias("usual"),
            compute_weighted_mean(LEVEL_DECAY).alias("recent"),
        )
    )
