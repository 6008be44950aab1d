"""Predict listener churn (lapse) and subscription upgrades.

The last four weeks of the log are held out so that predictions can be compared with actual
outcomes. The models are trained on snapshots at earlier cutoffs, each labeled from the following
four weeks. No data from the test period leaks into the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.models.classifier import with_probability
from playmart.plays import (
    FREE,
    PLAY_PAGE,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    filter_valid_timestamps,
    get_day_range,
    has_play_key,
    filter_listener_plays,
)
from playmart.scratch import materialize

HORIZON_DAYS = 28
# Days between each training cutoff and the start of the test period.
TRAINING_LEAD_DAYS = (28, 35, 42, 49, 56)

LAPSE_FEATURES = [
    "idle",
    "missed_visits",
    "tenure",
    "visit_rate",
    "visits_in_week",
    "visits_in_month",
    "plays_per_visit",
    "free_share",
]
# Upgrades are rare, so there are only enough positive examples to fit a few features.
UPGRADE_FEATURES = ["views_per_play", "views_per_day", "missed_visits"]


def predict_lapse(events: DataFrame) -> DataFrame:
    """Return the `lapsed` label and `score` for listeners with plays before the test period."""
    return _predict(build_listener_snapshots(events), LAPSE_FEATURES, "lapsed")


def predict_upgrade(events: DataFrame) -> DataFrame:
    """Return the `upgraded` label and `score` for listeners who last played on the free tier."""
    return _predict(
        build_listener_snapshots(events).filter("is_free"), UPGRADE_FEATURES, "upgraded"
    )


def build_listener_snapshots(events: DataFrame) -> DataFrame:
    """Build each listener's features as of each cutoff, with labels from the next four weeks.

    Each cutoff is `lead` days before the test period. Features are log-transformed, and rates are
    smoothed with small priors so that a single unusual day does not produce extreme values.
    """
    last_day = (
        get_day_range(filter_listener_plays(filter_valid_timestamps(events)))
        .select("last_day")
        .scalar()
    )
    daily_activity = (
        _aggregate_daily_activity(events)
        .withColumn("days_to_test", last_day - HORIZON_DAYS + 1 - F.col("day"))
        .withColumn("lead", F.explode(F.lit([0, *TRAINING_LEAD_DAYS])))
    )
    days_to_cutoff = F.col("days_to_test") - F.col("lead")
    is_before_cutoff = days_to_cutoff >= 1
    in_label_window = days_to_cutoff.between(1 - HORIZON_DAYS, 0)
    is_visit = is_before_cutoff & (F.col("plays") > 0)

    def sum_in_period(column: str, in_period: Column = is_before_cutoff) -> Column:
        return F.sum(F.when(in_period, F.col(column)).otherwise(0))

    def max_before_cutoff(column: str) -> Column:
        return F.max(F.when(is_before_cutoff, F.col(column)))

    idle_days = F.min(F.when(is_visit, days_to_cutoff))
    tenure_days = F.max(F.when(is_visit, days_to_cutoff))
    visit_count = F.count_if(is_visit)
    smoothed_views = sum_in_period("upgrade_views") + 0.5
    visit_rate = visit_count / (tenure_days + 7)
    snapshots = daily_activity.groupBy("user_id", "lead").agg(
        F.log(idle_days).alias("idle"),
        F.log1p(idle_days * visit_rate).alias("missed_visits"),
        F.log(tenure_days).alias("tenure"),
        F.log(visit_rate).alias("visit_rate"),
        F.log1p(F.count_if(is_visit & (days_to_cutoff <= 7))).alias("visits_in_week"),
        F.log1p(F.count_if(is_visit & (days_to_cutoff <= HORIZON_DAYS))).alias(
            "visits_in_month"
        ),
        F.log(F.try_divide(sum_in_period("plays"), visit_count)).alias(
            "plays_per_visit"
        ),
        F.try_divide(sum_in_period("free_plays"), sum_in_period("plays")).alias(
            "free_share"
        ),
        F.log(smoothed_views / (sum_in_period("free_plays") + 40)).alias(
            "views_per_play"
        ),
        F.log(smoothed_views / (tenure_days + 7)).alias("views_per_day"),
        (
            ~max_before_cutoff("last_play").eqNullSafe(
                max_before_cutoff("last_unfree_play")
            )
        ).alias("is_free"),
        (sum_in_period("plays", in_label_window) == 0).alias("lapsed"),
        (sum_in_period("upgrades", in_label_window) > 0).alias("upgraded"),
    )
    return snapshots.filter(F.col("idle").isNotNull())


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    page, ts = F.col("page"), F.col("ts")
    is_play = (page == PLAY_PAGE) & has_play_key()
    is_free = F.col("level").eqNullSafe(FREE)
    return (
        filter_valid_timestamps(events)
        .dropna(subset=["userid"])
        .groupBy(F.col("userid").alias("user_id"), clock.epoch_day().alias("day"))
        .agg(
            F.count_if(is_play).alias("plays"),
            F.count_if(is_play & is_free).alias("free_plays"),
            F.count_if(page == UPGRADE_PAGE).alias("upgrade_views"),
            F.count_if(page == SUBMIT_UPGRADE_PAGE).alias("upgrades"),
            F.max(F.when(is_play, ts)).alias("last_play"),
            F.max(F.when(is_play & ~is_free, ts)).alias("last_unfree_play"),
        )
    )


def _predict(
    snapshots: DataFrame, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    snapshots = materialize(
        snapshots.select("user_id", "lead", label_column, *feature_columns)
    )
    test_df = snapshots.filter(F.col("lead") == 0)
    train_df = snapshots.filter(F.col("lead") > 0)
    return with_probability(test_df, train_df, feature_columns, label_column).select(
        "user_id", label_column, "score"
    )
