"""Audience metrics: activity, engagement, retention and subscriptions.

Windows run over a listener's distinct days or weeks, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.ordering import max_by_measure
from playmart.functions.text import user_agent_parts
from playmart.operators.joins import skew_join
from playmart.plays import (
    FREE,
    PAID,
    PLAY_PAGE,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    filter_valid_timestamps,
    get_day_range,
    is_paid,
    filter_listener_plays,
    plays,
)
from playmart.scratch import materialize

WAU_WINDOW_DAYS = 7
MAU_WINDOW_DAYS = 28


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct pairs of `user_id` and epoch `day` with at least one play."""
    user_days = filter_listener_plays(filter_valid_timestamps(events)).select(
        F.col("userid").alias("user_id"), clock.epoch_day().alias("day")
    )
    return user_days.distinct()


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact active user counts for each day and its trailing 7- and 28-day windows.

    Each listener is counted only via their latest active day, which avoids distinct counts.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = F.least(
        F.lead("day").over(user_window) - F.col("day"), F.lit(MAU_WINDOW_DAYS)
    )
    is_new = F.lag("day").over(user_window).isNull()
    interval_counts = (
        active_days(events)
        .select("day", interval_days.alias("days"), is_new.alias("is_new"))
        .groupBy("day", "days", "is_new")
        .count()
    )
    age = F.col("age")

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_from_unix_date(F.col("day") + age).alias("day"))
        .agg(
            count_users(age == 0).alias("daily_users"),
            count_users(age < WAU_WINDOW_DAYS).alias("weekly_users"),
            F.sum("count").alias("monthly_users"),
            count_users((age == 0) & F.col("is_new")).alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each listener's first play."""
    play_events = filter_listener_plays(filter_valid_timestamps(events))
    cohorts = (
        play_events.select("userid", clock.week_start().alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy(
            "cohort_week",
            _weeks_between("cohort_week", F.col("week")).alias("weeks_since"),
        )
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weeks_since", "count"))).alias(
                "active"
            )
        )
    )
    last_day = F.date_from_unix_date(
        get_day_range(play_events).select("last_day").scalar()
    )
    week_offsets = F.sequence(
        F.lit(0), _weeks_between("cohort_week", F.col("last_day"))
    )
    return (
        cohorts.withColumn("last_day", last_day)
        .withColumn("weeks_since", F.explode(week_offsets))
        .select(
            "cohort_week",
            "weeks_since",
            F.col("active")[0].alias("cohort_users"),
            F.coalesce(F.try_element_at("active", "weeks_since"), F.lit(0)).alias(
                "active_users"
            ),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def _weeks_between(week_start_col: str, end_date: Column) -> Column:
    return F.floor(F.datediff(end_date, week_start_col) / WAU_WINDOW_DAYS).cast("int")


def listening_streaks(events: DataFrame) -> DataFrame:
    """Count each listener's streaks of consecutive active days and find the longest and current."""
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        active_days(events)
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    last_day = (
        get_day_range(filter_listener_plays(filter_valid_timestamps(events)))
        .select("last_day")
        .scalar()
    )
    return (
        streaks.withColumn("is_current", F.col("end") == last_day)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("streaks"),
            max_by_measure("days", "start", "end").alias("longest"),
            F.max(F.when(F.col("is_current"), F.col("days")).otherwise(0)).alias(
                "current_days"
            ),
        )
        .select(
            "user_id",
            "streaks",
            F.col("longest.days").alias("longest_days"),
            F.date_from_unix_date("longest.start").alias("longest_start"),
            F.date_from_unix_date("longest.end").alias("longest_end"),
            "current_days",
        )
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the ordered conversion funnel: free play, upgrade page view, submission, paid play.

    Listeners are grouped by the month of their first free play. Each step is an aggregation, and
    only the small set of upgrade requests is joined.
    """
    requests = filter_valid_timestamps(events).dropna(subset=["userid"])
    level, ts = F.col("level"), F.col("ts")
    free_listeners = materialize(
        requests.filter(F.col("page") == PLAY_PAGE)
        .groupBy("userid")
        .agg(
            F.min(F.when(level == FREE, ts)).alias("first_free"),
            F.max(F.when(level == PAID, ts)).alias("last_paid"),
        )
        .filter(F.col("first_free").isNotNull())
    )

    def build_step(
        prev_step: DataFrame, prev_ts_col: str, page: str, output_col: str
    ) -> DataFrame:
        visits = requests.filter(F.col("page") == page).select("userid", "ts")
        later_visits = skew_join(visits, prev_step, ["userid"]).filter(
            ts > F.col(prev_ts_col)
        )
        return later_visits.groupBy(*free_listeners.columns).agg(
            F.min("ts").alias(output_col)
        )

    viewed = materialize(
        build_step(free_listeners, "first_free", UPGRADE_PAGE, "viewed_at")
    )
    submitted = build_step(viewed, "viewed_at", SUBMIT_UPGRADE_PAGE, "submitted_at")
    steps = free_listeners.unionByName(viewed, allowMissingColumns=True)
    steps = steps.unionByName(submitted, allowMissingColumns=True)
    millis_to_submit = F.col("submitted_at") - F.col("first_free")
    return steps.groupBy(clock.month_start("first_free").alias("month")).agg(
        F.count_if(F.coalesce("viewed_at", "submitted_at").isNull()).alias(
            "free_users"
        ),
        F.count("viewed_at").alias("viewed"),
        F.count("submitted_at").alias("submitted"),
        F.count_if(F.col("last_paid") > F.col("submitted_at")).alias("played_paid"),
        (F.avg(millis_to_submit) / clock.MILLIS_PER_DAY).alias("mean_days_to_submit"),
    )


def subscriber_movement(events: DataFrame) -> DataFrame:
    """Break down the monthly change in paid subscribers into new, upgraded and downgraded users.

    The level of a listener's latest request carries forward through inactivity, and ties resolve to
    paid. Only month-end levels are compared. `silent` counts month-end subscribers who made no
    requests that month.
    """
    requests = events.filter(
        F.col("userid").isNotNull()
        & F.col("level").isin(FREE, PAID)
        & F.col("ts").between(
            clock.FIRST_MILLIS_OF_YEAR_1, clock.LAST_MILLIS_OF_YEAR_9999
        )
    )
    # Pack the paid flag into the low bit so max picks the latest request, preferring paid on ties.
    latest_packed = F.max(2 * F.col("ts") + is_paid().cast("long"))
    is_subscriber = F.col("pays")
    was_subscriber = F.col("paid_before")
    monthly_changes = (
        requests.groupBy("userid", clock.month_start().alias("month"))
        .agg((F.pmod(latest_packed, 2) == 1).alias("pays"))
        .withColumn(
            "paid_before",
            F.lag(is_subscriber).over(Window.partitionBy("userid").orderBy("month")),
        )
        .groupBy("month")
        .agg(
            F.count_if(is_subscriber & was_subscriber.isNull()).alias("new_paid"),
            F.count_if(is_subscriber & ~was_subscriber).alias("upgraded"),
            F.count_if(~is_subscriber & was_subscriber).alias("downgraded"),
            F.count_if(is_subscriber).alias("active"),
        )
    )
    # The unpartitioned window is safe because there is only one row per month.
    net_change = F.col("new_paid") + F.col("upgraded") - F.col("downgraded")
    closing_count = F.sum(net_change).over(Window.orderBy("month"))
    return monthly_changes.withColumn("closing", closing_count).select(
        "month",
        (F.col("closing") - net_change).alias("opening"),
        "new_paid",
        "upgraded",
        "downgraded",
        "closing",
        (F.col("closing") - F.col("active")).alias("silent"),
        F.try_divide("downgraded", F.col("closing") - net_change).alias("churn_rate"),
    )


def listener_profile(events: DataFrame) -> DataFrame:
    """Compute each listener's activity, distinct artists, top artist and top hour in one scan."""
    numeric_facets = {
        "session": F.col("sessionid"),
        "day": clock.floor_div("ts", clock.MILLIS_PER_DAY),
        "hour": clock.hour_of_day(),
        "paid": is_paid(),
    }
    facets = [
        F.struct(
            F.lit(facet).alias("facet"),
            value.cast("long").alias("number"),
            F.lit(None).alias("artist"),
        )
        for facet, value in numeric_facets.items()
    ]
    facets.append(
        F.struct(F.lit("artist").alias("facet"), F.lit(None).alias("number"), "artist")
    )
    facet_counts = (
        filter_listener_plays(events)
        .select(F.col("userid").alias("user_id"), F.inline(F.array(*facets)))
        .groupBy("user_id", "facet", "number", "artist")
        .count()
    )
    facet = F.col("facet")
    has_artist = F.col("artist").isNotNull()
    total_plays = F.sum(F.when(facet == "paid", F.col("count")))
    paid_plays = F.sum(F.when(facet == "paid", F.col("number") * F.col("count")))
    top_artist = max_by_measure("count", "artist", among=has_artist)
    top_hour = max_by_measure("count", "number", among=facet == "hour")
    return facet_counts.groupBy("user_id").agg(
        total_plays.alias("plays"),
        F.count_if(facet == "session").alias("sessions"),
        F.count_if(facet == "day").alias("active_days"),
        F.count_if(has_artist).alias("artists"),
        top_artist["artist"].alias("top_artist"),
        (top_artist["count"] / total_plays).alias("top_artist_share"),
        top_hour["number"].cast("int").alias("top_hour"),
        (paid_plays / total_plays).alias("paid_share"),
    )


def demographic_cube(events: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions over a cube of gender, level and month.

    The `rolled_up` bitmask has 4, 2 or 1 set when gender, level or month is rolled up, which
    distinguishes subtotals from actual nulls. Plays are pre-aggregated by session before the cube
    expands the rows.
    """
    dimensions = ["gender", "level", "month"]
    play_events = plays(filter_valid_timestamps(events)).withColumn(
        "month", clock.month_start()
    )
    sessions = play_events.groupBy(*dimensions, "userid", "sessionid").count()
    return (
        sessions.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            F.count_distinct("sessionid").alias("sessions"),
        )
        .select("rolled_up", *dimensions, "plays", "listeners", "sessions")
    )


def device_usage(events: DataFrame) -> DataFrame:
    """Aggregate plays by app, OS and device. Unrecognised user agents form a single null group."""
    return (
        plays(events)
        .groupBy(*user_agent_parts("useragent"))
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
            (F.count_if(is_paid()) / F.count("*")).alias("paid_share"),
        )
    )
