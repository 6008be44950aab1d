"""Session metrics. A session is the set of plays with the same user ID and session ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.ordering import max_by_measure
from playmart.operators.ordered import exact_percentiles, with_previous, with_running
from playmart.plays import SESSION_KEYS, filter_valid_timestamps, filter_listener_plays
from playmart.scratch import materialize


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, play totals, and first and last subscription levels."""
    timestamped_level = F.when(F.col("level").isNotNull(), F.struct("ts", "level"))
    return (
        filter_listener_plays(filter_valid_timestamps(events))
        .groupBy(
            F.col("userid").alias("user_id"), F.col("sessionid").alias("session_id")
        )
        .agg(
            clock.start_time(F.min("ts")).alias("session_start"),
            clock.start_time(F.max("ts")).alias("last_play"),
            F.count("*").alias("plays"),
            F.count_distinct("song", "artist").alias("songs"),
            F.sum(F.coalesce(F.col("length").cast("long"), F.lit(0))).alias(
                "song_seconds"
            ),
            F.min(timestamped_level)["level"].alias("first_level"),
            F.max(timestamped_level)["level"].alias("last_level"),
        )
    )


def session_length_by_level(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of plays and seconds per session, by level.

    A session that changes subscription level is counted once per level.
    """
    duration_seconds = clock.millis_to_seconds(F.max("ts")) - clock.millis_to_seconds(
        F.min("ts")
    )
    sessions = (
        filter_listener_plays(events)
        .groupBy(*SESSION_KEYS, "level")
        .agg(F.count("*").alias("plays"), duration_seconds.alias("seconds"))
    )
    histogram = materialize(
        sessions.unpivot("level", ["plays", "seconds"], "measure", "value")
        .groupBy("level", "measure", "value")
        .count()
    )
    percentiles = exact_percentiles(
        histogram, ["level", "measure"], {"median": 0.5, "p90": 0.9}
    )
    duration_totals = histogram.filter(F.col("measure") == "seconds").select(
        "level", "count", (F.col("value") * F.col("count")).alias("seconds")
    )
    return (
        percentiles.unionByName(duration_totals, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            F.sum("count").alias("sessions"),
            (F.sum("seconds") / F.sum("count")).alias("mean_seconds"),
            *(
                F.max(F.when(F.col("measure") == measure, F.col(stat))).alias(
                    f"{stat}_{measure}"
                )
                for measure in ("plays", "seconds")
                for stat in ("median", "p90")
            ),
        )
    )


def return_gap_by_user(events: DataFrame) -> DataFrame:
    """Aggregate each listener's gaps from the latest end of earlier sessions to the next start.

    A session ends when its last song would finish. A session that starts before then counts as an
    overlap, with a gap of 0.
    """
    song_start = clock.millis_to_seconds()
    song_end = song_start + F.greatest(F.col("length").cast("long"), F.lit(0))
    sessions = (
        filter_listener_plays(events)
        .groupBy(*SESSION_KEYS)
        .agg(F.min(song_start).alias("start"), F.max(song_end).alias("end"))
    )
    with_latest_end = with_running(
        sessions,
        {"latest_end": (F.max, "end")},
        keys=["userid"],
        order=["start", "sessionid"],
        bucket=clock.floor_div("start", clock.SECONDS_PER_HOUR),
    )
    raw_gap = F.col("start") - F.col("latest_end")
    gap = F.when(raw_gap < 0, 0).otherwise(raw_gap)
    return with_latest_end.groupBy(F.col("userid").alias("user_id")).agg(
        F.count("*").alias("sessions"),
        F.count_if(raw_gap < 0).alias("overlaps"),
        (F.avg(gap) / clock.SECONDS_PER_DAY).alias("mean_gap_days"),
        (F.max(gap) / clock.SECONDS_PER_DAY).alias("max_gap_days"),
    )


def session_start_gaps(events: DataFrame) -> DataFrame:
    """Return the `gap` in seconds between each listener's consecutive session starts."""
    start = clock.millis_to_seconds(F.min("ts")).alias("start")
    session_starts = filter_listener_plays(events).groupBy(*SESSION_KEYS).agg(start)
    lagged = with_previous(
        session_starts.select("userid", "start"),
        ["start"],
        keys=["userid"],
        order=["start"],
        bucket=clock.floor_div("start", clock.SECONDS_PER_HOUR),
    )
    gaps = lagged.select((F.col("start") - F.col("previous.start")).alias("gap"))
    return gaps.filter(F.col("gap").isNotNull())


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent sessions and the second at which it is first reached.

    Sessions are split at midnight, so the sweep line runs per day, over at most one row per second.
    """
    play_events = filter_listener_plays(filter_valid_timestamps(events))
    sessions = play_events.groupBy(*SESSION_KEYS).agg(
        clock.millis_to_seconds(F.min("ts")).alias("start"),
        clock.millis_to_seconds(F.max("ts")).alias("end"),
    )
    days = F.sequence(
        *(clock.floor_div(bound, clock.SECONDS_PER_DAY) for bound in ("start", "end"))
    )
    day_start = F.col("day") * clock.SECONDS_PER_DAY
    deltas = F.array(
        F.struct(
            F.greatest("start", day_start).alias("second"), F.lit(1).alias("change")
        ),
        F.struct((F.col("end") + 1).alias("second"), F.lit(-1).alias("change")),
    )
    concurrency = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    daily_peaks = (
        sessions.withColumn("day", F.explode(days))
        .select("day", F.inline(deltas))
        .filter(F.col("second") < day_start + clock.SECONDS_PER_DAY)
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("running", concurrency)
        .groupBy("day")
        .agg(max_by_measure("running", "second").alias("peak"))
    )
    days_with_plays = play_events.select(
        clock.epoch_day().cast("long").alias("day")
    ).distinct()
    return daily_peaks.join(days_with_plays, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.running").alias("peak_sessions"),
        clock.timestamp_from_epoch("peak.second", "SECOND").alias("peak_time"),
    )
