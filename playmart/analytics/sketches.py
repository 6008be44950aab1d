"""Approximate metrics from bounded-size mergeable sketches, for when exact ones shuffle too much."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import session_start_gaps
from playmart.functions import clock
from playmart.plays import (
    SONG_MATCH_KEYS,
    filter_valid_timestamps,
    filter_listener_plays,
    filter_named_songs,
    plays,
)
from playmart.scratch import materialize
from playmart.tables import TEXT, Table

LISTENER_SKETCHES = Table(
    "listener_sketches",
    {"location": TEXT, "day": "DATE", "plays": "BIGINT", "listeners": "BINARY"},
)

# Sketches keep 2**14 entries, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# Partial sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 64


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per location and day.

    Sketches are mergeable, so late-arriving plays can be appended as extra rows for their day.
    """
    return (
        filter_listener_plays(filter_valid_timestamps(events))
        .groupBy("location", clock.day_of().alias("day"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("userid", SKETCH_LOG_SIZE).alias("listeners"),
        )
    )


def listeners_by_location(sketches: DataFrame) -> DataFrame:
    """Sum plays and estimate listeners per location and month. A null month is the all-time total."""
    periods = F.array(F.trunc("day", "month"), F.lit(None))
    return (
        sketches.withColumn("month", F.explode(periods))
        .groupBy("location", "month")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"),
        )
    )


def heavy_hitter_songs(events: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return all logged songs with at least 1/`inverse_support` of plays, and none below half that.

    Each group of input partitions reports its top songs from a frequent-items sketch. At these
    sketch sizes, a group's count error stays below a quarter of its share of the threshold. The
    total error is therefore below a quarter of the threshold, making three quarters a safe cutoff.
    """
    max_reported = 12 * inverse_support
    max_tracked = 24 * inverse_support
    songs = filter_named_songs(plays(events)).select(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group"),
        F.to_json(F.array(*SONG_MATCH_KEYS)).alias("spelling"),
    )
    group_summaries = materialize(
        songs.groupBy("group").agg(
            F.expr(f"approx_top_k(spelling, {max_reported}, {max_tracked})").alias(
                "top"
            ),
            F.count("*").alias("plays"),
        )
    )
    song_key = F.from_json("item", "array<string>")
    return (
        group_summaries.select(F.inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("plays"))
        .withColumn("total_plays", group_summaries.agg(F.sum("plays")).scalar())
        .filter(F.col("plays") * 4 * inverse_support >= F.col("total_plays") * 3)
        .select(
            song_key[0].alias("song"),
            song_key[1].alias("artist"),
            "plays",
            "total_plays",
        )
    )


def return_gap_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of seconds between a listener's session starts (rank error 1/`accuracy`)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = session_start_gaps(events).agg(
        F.percentile_approx("gap", probabilities, accuracy).alias("quantiles"),
        F.count("*").alias("gaps"),
    )
    return summary.select(
        "gaps", F.posexplode("quantiles").alias("index", "gap_seconds")
    ).select(
        F.lit(list(percentiles))[F.col("index")].alias("percent"), "gap_seconds", "gaps"
    )


def audience_overlap(events: DataFrame, artists: int = 50) -> DataFrame:
    """Estimate the audience union (`either`) and intersection (`shared`) for pairs of top artists.

    The pairwise join uses one theta sketch per artist rather than individual listener rows.
    """
    play_events = filter_listener_plays(events).filter(F.col("artist").isNotNull())
    top_artists = (
        play_events.groupBy("artist")
        .count()
        .orderBy(F.desc("count"), "artist")
        .limit(artists)
    )
    artist_sketches = materialize(
        play_events.join(F.broadcast(top_artists), "artist", "left_semi")
        .groupBy("artist")
        .agg(F.theta_sketch_agg("userid", SKETCH_LOG_SIZE).alias("audience"))
    )
    names = F.col("names")
    pairs = (
        artist_sketches.agg(F.sort_array(F.collect_list("artist")).alias("names"))
        .select(names, F.posexplode(names).alias("index", "artist_a"))
        .select(
            "artist_a",
            F.explode(F.slice(names, F.col("index") + 2, artists)).alias("artist_b"),
        )
    )
    for side in "ab":
        pairs = pairs.join(
            F.broadcast(artist_sketches.toDF(f"artist_{side}", side)), f"artist_{side}"
        )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LOG_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "artist_a",
        "artist_b",
        union_size.alias("either"),
        F.least(intersection_size, union_size).alias("shared"),
    )
