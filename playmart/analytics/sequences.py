"""Song analytics based on play order and co-occurrence within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.graphs import page_rank
from playmart.operators.jaccard import find_jaccard_neighbours
from playmart.operators.ordered import top_k, with_previous, with_running
from playmart.plays import (
    SONG_MATCH_KEYS,
    SESSION_KEYS,
    filter_listener_plays,
    filter_named_songs,
    with_song_id,
)
from playmart.scratch import materialize

SKIP_THRESHOLD = 0.5


def song_skip_rates(events: DataFrame) -> DataFrame:
    """Compute how often the session's next play starts before each song's halfway point.

    Only plays with a known length and a subsequent play are eligible.
    """
    distinct_plays = (
        filter_listener_plays(events)
        .groupBy(*SESSION_KEYS, "ts", *SONG_MATCH_KEYS, "length")
        .count()
    )
    with_next_ts = with_running(
        distinct_plays.withColumn("backwards", -F.col("ts")),
        {"next_ts": (F.min, "ts")},
        keys=SESSION_KEYS,
        order=["backwards"],
        bucket=-clock.epoch_hour(),
    )
    eligible_plays = filter_named_songs(with_next_ts).filter(
        F.col("next_ts").isNotNull() & (F.col("length") > 0)
    )
    is_skipped = F.col("next_ts") - F.col("ts") < F.col("length") * int(
        1_000 * SKIP_THRESHOLD
    )
    return (
        eligible_plays.groupBy(*SONG_MATCH_KEYS)
        .agg(
            F.sum("count").alias("judged"),
            F.sum(F.when(is_skipped, F.col("count")).otherwise(0)).alias("skipped"),
        )
        .withColumn("skip_rate", F.col("skipped") / F.col("judged"))
    )


def build_transition_pairs(df: DataFrame, item_col: str, max_lag: int = 1) -> DataFrame:
    """Return `userid`, `src` and `dst` for pairs of plays in a session that differ in `item_col`.

    The `dst` play is at most `max_lag` plays after the `src` play.
    """
    lag_cols = [f"back_{lag}" for lag in range(1, max_lag + 1)]
    lagged = with_previous(
        df.select(*SESSION_KEYS, "ts", item_col).distinct(),
        [item_col],
        keys=SESSION_KEYS,
        order=["ts", item_col],
        bucket=clock.epoch_hour(),
        names=lag_cols,
    )
    src_items = F.explode(F.array(*(f"{lag_col}.{item_col}" for lag_col in lag_cols)))
    transitions = lagged.select(
        "userid", src_items.alias("src"), F.col(item_col).alias("dst")
    )
    return transitions.filter(F.col("src") != F.col("dst"))


def song_transitions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count transitions from catalog song `src` to `dst` as `weight`, ignoring unmatched plays."""
    transitions = build_transition_pairs(
        with_song_id(filter_listener_plays(events), catalog), "song_id"
    )
    return transitions.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def next_songs(events: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` songs that most often follow each song, with transition probabilities."""
    transitions = materialize(song_transitions(events, catalog))
    totals = transitions.groupBy("src").agg(F.sum("weight").alias("total"))
    return (
        top_k(transitions, ["src"], [F.desc("weight"), "dst"], k)
        .join(totals, "src")
        .select(
            F.col("src").alias("song_id"),
            "position",
            F.col("dst").alias("next_song_id"),
            F.col("weight").alias("transitions"),
            (F.col("weight") / F.col("total")).alias("probability"),
        )
    )


def song_flow_rank(
    events: DataFrame, catalog: DataFrame, iterations: int = 20
) -> DataFrame:
    """Score songs by PageRank over the weighted song transition graph."""
    scores = page_rank(song_transitions(events, catalog), iterations)
    return scores.withColumnRenamed("node", "song_id")


def similar_songs(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return each song's `k` nearest neighbours by Jaccard similarity of their sessions."""
    neighbours = find_jaccard_neighbours(
        with_song_id(filter_listener_plays(events), catalog), SESSION_KEYS, "song_id", k
    )
    return neighbours.toDF(
        "song_id", "position", "other_song_id", "shared_sessions", "similarity"
    )
