"""Recommend songs that are currently popular in the artist communities a user listens to.

Songs are grouped into candidate pools (the `shelf` column) and ranked by recent listeners. There is
one pool per artist community (`scene`) and a global pool with every song. A song's score is the
probability that the user picks its pool, times its share of that pool's weight. Only the top
unplayed songs in the few pools selected for each user are scored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.models.tastes import build_artist_edges
from playmart.operators import graphs
from playmart.operators.joins import popular_join, skew_join
from playmart.operators.ordered import (
    first_free_positions,
    top_k,
    with_overall_position,
)
from playmart.plays import (
    SONG_MATCH_KEYS,
    SESSION_KEYS,
    filter_listener_plays,
    build_song_lookup,
)
from playmart.scratch import materialize
from playmart.session import run_together

HOLDOUT_DAYS = 14
POPULARITY_HALF_LIFE_DAYS = 7
# The global pool is weighted like a community from which the user has played this many songs.
GLOBAL_PRIOR_WEIGHT = 5

_USER_POOL_KEYS = ["userid", "shelf"]


def get_training_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return plays of catalog songs, excluding the last two weeks held out for evaluation."""
    plays = filter_listener_plays(events).select(*SESSION_KEYS, "ts", *SONG_MATCH_KEYS)
    matched_plays = popular_join(
        plays, materialize(build_song_lookup(catalog)), SONG_MATCH_KEYS
    )
    matched_plays = materialize(
        matched_plays.select(*SESSION_KEYS, "ts", "song_id", "artist")
    )
    day = clock.floor_div("ts", clock.MILLIS_PER_DAY)
    last_day = F.lit(matched_plays.agg(F.max(day)).first()[0]).cast("long")
    return matched_plays.filter(day <= last_day - HOLDOUT_DAYS)


def recommend_songs(
    plays: DataFrame, k: int = 10, favourite_scenes: int = 3
) -> DataFrame:
    """For each user in `plays`, rank the top `k` songs that only other users have played.

    Candidates come from the user's top `favourite_scenes` community pools and the global pool,
    which guarantees `k` recommendations as long as enough unplayed songs remain.
    """
    # Community detection runs many short jobs, leaving cores free for concurrent work.
    communities, (history, popularity) = run_together(
        plays.sparkSession,
        [
            lambda: graphs.detect_communities(build_artist_edges(plays, "artist")),
            lambda: _build_history_and_popularity(plays),
        ],
    )
    communities = communities.select(F.col("node").alias("artist"), "community")
    pool_entries = materialize(_build_candidate_pools(popularity, communities))
    played_positions = popular_join(
        history.drop("last_ts"), pool_entries.drop("weight"), ["song_id"]
    )
    played_positions = materialize(
        played_positions.select(*_USER_POOL_KEYS, "position")
    )
    user_pools = materialize(
        _select_user_pools(played_positions, pool_entries, favourite_scenes)
    )

    # A pool's top `k` unplayed songs are within its first `k` + (played song count) positions.
    user_pools = user_pools.withColumn(
        "last", F.least("last", F.col("first") + F.col("songs") + k - 1)
    )
    excluded = skew_join(
        played_positions, user_pools.select(*_USER_POOL_KEYS, "last"), _USER_POOL_KEYS
    )
    excluded = excluded.filter(F.col("position") <= F.col("last"))
    candidates = materialize(
        first_free_positions(user_pools, excluded, _USER_POOL_KEYS, k).join(
            user_pools, _USER_POOL_KEYS
        )
    )
    songs = pool_entries.select(F.col("position").alias("free"), "song_id", "weight")
    scores = (
        skew_join(candidates, songs, ["free"])
        .groupBy(F.col("userid").alias("user_id"), "song_id")
        .agg(
            F.sum(F.col("chance") * F.col("weight") / F.col("shelf_weight")).alias(
                "score"
            )
        )
    )
    recommendations = top_k(scores, ["user_id"], [F.desc("score"), "song_id"], k)
    return recommendations.select("user_id", "position", "song_id", "score")


def _build_history_and_popularity(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the last play time per user and song, and each song's `artist` and `weight`.

    Both results are materialized. `min` over strings requires a sort, so the artist is selected
    from the distinct song-artist pairs instead of from all plays.
    """
    history = materialize(
        plays.groupBy("userid", "song_id").agg(F.max("ts").alias("last_ts"))
    )
    day = F.col("last_ts") / clock.MILLIS_PER_DAY
    days_ago = history.agg(F.max(day)).scalar() - day
    # Integer weights make the sum order-independent; adding 1 keeps old songs' weights above zero.
    recency = (F.pow(0.5, days_ago / POPULARITY_HALF_LIFE_DAYS) * 10_000).cast(
        "long"
    ) + 1
    weights = (
        history.withColumn("recency", recency)
        .groupBy("song_id")
        .agg(F.sum("recency").alias("weight"))
    )
    song_artist_pairs = plays.select("song_id", "artist").distinct()
    artists = song_artist_pairs.groupBy("song_id").agg(F.min("artist").alias("artist"))
    return history, materialize(weights.join(artists, "song_id"))


def _build_candidate_pools(songs: DataFrame, communities: DataFrame) -> DataFrame:
    """Assign each song to its community and global pools, with `weight` and overall `position`."""
    # The global pool has a null community. An artist with no edges forms a singleton community.
    community = F.explode(
        F.array(F.lit(None), F.coalesce("community", F.xxhash64("artist")))
    )
    pool_entries = (
        skew_join(songs, communities, ["artist"], "left")
        .withColumn("scene", community)
        .select(F.struct("scene").alias("shelf"), "song_id", "weight")
    )
    return with_overall_position(pool_entries, ["shelf", F.desc("weight"), "song_id"])


def _select_user_pools(
    played_positions: DataFrame, places: DataFrame, max_communities: int
) -> DataFrame:
    """Return each user's global and top community pools, with their probabilities (`chance`)."""
    is_global = F.col("shelf.scene").isNull()
    song_counts = played_positions.groupBy(*_USER_POOL_KEYS).agg(
        F.count("*").alias("songs")
    )
    order = [is_global.desc(), F.desc("songs"), "shelf"]
    top_pools = top_k(song_counts, ["userid"], order, max_communities + 1)
    total_songs = F.max("songs").over(Window.partitionBy("userid"))
    affinity = F.when(is_global, GLOBAL_PRIOR_WEIGHT).otherwise(F.col("songs"))
    probability = (affinity / (total_songs + GLOBAL_PRIOR_WEIGHT)).alias("chance")
    pool_probabilities = top_pools.select(*_USER_POOL_KEYS, "songs", probability)
    pool_stats = places.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("weight").alias("shelf_weight"),
    )
    return skew_join(
        pool_probabilities, pool_stats, ["shelf"], keys_from=played_positions
    )
