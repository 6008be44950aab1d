"""Artist communities and song embeddings, learned from play sequences."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sequences import build_transition_pairs
from playmart.functions import vectors
from playmart.operators import graphs
from playmart.operators.joins import popular_join, skew_join
from playmart.operators.ordered import with_overall_position
from playmart.plays import (
    SONG_MATCH_KEYS,
    SESSION_KEYS,
    filter_listener_plays,
    get_catalog_entries,
    build_song_lookup,
)
from playmart.scratch import materialize

# Number of plays before and after a song that count as its context.
CONTEXT_WINDOW_SIZE = 3


def build_artist_edges(plays: DataFrame, artist_col: str) -> DataFrame:
    """Build edges between artists, weighted by how many listeners play them consecutively.

    Each listener counts once per pair, so a single very active account cannot create a community.
    """
    pairs = build_transition_pairs(plays, artist_col).select(
        "userid",
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    )
    return graphs.to_undirected(pairs.distinct().withColumn("weight", F.lit(1)))


def detect_artist_communities(
    events: DataFrame, catalog: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Assign each catalog artist to a community. Artists with no edges form singleton communities.

    `links` is the artist's weighted degree. `community_id` is the ID of the member with the
    highest weighted degree.
    """
    valid_entries = get_catalog_entries(catalog).filter(F.col("artist_id").isNotNull())
    lookup = valid_entries.groupBy(*SONG_MATCH_KEYS).agg(
        F.min("artist_id").alias("artist_id")
    )
    plays = skew_join(filter_listener_plays(events), lookup, SONG_MATCH_KEYS)
    assignments = graphs.detect_communities(
        build_artist_edges(plays, "artist_id"), min_gain
    )
    members = materialize(
        catalog.select("artist_id")
        .dropna()
        .distinct()
        .join(assignments.toDF("artist_id", "community", "links"), "artist_id", "left")
        .withColumn("community", F.coalesce("community", F.xxhash64("artist_id")))
        .fillna(0, ["links"])
    )
    communities = members.groupBy("community").agg(
        F.min(F.struct(-F.col("links"), "artist_id"))["artist_id"].alias(
            "community_id"
        ),
        F.count("*").alias("community_size"),
    )
    return skew_join(members, communities, ["community"]).select(
        "artist_id", "community_id", "community_size", "links"
    )


def song_embeddings(
    events: DataFrame,
    catalog: DataFrame,
    dimensions: int = 32,
    power_iterations: int = 4,
) -> DataFrame:
    """Compute a unit `vector` for each catalog song, close to those of co-occurring songs.

    `learned_from` is "plays" for a song that co-occurs with another. Any other song falls back to
    the mean direction of its artist's learned embeddings ("artist") or, if there are none, to the
    mean direction of all learned embeddings ("catalog").
    """
    artists = (
        catalog.dropna(subset=["song_id"]).groupBy("song_id").agg(F.min("artist_id"))
    )
    # Integer indices are far cheaper to shuffle than song IDs. They have the same sort order, so
    # tie-breaking is unchanged.
    songs = with_overall_position(artists.toDF("song_id", "artist_id"), ["song_id"])
    songs = materialize(songs.withColumnRenamed("position", "node"))
    lookup = materialize(
        build_song_lookup(catalog)
        .join(songs, "song_id")
        .select(*SONG_MATCH_KEYS, "node")
    )
    plays = filter_listener_plays(events).select(*SESSION_KEYS, "ts", *SONG_MATCH_KEYS)
    transitions = build_transition_pairs(
        popular_join(plays, lookup, SONG_MATCH_KEYS), "node", CONTEXT_WINDOW_SIZE
    )
    edges = graphs.to_undirected(transitions.withColumn("weight", F.lit(1)))
    edges = edges.withColumn("weight", F.log1p("weight"))
    names = songs.select("node", F.col("song_id").alias("name"))
    embeddings = graphs.compute_spectral_embeddings(
        edges, dimensions, power_iterations, names
    )

    (sums,) = embeddings.agg(vectors.vector_sum("vector", dimensions)).first()
    total = np.array([value or 0.0 for value in sums])
    total = total if total.any() else np.ones(dimensions)
    global_fallback = F.lit((total / np.linalg.norm(total)).tolist())

    embedded_songs = embeddings.join(songs, "node")
    cold_start_songs = materialize(
        songs.join(embeddings.select("node"), "node", "left_anti")
    )
    artist_sums = embedded_songs.groupBy("artist_id").agg(
        vectors.vector_sum("vector", dimensions).alias("fallback")
    )
    artist_fallbacks = vectors.l2_normalise(artist_sums, "fallback")
    imputed = skew_join(
        cold_start_songs, artist_fallbacks, ["artist_id"], "left"
    ).select(
        "song_id",
        F.coalesce("fallback", global_fallback).cast("array<float>").alias("vector"),
        F.when(F.col("fallback").isNull(), "catalog")
        .otherwise("artist")
        .alias("learned_from"),
    )
    learned = embeddings.withColumn(
        "vector", F.col("vector").cast("array<float>")
    ).join(songs, "node")
    return imputed.union(learned.select("song_id", "vector", F.lit("plays")))
