"""Fuzzy catalog matching for plays that have no exact match.

Both matchers run on distinct (song, artist) pairs, so cost scales with the catalog size rather
than the number of plays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.edit_distance import join_nearest_by_edit_distance
from playmart.operators.folding import with_normalized_text
from playmart.operators.joins import skew_join
from playmart.plays import (
    SONG_MATCH_KEYS,
    get_catalog_entries,
    count_plays_per_logged_song,
    build_song_lookup,
)
from playmart.scratch import materialize


def find_unmatched_spellings(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return play counts for logged (song, artist) pairs with no exact catalog match."""
    catalog_keys = get_catalog_entries(catalog).select(*SONG_MATCH_KEYS).distinct()
    return count_plays_per_logged_song(events).join(
        catalog_keys, SONG_MATCH_KEYS, "left_anti"
    )


def match_by_normalized_text(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join unmatched songs to the catalog after normalizing case, whitespace and Unicode form."""
    normalized_columns = {"folded_song": "song", "folded_artist": "artist"}
    catalog_entries = get_catalog_entries(catalog).filter(F.col("song_id").isNotNull())
    candidates = (
        with_normalized_text(catalog_entries, normalized_columns)
        .groupBy(*normalized_columns)
        .agg(
            F.min("song_id").alias("song_id"),
            F.count_distinct("song_id").alias("candidates"),
        )
    )
    unmatched_songs = with_normalized_text(
        materialize(find_unmatched_spellings(events, catalog)), normalized_columns
    )
    return skew_join(unmatched_songs, candidates, list(normalized_columns)).select(
        *SONG_MATCH_KEYS, "song_id", "candidates", "plays"
    )


def match_by_edit_distance(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Join unmatched songs to the same artist's closest title within `max_edits` edits."""
    unmatched_songs = materialize(find_unmatched_spellings(events, catalog))
    catalog_titles = materialize(
        build_song_lookup(catalog).withColumnRenamed("song", "title")
    )
    best_matches = join_nearest_by_edit_distance(
        unmatched_songs,
        catalog_titles,
        "song",
        "title",
        ["artist"],
        ["song_id", "title"],
        max_edits,
    )
    return best_matches.select(*SONG_MATCH_KEYS, "song_id", "title", "edits", "plays")
