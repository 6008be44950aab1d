"""Fuzzy-match misspelled logged songs to the catalog with a model trained on manual labels."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fingerprint
from playmart.models.classifier import with_probability
from playmart.operators.folding import with_normalized_text
from playmart.operators.joins import skew_join
from playmart.scratch import materialize

# Duration similarity is 0 for differences at or above this threshold.
DURATION_MISMATCH_SECONDS = 12

_LOG_COLUMNS = ["song", "artist", "length"]
_CATALOG_COLUMNS = ["title", "artist_name", "duration"]
_MATCH_KEY_COLUMNS = [*_LOG_COLUMNS, "song_id"]
_BRACKETED_PATTERN = r" ?[(\[][^)\]]*[)\]]"


def score_later_labels(labels: DataFrame, catalog: DataFrame, cutoff: str) -> DataFrame:
    """Train on labels reviewed before `cutoff`, and `score` those reviewed at or after it.

    `cutoff` is a UTC timestamp such as "2025-03-01 00:00:00". The test set's `is_match` values are
    returned for evaluation, but are never used for training or scoring.
    """
    features_df = materialize(build_match_features(labels, catalog))
    is_test = F.col("reviewed_at") >= F.lit(cutoff).cast("timestamp_ntz")
    train_df = features_df.filter(~is_test & F.col("is_match").isNotNull())
    feature_columns = [
        name for name in features_df.columns if name not in labels.columns
    ]
    scored_df = with_probability(
        features_df.filter(is_test),
        train_df,
        feature_columns,
        "is_match",
        penalty=0.002,
    )
    return scored_df.select(
        "label_id", "is_match", "score", (F.col("score") >= 0.5).alias("predicted")
    )


def build_match_features(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each label's similarity features for its best match in `find_candidate_versions`."""
    normalized_labels = with_normalized_text(
        labels, {"song": "song", "artist": "artist"}
    )
    normalized_labels = materialize(
        normalized_labels.withColumn("question", fingerprint(_MATCH_KEY_COLUMNS))
    )
    queries = normalized_labels.select("question", *_MATCH_KEY_COLUMNS).distinct()
    catalog_entries = catalog.select("song_id", *_CATALOG_COLUMNS)
    catalog_entries = skew_join(
        catalog_entries,
        normalized_labels.select("song_id").distinct(),
        ["song_id"],
        "left_semi",
    )
    catalog_entries = with_normalized_text(
        catalog_entries, {"title": "title", "artist_name": "artist_name"}
    )
    candidate_pairs = find_candidate_versions(queries, catalog_entries)

    song, title = F.col("song"), F.col("title")
    stripped_song, stripped_title = (
        F.regexp_replace(text, _BRACKETED_PATTERN, "") for text in (song, title)
    )
    log_artist = F.col("artist")
    catalog_artist = F.col("artist_name")
    # Clients append featured artists and band names to the artist name.
    is_prefix_match = log_artist.startswith(catalog_artist) | catalog_artist.startswith(
        log_artist
    )
    duration_diff = F.abs(F.col("length") - F.col("duration")).cast("double")
    base_features = {
        "title_likeness": _edit_similarity(song, title),
        "bare_title_likeness": _edit_similarity(stripped_song, stripped_title),
        "artist_likeness": F.when(is_prefix_match, 1.0).otherwise(
            _edit_similarity(log_artist, catalog_artist)
        ),
        "nearness": 1 - F.least(duration_diff / DURATION_MISMATCH_SECONDS, F.lit(1.0)),
        "lacks_length": duration_diff.isNull().cast("double"),
    }
    name_similarity = F.least("bare_title_likeness", "artist_likeness") ** 2
    features = F.struct(
        (name_similarity * F.col("nearness")).alias("all_agree"),
        (name_similarity * F.col("title_likeness") * F.col("lacks_length")).alias(
            "names_alone_agree"
        ),
        name_similarity.alias("names_agree"),
        *base_features,
    )
    best_matches = (
        candidate_pairs.withColumns(base_features)
        .groupBy("question")
        .agg(F.max(features).alias("best"))
    )
    return skew_join(normalized_labels, best_matches, ["question"]).select(
        "label_id", "reviewed_at", "is_match", "best.*"
    )


def find_candidate_versions(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each match query with up to eight catalog versions of its song, or nulls if none exist.

    Each subset of title, artist and length, including the empty one, is a blocking key. For each
    key, the candidate is the most frequent version that matches the query on those fields. This
    avoids a cross join of a song's queries and versions, however many there are of each.
    """
    versions = (
        catalog.groupBy("song_id", *_CATALOG_COLUMNS)
        .count()
        .select("*", _explode_blocking_keys(_CATALOG_COLUMNS))
    )
    top_versions = versions.groupBy("song_id", "pattern").agg(
        F.max(F.struct("count", *_CATALOG_COLUMNS)).alias("version")
    )
    keyed_queries = queries.select("*", _explode_blocking_keys(_LOG_COLUMNS))
    candidates = skew_join(
        keyed_queries, materialize(top_versions), ["song_id", "pattern"], "left"
    )
    candidates = candidates.filter(
        F.isnotnull("version") | (F.col("pattern.choice") == 0)
    )
    return candidates.select(
        *queries.columns, *(f"version.{name}" for name in _CATALOG_COLUMNS)
    ).distinct()


def _explode_blocking_keys(columns: Sequence[str]) -> Column:
    """Generate one blocking key row per subset of `columns`, with nulls for excluded columns."""
    blocking_keys = []
    for index, mask in enumerate(product([False, True], repeat=len(columns))):
        song, artist, length = (
            F.when(F.lit(is_included), F.col(name))
            for is_included, name in zip(mask, columns)
        )
        key_fields = [
            song.alias("song"),
            artist.alias("artist"),
            length.cast("double").alias("length"),
        ]
        blocking_keys.append(F.struct(F.lit(index).alias("choice"), *key_fields))
    return F.explode(F.array(*blocking_keys)).alias("pattern")


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 - (Levenshtein distance / length of the longer string), or 0 if either is null."""
    normalized_distance = F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )
    return F.coalesce(1 - normalized_distance, F.lit(0.0))
