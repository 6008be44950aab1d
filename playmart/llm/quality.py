"""Score text quality with a weighted k-nearest-neighbours (k-NN) vote over labelled examples.

Each text is a bag of hashed terms: words, word shapes, and word and phrase repetition features.
Latent semantic analysis, fitted on the labelled texts, reduces the weighted terms to a few
dimensions. The labelled vectors are broadcast, and each text is compared with all of them in blocks
by exact cosine similarity. The score is the similarity-weighted mean label of the nearest neighbours.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    GOLDEN_RATIO,
    WHITESPACE_TABLE,
    Texts,
    mix64,
    group_indices,
)

# Each of the three feature families has its own buckets and its own weight in a text's vector.
WORD_TERMS = 512
SHAPE_TERMS = 256
REPEAT_TERMS = 16
FAMILY_WEIGHTS = (0.5, 1.0, 1.0)
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
FAMILY_OFFSETS = (0, WORD_TERMS, WORD_TERMS + SHAPE_TERMS)
BLOCK_PRODUCTS = 1 << 21

# Byte shape lookup: letters and digits map to their character class, and other symbols to themselves.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_SHAPES[[*string.ascii_uppercase.encode()]] = ord("A")
_SHAPES[[*string.digits.encode()]] = ord("0")


@dataclass(frozen=True)
class KnnModel:
    """Labelled example `vectors`, with the IDF `weights` and projection `axes` used to embed a text."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_384,
    dimensions: int = 48,
) -> KnnModel:
    """Fit a k-NN model by embedding up to `max_examples` labelled documents, sampled by id hash.

    `labels` has `doc_id` and a `quality` of 0 or 1. Null labels and ids are ignored, and multiple
    labels for a document are averaged. Rows are deduplicated by id, keeping the maximum text.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).chunks():
                packed = [
                    term_freqs.tobytes()
                    for term_freqs in _term_frequencies(texts).astype(np.float16)
                ]
                yield batch.drop_columns("text")[rows].append_column(
                    "terms", pa.array(packed)
                )

    schema = f"{examples.drop('text').schema.toDDL()}, terms binary"
    table = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    term_freqs = np.frombuffer(
        b"".join(table["terms"].to_pylist()), np.float16
    ).reshape(-1, NUM_TERMS)
    term_freqs = term_freqs.astype(np.float32)
    weights = (
        np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0))) + 1
    ).astype("f4")
    tfidf = _apply_idf_weights(term_freqs, weights)
    axes = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))[1][:, -dimensions:]
    axes = np.ascontiguousarray(axes, np.float32)
    return KnnModel(
        weights, axes, _l2_normalise(tfidf @ axes), table["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame,
    model: KnnModel,
    num_neighbours: int = 25,
    weight_exponent: float = 8.0,
) -> DataFrame:
    """Add or replace the `score` column with a quality score from 0 to 1.

    The score is the mean label of the `num_neighbours` nearest examples, including ties, weighted by
    cosine similarity raised to `weight_exponent`. A text with no similar example, such as a null or
    blank one, gets the mean of all labels, or 0.5 if the model has none. Each row is scored
    independently from its full `text` alone. Empty input returns an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        knn = KnnModel(**broadcast_model.value)
        scores = np.full(len(texts), 0.5)
        if len(knn.labels):
            for rows, chunk in Texts.of(texts).chunks():
                vectors = _l2_normalise(
                    _apply_idf_weights(_term_frequencies(chunk), knn.weights) @ knn.axes
                )
                scores[rows] = knn_vote(
                    vectors, knn.vectors, knn.labels, num_neighbours, weight_exponent
                )
        return pa.array(scores)

    return documents.withColumn(
        "score", F.arrow_udf(score, "double").asNondeterministic()("text")
    )


def knn_vote(
    vectors: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    num_neighbours: int,
    weight_exponent: float,
) -> np.ndarray:
    """Return the similarity-weighted mean label of the nearest examples for each unit vector."""
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(examples) - num_neighbours, 0)
    block_size = max(BLOCK_PRODUCTS // len(examples), 1)
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ examples.T
        thresholds = np.maximum(np.partition(similarities, kth, axis=1)[:, kth], 1e-6)
        row_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(examples)
        )
        weights = (
            similarities[row_idx, example_idx].astype(np.float64) ** weight_exponent
        )
        weight_sums = np.bincount(row_idx, weights, len(similarities))
        matched = np.flatnonzero(weight_sums)
        scores[start + matched] = (
            np.bincount(row_idx, weights * labels[example_idx])[matched]
            / weight_sums[matched]
        )
    return np.clip(scores, 0, 1)


def _term_frequencies(texts: Texts) -> np.ndarray:
    """Return sqrt(term count / word count) for each text and term."""
    words = texts.words(WHITESPACE_TABLE)
    hashes = words.hashes()
    text_idx = group_indices(words.per_text)
    last_offsets = words.starts + words.lengths - 1
    shapes = _SHAPES[words.data[words.starts]] << np.uint64(16)
    shapes |= _SHAPES[
        words.data[np.maximum(last_offsets - 1, words.starts)]
    ] << np.uint64(8)
    shapes |= _SHAPES[words.data[last_offsets]]

    position = np.arange(len(text_idx)) - words.bounds[text_idx]
    prev_hashes = np.where(position >= 1, np.roll(hashes, 1), np.uint64(0))
    trigram_hashes = (
        prev_hashes * GOLDEN_RATIO
        + hashes
        + mix64(text_idx.astype(np.uint64) + GOLDEN_RATIO)
    )
    trigram_hashes += mix64(np.where(position >= 2, np.roll(hashes, 2), np.uint64(0)))
    _, trigram_idx, counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    frequency_buckets = np.minimum(np.frexp(counts - 1)[1], 7)[trigram_idx]
    repeat_terms = 2 * frequency_buckets + (prev_hashes == hashes)

    families = (
        (hashes % np.uint64(WORD_TERMS)).astype(np.int64),
        (mix64(shapes) % np.uint64(SHAPE_TERMS)).astype(np.int64),
        repeat_terms,
    )
    flat_indices = [
        text_idx * NUM_TERMS + offset + terms
        for offset, terms in zip(FAMILY_OFFSETS, families)
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS
    ).reshape(-1, NUM_TERMS)
    return np.sqrt(counts / np.maximum(words.per_text, 1)[:, None]).astype(np.float32)


def _apply_idf_weights(term_freqs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply IDF weights, then L2-normalise each feature family and scale it by its family weight."""
    families = np.split(term_freqs * weights, FAMILY_OFFSETS[1:], axis=1)
    return np.hstack(
        [
            _l2_normalise(family) * weight
            for family, weight in zip(families, FAMILY_WEIGHTS)
        ]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
