"""Identify one or more languages in a text using a mixture model.

Each language is a distribution over hashed byte n-grams, which gives every word a likelihood under
every language. Expectation-maximisation estimates each language's proportion of the words in a
text. Starting from the best single language, languages are added greedily in order of weight for as
long as each improves the log-likelihood by more than a penalty.

Some scripts do not use spaces, so very long words are split into short pieces. Very long texts are
split into segments, whose mixture weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    CHUNK_BYTES,
    LOWERCASE_LETTERS_TABLE,
    SPACE,
    Texts,
    group_offsets,
    positions_in_group,
)
from playmart.llm.frames import with_struct_fields

UNDETERMINED = "und"
GRAM_LENGTHS = (2, 3, 4)
BUCKET_BITS = 17
MAX_LANGUAGES = 256
SMOOTHING = 0.001
# Likelihood floor that limits how much a single word, such as a name, can penalise a language.
MIN_WORD_LIKELIHOOD = 1e-4
TOLERANCE = 0.005
MAX_WORD_BYTES = 32
WORD_PIECE_BYTES = 8
PART_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Language log priors, and log probabilities by n-gram bucket (rows) and language (columns)."""

    languages: list[str]
    log_priors: np.ndarray
    log_grams: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageProfiles:
    """Fit profiles from n-gram counts per `lang`, ignoring rows whose `lang` is null or `und`.

    Raises `ValueError` for more than `MAX_LANGUAGES` languages, because the profiles are broadcast.
    """
    texts = labelled.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    doc_counts = dict(texts.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Cannot learn more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                language_counts = counts[languages.index(language)]
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, chunk in Texts.of(language_texts).chunks():
                    for buckets in _hash_char_ngrams(chunk)[0]:
                        language_counts += np.bincount(
                            buckets, minlength=len(language_counts)
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_counts = texts.mapInArrow(count_ngrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Smooth toward the pooled distribution so that unseen n-grams do not favour any language.
    pooled = counts.sum(axis=0) + 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * pooled / pooled.sum()
    priors = np.array([doc_counts[language] for language in languages], float)
    log_grams = np.ascontiguousarray(np.log(smoothed).T, np.float32)
    return LanguageProfiles(languages, np.log(priors / priors.sum()), log_grams)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, penalty: float = 8.0
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `languages` columns.

    `languages` maps each selected language to its proportion of the words. `lang_pred` is the
    dominant language, with ties broken alphabetically. `score` is its proportion, or its posterior
    probability for a monolingual text. Each additional language costs `penalty` nats, plus half the
    log of the word count.

    The result is `und` with score 0 if the text is null or has no letters, or if `profiles` has no
    languages. Only `text` is read, so each row is evaluated independently and in full. Empty input
    returns no rows.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(vars(profiles))

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageProfiles(**broadcast_profiles.value)
        weights = np.zeros((len(texts), len(model.languages)))
        scores = np.zeros(len(texts))
        if model.languages:
            weights, scores = _infer_in_chunks(Texts.of(texts), model, penalty)
        labels = np.array([UNDETERMINED, *model.languages], object)
        best_idx = np.column_stack([np.zeros(len(texts)), weights]).argmax(axis=1)
        text_idx, language_idx = np.nonzero(weights)
        mixtures = pa.MapArray.from_arrays(
            group_offsets(np.count_nonzero(weights, axis=1)).astype(np.int32),
            pa.array(labels[language_idx + 1], pa.string()),
            pa.array(weights[text_idx, language_idx]),
        )
        columns = [pa.array(labels[best_idx], pa.string()), pa.array(scores), mixtures]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])

    schema = "lang_pred string, score double, languages map<string, double>"
    # Mark the UDF as nondeterministic so that a downstream filter does not evaluate it twice.
    udf = F.arrow_udf(predict, schema).asNondeterministic()
    return with_struct_fields(
        documents, udf(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    )


def _hash_char_ngrams(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return hash buckets per n-gram length, each word's start offset, and word counts per text.

    Words are joined by single spaces. An n-gram belongs to a word if it ends in that word or in the
    following space.
    """
    words = texts.words(LOWERCASE_LETTERS_TABLE)
    letters = words.data[words.data != SPACE]
    stream = np.insert(letters, np.cumsum(words.lengths), SPACE)
    starts = group_offsets(words.lengths + 1)[:-1]
    padded = np.concatenate([np.full(3, SPACE, np.uint8), stream])
    four_grams = np.ndarray(len(stream), "<u4", padded, strides=(1,)).copy()
    # Mask the bytes before each word with spaces so its n-grams do not depend on its neighbours.
    for offset, mask_bits in ((0, 24), (1, 16)):
        indices = starts + offset
        four_grams[indices] = (
            four_grams[indices] >> mask_bits << mask_bits | 0x20202020 >> 32 - mask_bits
        )
    buckets = [
        (four_grams >> np.uint32(32 - 8 * length)) * np.uint32(0x9E3779B1)
        >> np.uint32(32 - BUCKET_BITS)
        for length in GRAM_LENGTHS
    ]
    piece_counts = np.where(
        words.lengths > MAX_WORD_BYTES, words.lengths // WORD_PIECE_BYTES, 1
    )
    starts = np.repeat(starts, piece_counts) + WORD_PIECE_BYTES * positions_in_group(
        piece_counts
    )
    return buckets, starts, np.diff(group_offsets(piece_counts)[words.bounds])


def _infer_in_chunks(texts: Texts, profiles: LanguageProfiles, penalty: float):
    """Return each text's mixture weights over the selected languages, and its score."""
    segment_counts = np.maximum(-(-np.diff(texts.bounds) // PART_BYTES), 1)
    starts = np.repeat(
        texts.bounds[:-1], segment_counts
    ) + PART_BYTES * positions_in_group(segment_counts)
    segments = Texts(texts.data, np.append(starts, len(texts.data)))
    lang_word_counts, confidence = np.zeros(
        (len(segments), len(profiles.languages))
    ), np.zeros(len(segments))
    for rows, chunk in segments.chunks(CHUNK_BYTES // len(profiles.languages)):
        lang_word_counts[rows], confidence[rows] = _infer(chunk, profiles, penalty)

    segment_offsets = group_offsets(segment_counts)[:-1]
    lang_word_counts, weighted_counts = (
        np.add.reduceat(counts, segment_offsets)
        for counts in (lang_word_counts, lang_word_counts * confidence[:, None])
    )
    totals = np.maximum(lang_word_counts.sum(axis=1), 1)
    return (
        lang_word_counts / totals[:, None],
        weighted_counts[np.arange(len(texts)), lang_word_counts.argmax(axis=1)]
        / totals,
    )


def _infer(texts: Texts, profiles: LanguageProfiles, penalty: float):
    """Return each text's word counts per selected language, and its single-language confidence."""
    buckets, starts, word_counts = _hash_char_ngrams(texts)
    lang_word_counts = np.zeros((len(texts), len(profiles.languages)))
    confidence = np.zeros(len(texts))
    if not len(starts):
        return lang_word_counts, confidence
    byte_loglik = sum(profiles.log_grams.take(grams, axis=0) for grams in buckets)
    word_loglik = np.ascontiguousarray(np.add.reduceat(byte_loglik, starts).T) / len(
        GRAM_LENGTHS
    )
    likelihoods = np.exp(word_loglik - word_loglik.max(axis=0)) + np.float32(
        MIN_WORD_LIKELIHOOD
    )
    has_words = word_counts > 0
    word_counts = word_counts[word_counts > 0]

    text_loglik = np.add.reduceat(
        np.log(likelihoods), group_offsets(word_counts)[:-1], axis=1, dtype=np.float64
    )
    posteriors = text_loglik + profiles.log_priors[:, None]
    posteriors = np.exp(posteriors - posteriors.max(axis=0))
    text_idx = np.arange(len(word_counts))
    best_language = posteriors.argmax(axis=0)
    selected = np.arange(len(text_loglik))[:, None] == best_language
    weights = selected.astype(np.float64)
    best_loglik = text_loglik[best_language, text_idx]

    unrestricted_weights = estimate_mixture_weights(
        likelihoods, word_counts, np.ones_like(selected)
    )
    active = text_idx
    while len(active):
        unselected_weights = np.where(
            selected[:, active], 0, unrestricted_weights[:, active]
        )
        has_candidate = unselected_weights.max(axis=0) * word_counts[active] >= 0.5
        active = active[has_candidate]
        candidate = unselected_weights.argmax(axis=0)[has_candidate]
        if not len(active):
            break
        allowed = selected[:, active] | (
            np.arange(len(text_loglik))[:, None] == candidate
        )
        active_likelihoods = likelihoods[
            :, np.repeat(np.isin(text_idx, active), word_counts)
        ]
        active_counts = word_counts[active]
        trial_weights = estimate_mixture_weights(
            active_likelihoods, active_counts, allowed
        )
        mixture_loglik = np.log(
            (active_likelihoods * np.repeat(trial_weights, active_counts, axis=1)).sum(
                axis=0
            )
        )
        trial_loglik = np.add.reduceat(
            mixture_loglik, group_offsets(active_counts)[:-1], dtype=np.float64
        )
        improved = (
            trial_loglik - best_loglik[active] > penalty + np.log(active_counts) / 2
        )
        active = active[improved]
        selected[:, active], weights[:, active] = (
            allowed[:, improved],
            trial_weights[:, improved],
        )
        best_loglik[active] = trial_loglik[improved]

    lang_word_counts[has_words] = (word_counts * weights / weights.sum(axis=0)).T
    confidence[has_words] = np.where(
        selected.sum(axis=0) == 1, 1 / posteriors.sum(axis=0), 1
    )
    return lang_word_counts, confidence


def estimate_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Estimate the mixture weights of each text's `allowed` languages by expectation-maximisation.

    `likelihoods` has one row per language and one column per word, and `word_counts` holds the
    number of words per text. A text is no longer updated once its weights converge. Convergence is
    guaranteed, since each step that exceeds the tolerance raises the likelihood by some minimum
    amount, and the likelihood is bounded.
    """
    weights = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active = np.arange(len(word_counts))
    while True:
        responsibilities = likelihoods * np.repeat(
            weights[:, active], word_counts, axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_weights = (
            np.add.reduceat(responsibilities, group_offsets(word_counts)[:-1], axis=1)
            / word_counts
        )
        unconverged = np.abs(new_weights - weights[:, active]).max(axis=0) > TOLERANCE
        weights[:, active] = new_weights
        if not unconverged.any():
            return weights
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
