import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import language_model
from playmart.llm.frames import materialise
from playmart.llm.language_model import maximise_likelihood, score_documents
from tests.llm.corpus import (
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted

TRAINING_FILTER = "doc_id % 4 != 0"


def generate_markov_text(seed: int, num_words: int) -> str:
    """Generate text from a Markov chain, so each word strongly predicts the next."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(num_words):
        state = (state * 7 + rng.randint(1, 3)) % 50 if rng.random() < 0.9 else seed
        words.append(f"W{state}")
    return " ".join(words)


def brute_force_scores(texts: list, weights: np.ndarray) -> list[tuple]:
    documents = [
        ["<s>", "<s>", *(text or "").encode().lower().split(), "</s>"] for text in texts
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, tokens in enumerate(documents):
        for end in range(3, len(tokens) + 1) if doc_id % 4 else []:
            for n in (1, 2, 3):
                ngram_counts[tuple(tokens[end - n : end])] += 1
                context_counts[tuple(tokens[end - n : end - 1])] += 1
    train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    rows = []
    for doc_id, tokens in enumerate(documents):
        score = 0.0
        for end in range(3, len(tokens) + 1):
            probability = 1 / (vocab_size + 1)
            for n in (1, 2, 3):
                if context_count := context_counts[tuple(tokens[end - n : end - 1])]:
                    weight = weights[n - 1][1 if n == 1 else context_count.bit_length()]
                    estimate = (
                        ngram_counts[tuple(tokens[end - n : end])] / context_count
                    )
                    probability = weight * estimate + (1 - weight) * probability
            score += math.log10(probability)
        unigram_counts = [ngram_counts[(token,)] for token in tokens[2:]]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        rows.append(
            (
                doc_id,
                doc_id % 4 != 0,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
                train_tokens,
            )
        )
    return rows


def test_scores_match_brute_force_and_outperform_unigram_baseline(spark, monkeypatch):
    fitted_weights = []
    original_fit_weights = language_model.fit_weights

    def spy_fit_weights(*args):
        fitted_weights.append(original_fit_weights(*args))
        return fitted_weights[0]

    monkeypatch.setattr(language_model, "fit_weights", spy_fit_weights)
    texts = [None, "", " ", "É é E e", "w1", "w1", None, generate_text(1, 30_000)]
    texts += [generate_markov_text(seed, 20 + seed % 90) for seed in range(400)]
    scored_df = score_documents(
        create_documents_df(spark, texts).repartition(5), F.expr(TRAINING_FILTER)
    )
    assert_same_rows(scored_df, brute_force_scores(texts, fitted_weights[0]))
    score, base_score = (
        scored_df.filter("NOT trained").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < 1.5 * score < 0


def test_relays_bound_fan_in_and_fan_out_without_changing_scores(spark, monkeypatch):
    fan_out, num_levels = 4, 3
    texts = [
        None,
        "",
        generate_text(1, 3000),
        *(generate_markov_text(seed, 20 + seed % 90) for seed in range(400)),
    ]
    documents_df = materialise(create_documents_df(spark, texts).repartition(8))
    expected = collect_sorted(
        score_documents(documents_df, F.expr(TRAINING_FILTER), order=2)
    )

    requests_by_level = {}
    original_replies_to = language_model._replies_to

    def spy_replies_to(requests_df, route, level):
        if level not in requests_by_level:
            requests_by_level[level] = requests_df.select(
                "block", "shard", "role"
            ).collect()
        return original_replies_to(requests_df, route, level)

    monkeypatch.setattr(language_model, "_replies_to", spy_replies_to)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    assert_same_rows(
        score_documents(documents_df, F.expr(TRAINING_FILTER), order=2), expected
    )

    assert len(requests_by_level) == num_levels
    for level, rows in requests_by_level.items():
        assert max(Counter(row.block for row in rows).values()) <= fan_out
        # Some bigrams occur in every block, but relays still bound the fan-in to their shards.
        assert level == 1 or max(Counter(row[1:] for row in rows).values()) <= fan_out


def test_expectation_maximisation_recovers_bucket_weights():
    # With a likelihood ratio of 3 for 80% of tokens and 0 for the rest, the optimal weight is 0.7.
    buckets = np.array([2, 2, 5, 5])
    ratios = np.array([3.0, 0.0, 1e9, 0.0])
    weights = maximise_likelihood(buckets, ratios, np.array([8e6, 2e6, 1e6, 9e6]))
    assert weights[:7] == pytest.approx([0, 0.5, 0.7, 0.7, 0.7, 0.1, 0.1], abs=1e-3)


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    documents_df = with_conflicting_columns(
        create_df(spark, [(1, "a b"), (1, "a b"), (None, "a c")])
    )
    scored_df = score_documents(documents_df, F.expr(TRAINING_FILTER), order=2)
    assert_same_rows(
        scored_df.select("doc_id", "trained", "n_known", "train_tokens"),
        [(1, True, 3, 6), (1, True, 3, 6), (None, False, 2, 6)],
    )


def test_handles_empty_training_set(spark):
    scored_df = score_documents(create_documents_df(spark, ["a b"]), F.lit(False))
    assert_same_rows(scored_df, [(0, False, 3, 0, 0.0, 0.0, 0)])
    assert score_documents(create_documents_df(spark, []), F.lit(True)).collect() == []
