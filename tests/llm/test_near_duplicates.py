import itertools
import random

import pytest

from playmart.llm import crowded_lists, frames, near_duplicates
from playmart.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 4, 1)) if words else []
    return {tuple(words[start : start + 5]) for start in starts}


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    component_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), label, label == n)
        for n, label in enumerate(component_ids)
    ]


def test_groups_match_brute_force_near_similarity_threshold(spark, no_broadcast):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "É",
        "é",
        "a b c d",
        "a\tb c  d",
        "a b c d e",
    ]
    for seed, size in enumerate([12, 30, 60, 130, 200, 700, 3000] * 3):
        base = generate_text(seed, size)
        texts += [base, base.upper()]
        texts += [
            replace_random_words(base, seed + n, max(size * n // 150, 1))
            for n in range(1, 7)
        ]
    # A transitive chain with dissimilar endpoints, then a Jaccard similarity of exactly 3/4.
    chain_words = generate_text(100, 600).split()
    texts += [
        " ".join(chain_words[start : start + 200]) for start in range(400, 0, -25)
    ]
    texts += ["p q r s t u v w", "p q r s t u v", "p q r s t u v z"]
    # Shared boilerplate that makes up anywhere from part to nearly all of a document.
    texts += [
        f"{generate_text(200, 90)} {generate_text(300 + n, n)}" for n in range(1, 90, 2)
    ]
    # Two synthetic words with a 64-bit hash collision, and two texts with identical shingle sets.
    texts += ["z}a\x7f!~a", "e\x01\x17\x00h\x04*b", "la " * 6, "la " * 9]
    texts.append(generate_text(400, 150_000))
    expected = brute_force_near_duplicates(texts)
    assert 60 < sum(is_kept for *_, is_kept in expected) < len(texts) - 60
    assert_same_rows(duplicate_groups(create_documents_df(spark, texts)), expected)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each comparison round."""
    pair_counts = []
    original_estimated_links = near_duplicates._estimated_links

    def estimated_links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_estimated_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_estimated_links", estimated_links_spy)
    return pair_counts


def test_large_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, compared
):
    base = generate_text(1, 200)
    texts = [replace_random_words(base, seed, 2) for seed in range(1500)] + [base] * 500
    groups_df = duplicate_groups(create_documents_df(spark, texts))
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(compared) < 2 * len(texts)


def test_clusters_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(near_duplicates, "CROWD_SIZE", 32)
    # The two base texts have a similarity of 0.71. The last texts are outliers of the first cluster.
    base_a, base_b = (
        f"{generate_text(1, 167)} {generate_text(seed, 33)}" for seed in (2, 3)
    )
    texts = [replace_random_words(base_a, seed, 1) for seed in range(150)]
    texts += [replace_random_words(base_b, seed, 1) for seed in range(150, 270)]
    texts += [replace_random_words(base_a, seed, 8) for seed in range(270, 330)]
    assert_same_rows(
        duplicate_groups(create_documents_df(spark, texts)),
        brute_force_near_duplicates(texts),
    )
    assert sum(compared) < 3 * len(texts)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch, compared):
    monkeypatch.setattr(crowded_lists, "BLOCK_DOCUMENTS", 300)
    monkeypatch.setattr(crowded_lists, "COLUMNS_AT_ONCE", 100)
    rng = random.Random(0)
    words = generate_text(1, 200).split()
    texts = [
        " ".join(
            word if n % 10 else f"{word}{rng.randrange(4)}"
            for n, word in enumerate(words)
        )
        for _ in range(1000)
    ]
    expected = brute_force_near_duplicates(texts)
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(duplicate_groups(create_documents_df(spark, texts)), expected)
    assert sum(compared) < 2 * len(texts)


def test_handles_duplicate_and_null_ids_and_conflicting_columns(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    text = generate_text(1, 30)
    rows = [
        (7, text),
        (7, text),
        (7, None),
        (9, text),
        (None, text),
        (None, None),
        (3, "other"),
    ]
    documents = with_conflicting_columns(create_df(spark, rows))
    assert_same_rows(
        duplicate_groups(documents),
        [(7, 26, 7, True), (9, 26, 7, False), (3, 1, 3, True)]
        + [(None, 26, None, True), (None, 0, None, True)],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (3, 7, None, None)],
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_table_and_null_text(spark, texts):
    assert_same_rows(
        duplicate_groups(create_documents_df(spark, texts)),
        brute_force_near_duplicates(texts),
    )
