import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from playmart.llm import language_id
from playmart.llm.language_id import (
    fit_languages,
    identify_languages,
    estimate_mixture_weights,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EXAMPLES = [
    (n, generate_text(n, 80, lang), lang) for n in range(20) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_languages(
        create_df(spark, [*EXAMPLES, (None, None, "ka"), (1, "zzz", None)])
    )


def brute_force_language_shares(text: str, penalty: float) -> dict[str, float]:
    """Return mixture weights for the best language subset, using unhashed n-grams of `EXAMPLES`."""

    def extract_ngrams(word: str) -> list[bytes]:
        padded = f"   {word} ".encode()
        return [
            padded[end - n : end]
            for end in range(4, len(padded) + 1)
            for n in (2, 3, 4)
        ]

    counts = {language: Counter() for language in SYLLABLES}
    for _, example, language in EXAMPLES:
        counts[language].update(
            ngram for word in example.split() for ngram in extract_ngrams(word)
        )
    totals = np.array([counter.total() for counter in counts.values()])

    def compute_likelihoods(word: str) -> np.ndarray:
        ngram_counts = np.array(
            [
                [counter[ngram] for counter in counts.values()]
                for ngram in extract_ngrams(word)
            ]
        )
        pooled = (ngram_counts.sum(axis=1, keepdims=True) + 1) / (
            totals.sum() + 2**language_id.BUCKET_BITS
        )
        smoothed = (
            1 - language_id.SMOOTHING
        ) * ngram_counts / totals + language_id.SMOOTHING * pooled
        joint = smoothed.prod(axis=0) ** (1 / 3)
        return joint / joint.max() + language_id.MIN_WORD_LIKELIHOOD

    likelihoods_by_language = dict(
        zip(counts, np.array(list(map(compute_likelihoods, text.split()))).T)
    )

    def fit_mixture(languages: tuple[str, ...]) -> tuple[float, dict[str, float]]:
        likelihoods = np.column_stack(
            [likelihoods_by_language[language] for language in languages]
        )
        weights = np.full(len(languages), 1 / len(languages))
        for _ in range(200):
            weights = (likelihoods * weights / (likelihoods @ weights)[:, None]).mean(
                axis=0
            )
        cost = len(languages) * (penalty + np.log(len(likelihoods)) / 2)
        return np.log(likelihoods @ weights).sum() - cost, dict(zip(languages, weights))

    subsets = [
        subset
        for size in range(len(counts))
        for subset in combinations(counts, size + 1)
    ]
    return max(map(fit_mixture, subsets), key=lambda result: result[0])[1]


def test_languages_and_mixture_weights_match_brute_force(spark, profiles):
    rng = random.Random(6)
    texts = [
        " ".join(
            generate_text(200 + n, rng.choice([1, 5, 40, 150]), lang)
            for lang in SYLLABLES
        )
        for n in range(20)
    ]
    rows = identify_languages(
        create_documents_df(spark, texts), profiles, penalty=8.0
    ).collect()
    assert {len(row.languages) for row in rows} == {1, 2, 3}
    for row in rows:
        assert row.languages == pytest.approx(
            brute_force_language_shares(row.text, 8.0), abs=0.01
        )


def test_proportions_and_language_sets_are_recovered(spark, profiles):
    texts = [
        generate_text(100, 300, "sch").upper(),
        f"{generate_text(101, 210, 'é')}. {generate_text(102, 90, 'ka')}",
        f"{generate_text(103, 100, 'ka')} {generate_text(104, 60, 'sch')} {generate_text(105, 40, 'é')}",
        f"{generate_text(106, 400, 'ka')} {generate_text(107, 1, 'sch')}",
        generate_text(108, 200_000, "é"),
    ]
    rows = (
        identify_languages(create_documents_df(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["sch", "é", "ka", "ka", "é"]
    assert [row.score for row in rows] == pytest.approx([1, 0.7, 0.5, 1, 1], abs=0.02)
    assert [len(row.languages) for row in rows] == [1, 2, 3, 1, 1]
    assert rows[2].languages == pytest.approx(
        {"ka": 0.5, "sch": 0.3, "é": 0.2}, abs=0.02
    )


def test_long_unsegmented_text_outweighs_a_few_space_delimited_words(spark):
    def generate_cjk_text(seed: int, length: int) -> str:
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5000), k=length))
        )

    rows = [(n, generate_cjk_text(n, 400), "zh") for n in range(9)] + [
        (9, generate_text(0, 900), "ka")
    ]
    texts = [
        f"{generate_cjk_text(10, length)} {generate_text(1, 3)}"
        for length in (2000, 400_000)
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, texts), fit_languages(create_df(spark, rows))
    )
    assert_same_rows(
        predictions_df.selectExpr("lang_pred", "score > 0.99"), [("zh", True)] * 2
    )


def test_mixture_weights_match_grid_search():
    sizes = np.array([60, 300, 2000])
    grid = np.linspace(0, 1, 1001)[:, None]
    rng = np.random.default_rng(0)
    is_first = rng.random(sizes.sum()) < np.repeat([0.5, 0.9, 0.2], sizes)
    likelihoods = np.where([is_first, ~is_first], 1, rng.random(sizes.sum()) / 5)
    weights = estimate_mixture_weights(likelihoods, sizes, np.ones((2, 3), bool))
    for weight, (first, second) in zip(
        weights[0], np.split(likelihoods, sizes.cumsum(), axis=1)
    ):
        best_index = np.log(grid * first + (1 - grid) * second).sum(axis=1).argmax()
        assert weight == pytest.approx(grid[best_index, 0], abs=0.01)


def test_handles_edge_case_rows_and_conflicting_columns(spark, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € … 🎵"),
        (None, "kaki"),
        (None, "kaki"),
        (4, "é"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_df(spark, rows)), profiles
    )
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0", "words"),
        [(n, "und", False, "mine") for n in (1, 2, 3)]
        + [(None, "ka", True, "mine")] * 2
        + [(4, "é", True, "mine")],
    )
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    identical_profiles = fit_languages(
        create_df(spark, [(1, "kaki", "b"), (2, "kaki", "a")])
    )
    empty_profiles = fit_languages(create_df(spark, []))
    for profiles, expected in [
        (identical_profiles, ("a", 0.5)),
        (empty_profiles, ("und", 0.0)),
    ]:
        predictions_df = identify_languages(
            create_documents_df(spark, ["kaki"]), profiles
        )
        assert_same_rows(predictions_df.select("lang_pred", "score"), [expected])
