import random
import re
from collections import Counter

import pytest

from playmart.llm import phrase_counts
from playmart.llm.collocations import find_collocations, score_phrases, strongest
from playmart.llm.phrase_counts import count_phrases
from tests.llm.corpus import (
    create_df,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

COLUMNS = ["lang", "phrase", "count", "left_count", "right_count", "n_words", "score"]


def count_ngrams_brute_force(rows: list[tuple], max_length: int) -> Counter:
    counts = Counter()
    for _, text, language in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(word.decode() for word in re.findall(rb"[^ \t]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_length, len(words)) + 1):
                    counts[
                        "und" if language is None else language, words[start:end]
                    ] += 1
    return counts


def brute_force_collocations(
    rows: list[tuple], max_length: int, min_count: int
) -> list[tuple]:
    counts = count_ngrams_brute_force(rows, max_length)
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    collocations = []
    for (language, words), count in candidates.items():
        phrase = " ".join(words)
        enclosing_counts = [
            n
            for (other_language, other_words), n in candidates.items()
            if other_language == language and other_words != words
            if f" {phrase} " in f" {' '.join(other_words)} "
        ]
        if 100 * max(enclosing_counts, default=0) < 80 * count:
            split_counts = [
                (counts[language, words[:split]], counts[language, words[split:]])
                for split in range(1, len(words))
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            score = 2_000_000 * count // sum(weakest_split)
            collocations.append(
                (language, phrase, count, *weakest_split, counts[language, ()], score)
            )
    return collocations


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        "a",
        "A",
        "a",
        "b",
        "É",
        "é",
        "new York",
        "x\xa0y",
        "\0",
        "as well as that",
        "-",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]

    def make_text(seed: int) -> str:
        words = rng.choices(fragments, k=25) + generate_text(seed, 8).split()
        return "".join(
            word + rng.choice(separators) for word in rng.sample(words, len(words))
        )

    rows = [
        (n, make_text(n).rstrip(), rng.choice(["en", "", "und", None]))
        for n in range(120)
    ]
    return rows + rows[:9] + [(None, None, "en"), (1, "", "xx"), (2, "a " * 9000, "en")]


@pytest.mark.parametrize(
    "longest, least, crowding", [(4, 3, 3), (4, 5, 1), (3, 1, 0), (1, 2, 3)]
)
def test_counts_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, longest, least, crowding
):
    monkeypatch.setattr(phrase_counts, "CROWDING", crowding)
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(phrase_counts, "SAMPLE_FRACTION", 1.0)
    rows = make_edge_case_rows()
    expected = [
        (language, list(words), count)
        for (language, words), count in count_ngrams_brute_force(rows, longest).items()
        if count >= least or not words
    ]
    assert_same_rows(count_phrases(create_df(spark, rows), longest, least), expected)


@pytest.mark.parametrize("block_bytes", [1, 7, 500])
@pytest.mark.parametrize("longest", [1, 4])
def test_text_without_phrase_delimiters_is_counted_in_bounded_blocks(
    monkeypatch, block_bytes, longest
):
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", block_bytes)
    words = generate_text(1, 300, "é").split()
    text = "." + "".join(word + [" ", "\t", "   "][len(word) % 3] for word in words)
    window_counts = Counter()
    for windows in phrase_counts._count_block_windows(
        table("documents", [(1, text, "en")]).to_batches(), longest
    ):
        assert windows.counts.sum() <= block_bytes
        for codes, count in zip(windows.codes, windows.counts):
            window_counts[
                b" ".join(windows.vocabulary.take(codes).to_pylist()).decode().strip()
            ] += count
    assert window_counts == Counter(
        " ".join(words[start : start + longest]) for start in range(len(words))
    )


def test_scores_and_ranks_match_brute_force(spark, no_broadcast):
    rows = make_edge_case_rows()
    collocations_df = find_collocations(
        with_conflicting_columns(create_df(spark, rows)), least_count=4
    )
    expected = brute_force_collocations(rows, 4, 4)
    assert len(expected) > 100
    assert_same_rows(collocations_df.select(COLUMNS), expected)

    ranks = Counter()
    expected.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    ranked = [(ranks.update([row[0]]) or ranks[row[0]], *row) for row in expected]
    top_df = strongest(collocations_df, 20).select("rank", *COLUMNS)
    assert_same_rows(top_df, [row for row in ranked if row[0] <= 20])


def test_skewed_bigram_is_sharded_by_following_words(spark):
    rows = [
        (n, f"of the {generate_text(n, 2)}. {generate_text(-n, 1)}", "en")
        for n in range(3000)
    ]
    is_skewed = phrase_counts._detect_skewed_shards(
        create_df(spark, rows), 4, shards=64
    )
    (windows,) = phrase_counts._count_block_windows(
        table("documents", rows).to_batches(), 4
    )
    candidate_shards = zip(*windows.homes(64))
    shard_sizes = Counter(
        next((shard for shard in shards if not is_skewed[shard]), None)
        for shards in candidate_shards
    )
    assert is_skewed[64:128].any() and max(shard_sizes.values()) < 0.05 * len(
        windows.codes
    )


def test_products_beyond_64_bits_are_exact_and_ties_use_first_split(spark):
    large, total = 2**62, 2**63 - 1
    counts = {
        "": total,
        "a": large + 3,
        "b": large,
        "c": large + 9,
        "a b": large,
        "b c": large,
        "a b c": large,
    }
    rows = [("en", phrase.split(), count) for phrase, count in counts.items()]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    assert_same_rows(
        score_phrases(counts_df).select(COLUMNS),
        [("en", "a b c", large, large + 3, large, total, 999_999)],
    )


def test_empty_input_returns_no_phrases_and_zero_max_length_is_rejected(spark):
    for texts in ([], [None, " . "]):
        assert (
            strongest(find_collocations(create_documents_df(spark, texts)), 5).collect()
            == []
        )
    with pytest.raises(ValueError):
        count_phrases(create_documents_df(spark, []), longest=0)
