import re

import pytest

from playmart.llm import decontamination, frames
from playmart.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(texts: list, items: list) -> list[tuple]:
    ngram_index = {}
    for item_id, words in enumerate(map(words_of, items)):
        width = min(len(words), 10)
        for start in range(len(words) - width + 1) if words else []:
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    widths, rows = set(map(len, ngram_index)), []
    for doc_id, words in enumerate(map(words_of, texts)):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions |= set(range(start, start + width))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_ids),
                bool(matched_positions),
            )
        )
    return rows


def summary(flagged_df):
    return flagged_df.select(
        "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )


@pytest.mark.parametrize(
    "short_items", [[], ["Émile's 3rd law", "x y z w v u t s"], ["solo"]]
)
def test_contamination_matches_brute_force(spark, short_items):
    question = generate_text(1, 40).split()
    items = [
        " ".join(question),
        " ".join(question[20:]),
        "ha " * 12,
        None,
        "?!",
        *short_items,
    ]
    texts = [
        None,
        "",
        "...",
        "ÉMILE S 3RD_LAW",
        "émile s 3rd law",
        "Solo, x-y z w v u t s r",
    ]
    texts += ["ha " * 9, "ha " * 10, "no " + "HA, " * 40, " ".join(question).upper()]
    for start in range(31):
        for width in (9, 10, 13):
            passage = ", ".join(question[start : start + width])
            texts.append(
                f"{generate_text(start, start % 7, 'sch')} {passage} {generate_text(width, start % 3, 'é')}"
            )
    texts.append(f"{generate_text(2, 200_000, 'sch')} {' '.join(question[-10:])}")
    benchmark_df = create_df(spark, list(enumerate(items)), "benchmark")
    flagged_df = find_contamination(create_documents_df(spark, texts), benchmark_df)
    assert_same_rows(summary(flagged_df), brute_force_overlap(texts, items))


def test_unmatched_single_word_item_adds_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_join = decontamination.skew_join
    monkeypatch.setattr(
        decontamination,
        "skew_join",
        lambda candidates_df, *args: candidate_counts.append(candidates_df.count())
        or original_join(candidates_df, *args),
    )
    items = ["of the day", "the of of the", "of of", "the end", "nowhere"]
    benchmark_df = create_df(spark, list(enumerate(items)), "benchmark")
    flagged_df = find_contamination(
        create_documents_df(spark, ["of the " * 2000 + "end"]), benchmark_df
    )
    assert candidate_counts == [1] and flagged_df.first().hit_words == [3999, 4000]


def test_winnowing_covers_every_window_with_low_fingerprint_density(spark):
    words_df = spark.createDataFrame(
        [(generate_text(1, 5000).split(),)], "words array<string>"
    )
    starts = sorted(
        row.first for row in winnow(words_df, 10, 6).select("first").collect()
    )
    assert (
        starts[0] == 0 and max(b - a for a, b in zip(starts, [*starts[1:], 4991])) <= 5
    )
    assert len(starts) == pytest.approx(5000 / 3, rel=0.1)


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_handles_duplicate_and_null_ids_and_conflicting_columns(
    spark, monkeypatch, no_broadcast, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    leaked_text = generate_text(1, 10)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, None),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = with_conflicting_columns(
        create_df(
            spark,
            [(5, leaked_text), (5, leaked_text), (None, leaked_text)],
            "benchmark",
        )
    )
    assert_same_rows(
        find_contamination(documents_df, benchmark_df).select(
            "doc_id", "item_ids", "words"
        ),
        [(1, [5], "mine")] * 2
        + [(1, [], "mine"), (None, [5], "mine"), (None, [], "mine")],
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "clean"), (None, None)])


def test_handles_empty_tables(spark):
    flagged_df = find_contamination(
        create_documents_df(spark, ["a b"]), create_df(spark, [], "benchmark")
    )
    assert_same_rows(summary(flagged_df), [(0, 2, [], [], False)])
    assert drop_contaminated(
        create_documents_df(spark, []), create_df(spark, [(1, "a")], "benchmark")
    ).isEmpty()
