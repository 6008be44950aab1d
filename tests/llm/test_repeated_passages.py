import itertools

import numpy as np
import pytest

from playmart.llm import frames, repeated_passages, suffix_index
from playmart.llm.repeated_passages import remove_repeats
from playmart.llm.suffix_index import SuffixIndex
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_repeated_passages(texts: list, length: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        span_count = sum(
            is_removed for is_removed, _ in itertools.groupby(removal_mask)
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, span_count, kept_bytes))
    return results


def summary(df):
    return df.selectExpr("doc_id", "size(spans)", "kept")


def make_edge_case_texts() -> list:
    passage = generate_text(1, 60, "é")
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "\0" * 300,
    ]
    texts += [
        f"{generate_text(n, n % 17)}{passage[n:]}{generate_text(-n, n % 5, 'sch')}"
        for n in range(2, 60)
    ]
    texts += [
        replace_random_words(generate_text(70, 300), seed, seed) for seed in range(12)
    ]
    # Overlaps of exactly 99 and 100 bytes, and a match that would cross a document boundary.
    digits = "".join(map(str, range(1000, 1200)))
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"<{digits[200:300]}>",
        digits[400:460],
        digits[460:520],
    ]
    return [*texts, generate_text(80, 40) * 5]


@pytest.mark.parametrize("batches, length", [(1, 100), (5, 100), (3, 24)])
def test_matches_brute_force(spark, batches, length):
    texts = make_edge_case_texts()
    result_df = remove_repeats(create_documents_df(spark, texts), length, batches)
    assert_same_rows(summary(result_df), brute_force_repeated_passages(texts, length))


def test_matches_brute_force_with_skewed_anchors_and_long_documents(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    long_text = generate_text(90, 45_000)
    boundary = suffix_index.SEGMENT_BYTES
    assert len(long_text) > boundary + 500
    texts = [
        *make_edge_case_texts(),
        long_text,
        long_text[boundary - 70 : boundary + 70],
        f"{long_text[5:]} {long_text[:400]}",
    ]
    assert_same_rows(
        summary(remove_repeats(create_documents_df(spark, texts))),
        brute_force_repeated_passages(texts),
    )


def test_levels_are_sorted_and_merge_at_equal_height(spark, monkeypatch):
    heights = []
    merge_input_counts = []
    original_merge_scan = suffix_index._merge_scan

    def merge_scan_spy(arrays, height):
        merge_input_counts.append(len(arrays))
        return original_merge_scan(arrays, height)

    monkeypatch.setattr(suffix_index, "_merge_scan", merge_scan_spy)
    with SuffixIndex(spark, 100, capacity=0) as index:
        for batch in range(6):
            index.add(create_df(spark, [(batch, generate_text(batch % 5, 400))]))
            heights.append([level.height for level in index.levels])
        assert {row.doc_id for row in index.matches().collect()} == {0, 5}
        for row in index.levels[0].rows.collect():
            prefixes = np.frombuffer(row.entries, suffix_index.ENTRY_DTYPE)[
                "prefix"
            ].tolist()
            assert prefixes == sorted(set(prefixes))
    assert heights == [[0], [1], [1, 0], [2], [2, 0], [2, 1]]
    assert merge_input_counts == [1, 2, 1, 3, 1, 2, 2]


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 30)
    rows = [(1 << 60, text), (-4, text), (-4, text), (None, text)]
    result_df = remove_repeats(
        with_conflicting_columns(create_df(spark, rows)), batches=2
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "string(kept)", "bytes"),
        [(1 << 60, "", "mine"), (-4, text, "mine"), (None, text, "mine")],
    )


def test_handles_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
