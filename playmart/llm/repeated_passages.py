"""Exact substring deduplication: remove passages that occur earlier in the corpus.

Documents are added to a `SuffixIndex` in batches. The candidate matches it reports are then
compared byte for byte to determine which windows duplicate an earlier one.

Repeated text compresses so well that a checkpoint's size on disk is a poor estimate of its size in
memory. Checkpoints that grow with the text therefore use sort-merge joins and are never broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import Texts, group_indices, positions_in_group
from playmart.llm.frames import (
    CheckpointStore,
    join_results,
    broadcast_if_small,
    materialise,
    deduplicate_by_id,
    with_struct_fields,
)
from playmart.llm.suffix_index import SEGMENT_BYTES, SuffixIndex, split_into_segments
from playmart.operators.joins import hot_keys, skew_join

GROUP_BYTES = 1 << 24
SPAN_SCHEMA = "doc_id long, start int, end int"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeats(
    documents: DataFrame, length: int = 100, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one.
    Substrings are matched against the original input, may overlap, and never cross documents.
    `batches` only controls how many batches are used to build the index.

    Adds `spans`, the maximal removed byte ranges (end-exclusive), and `kept`, the remaining UTF-8
    bytes, replacing existing columns with those names. Null text is treated as empty. Rows that
    share a `doc_id` are deduplicated, keeping the maximum text. Rows with a null id cannot be
    ordered, so they are neither modified nor matched. Very long texts are indexed in overlapping
    segments. Empty input produces empty output.
    """
    documents = deduplicate_by_id(documents)
    corpus_stats = documents.agg(
        F.sum(F.octet_length("text")),
        F.percentile_approx("doc_id", [i / batches for i in range(batches)]),
    )
    total_bytes, id_quantiles = corpus_stats.first()
    batch_starts = [None, *sorted(set((id_quantiles or [])[1:]))]
    with CheckpointStore(documents.sparkSession) as checkpoints:
        with SuffixIndex(documents.sparkSession, length, total_bytes or 0) as index:
            for start, end in zip(batch_starts, [*batch_starts[1:], None]):
                index.add(_filter_id_range(documents, start, end))
            matches = checkpoints.store(_group_by_segment(index.matches()))
        passages = checkpoints.store(_pieces(matches, documents, length))
        spans = find_repeated_spans(passages, length, checkpoints).groupBy("doc_id")
        spans = materialise(
            spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
    with_spans = join_results(
        documents, spans.hint("merge"), {"doc_id": F.col("doc_id")}
    )
    remove_spans = F.arrow_udf(
        _cut, "spans array<struct<start: int, end: int>>, kept binary"
    )
    return with_struct_fields(
        with_spans, remove_spans(F.col("text").cast("binary"), F.sort_array("spans"))
    )


def _filter_id_range(
    documents: DataFrame, start: int | None, end: int | None
) -> DataFrame:
    if start is not None:
        documents = documents.filter(F.col("doc_id") >= start)
    return documents if end is None else documents.filter(F.col("doc_id") < end)


def _group_by_segment(matches: DataFrame) -> DataFrame:
    segment_start = F.col("start") - F.col("start") % SEGMENT_BYTES
    runs = F.collect_set(F.struct("start", "windows", "anchor"))
    return matches.groupBy("doc_id", segment_start.alias("base")).agg(
        F.sort_array(runs).alias("runs")
    )


def _pieces(matches: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Extract the candidate passages: the `bytes` covered by each matched run of windows."""
    runs = split_into_segments(documents, length).join(
        matches.hint("merge"), ["doc_id", "base"]
    )
    runs = runs.select("doc_id", "base", "bytes", F.inline("runs"))
    start_in_segment = F.col("start") - F.col("base") + 1
    passage_bytes = F.substring(
        "bytes", start_in_segment, F.col("windows") + length - 1
    )
    return runs.select(
        "doc_id", "start", "windows", "anchor", passage_bytes.alias("bytes")
    )


def find_repeated_spans(
    passages: DataFrame, length: int, steps: CheckpointStore
) -> DataFrame:
    """Return the byte ranges, possibly overlapping, covered by duplicate windows in `passages`.

    Identical windows share an anchor, so passages are bucketed by anchor and compared per bucket.
    Passages of a hot anchor that would overflow a bucket use a distributed aggregation instead.
    """
    windows_per_bucket = GROUP_BYTES // length
    hot_anchors = passages.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    hot_anchors = steps.store(
        hot_anchors.filter(F.col("windows") > windows_per_bucket).select("anchor")
    )
    hot_anchor_lookup = broadcast_if_small(hot_anchors)
    n_buckets = math.ceil(
        (passages.agg(F.sum("windows")).first()[0] or 1) / windows_per_bucket
    )
    spans = steps.store(
        passages.join(hot_anchor_lookup, "anchor", "left_anti")
        .select(
            "doc_id",
            "start",
            "bytes",
            F.pmod("anchor", F.lit(n_buckets)).alias("group"),
        )
        .groupBy("group")
        .applyInArrow(
            lambda bucket: _duplicate_window_spans(bucket, length), SPAN_SCHEMA
        )
    )
    if hot_anchors.isEmpty():
        return spans
    hot_passages = steps.store(passages.join(hot_anchor_lookup, "anchor", "left_semi"))
    distinct_passages, duplicate_spans = _split_exact_duplicates(hot_passages, steps)
    offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
    windows = distinct_passages.withColumn("offset", offset).select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("bytes", F.col("offset") + 1, length).alias("bytes"),
    )
    return spans.union(duplicate_spans).union(
        _split_exact_duplicates(windows, steps)[1]
    )


def _split_exact_duplicates(
    passages: DataFrame, steps: CheckpointStore
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct passage, and the spans of its duplicates."""
    position = F.struct("doc_id", "start")
    earliest = steps.store(
        passages.groupBy("bytes").agg(F.min(position).alias("first"))
    )
    joined = skew_join(
        passages, earliest.hint("merge"), ["bytes"], hot=hot_keys(passages, ["bytes"])
    )
    duplicates = joined.filter(position != F.col("first"))
    spans = duplicates.select(
        "doc_id", "start", (F.col("start") + F.length("bytes")).alias("end")
    )
    return earliest.select("first.*", "bytes"), steps.store(spans)


def _duplicate_window_spans(passages: pa.Table, length: int) -> pa.Table:
    """Return the spans of consecutive windows that duplicate an earlier window in `passages`."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = Texts.of(passages["bytes"])
    window_counts = np.diff(texts.bounds) - length + 1
    row_idx = group_indices(window_counts)
    offset = positions_in_group(window_counts)
    windows = pa.py_buffer(
        sliding_window_view(texts.data, length)[texts.bounds[row_idx] + offset]
    )
    windows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(length), len(row_idx), [None, windows]
    )
    # Dictionary codes are assigned in order of first appearance.
    codes = windows.dictionary_encode().indices.to_numpy()
    is_duplicate = np.concatenate(
        [[False], codes[1:] <= np.maximum.accumulate(codes)[:-1]]
    )
    extends_span = np.concatenate(
        [[False], is_duplicate[1:] & is_duplicate[:-1] & (offset[1:] > 0), [False]]
    )
    starts = (passages["start"].to_numpy()[row_idx] + offset).astype(np.int32)
    is_span_start = is_duplicate & ~extends_span[:-1]
    is_span_end = is_duplicate & ~extends_span[1:]
    return pa.table(
        {
            "doc_id": passages["doc_id"].to_numpy()[row_idx[is_span_start]],
            "start": starts[is_span_start],
            "end": starts[is_span_end] + np.int32(length),
        }
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans and concatenate the bytes outside them."""
    merged_spans, remaining_texts = [], []
    for text, text_spans in zip(texts, spans):
        text = text.as_py() or b""
        if not text_spans.is_valid:
            merged_spans.append([])
            remaining_texts.append(text)
            continue
        starts, ends = (
            text_spans.values.field(name).to_numpy() for name in ("start", "end")
        )
        has_gap = starts[1:] > ends[:-1]
        starts = [int(starts[0]), *starts[1:][has_gap].tolist()]
        ends = [*ends[:-1][has_gap].tolist(), int(ends[-1])]
        merged_spans.append(list(zip(starts, ends)))
        remaining_texts.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    columns = [
        pa.array(merged_spans, SPANS_ARROW_TYPE),
        pa.array(remaining_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
