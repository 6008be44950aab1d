"""An incremental index for finding repeated text, built from LSM-style sparse suffix arrays.

A full suffix array is several times the size of its text, so only anchored suffixes are indexed.
A window's anchor (its minimizer) is the position whose next `PREFIX_BYTES` bytes have the smallest
hash. Identical windows have identical anchors, so no repeated window is missed. Adjacent windows
usually share an anchor, so there is about one entry per 40 bytes. Entries are sorted by that prefix
and hash-partitioned on it into shards, so each shard can be scanned and merged independently.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrays import GOLDEN_RATIO, Texts, mix64, sliding_uint64
from playmart.llm.frames import CheckpointStore

PREFIX_BYTES = 24
SEGMENT_BYTES = 1 << 18
SHARD_TEXT_BYTES = 1 << 23
RUN_ENTRIES = 1 << 18
ROW_ENTRIES = 1 << 10

# An anchored suffix and the run of consecutive windows that share it as their anchor.
ENTRY_DTYPE = np.dtype(
    [
        ("prefix", f"S{PREFIX_BYTES}"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<u2"),
    ]
)

# Sentinel `level` values. All other rows hold a slice of a shard's suffix array at that level.
NEW, MATCHED = -1, -2
ROW_SCHEMA = "shard int, level int, part int, entries binary"
MATCH_SCHEMA = "doc_id long, start int, windows int, anchor long"


@dataclass(frozen=True)
class IndexLevel:
    """One index level, holding the merged suffix arrays of 2 ** `height` batches."""

    height: int
    rows: DataFrame
    files: ExitStack


class SuffixIndex:
    """Finds candidate duplicate windows of `length` bytes across all added batches.

    `capacity` is the estimated total text size in bytes and only determines the number of shards.
    The index is kept in shared scratch storage until its `with` block exits.
    """

    def __init__(self, spark: SparkSession, length: int, capacity: int):
        if not PREFIX_BYTES <= length < 1 << 16:
            raise ValueError(
                f"The length of a match must be from {PREFIX_BYTES} to 65535 bytes"
            )
        self.spark = spark
        self.length = length
        self.shards = max(math.ceil(capacity / SHARD_TEXT_BYTES), 8)
        self.levels: list[IndexLevel] = []
        self._steps = CheckpointStore(spark)
        self._matches: list[DataFrame] = []

    def add(self, documents: DataFrame) -> None:
        """Sort a batch's suffixes and merge equal-sized levels in turn, recording any matches.

        Levels behave like the digits of a binary counter: after n batches there are at most
        log2(n) + 1 of them, and no entry has been shuffled and merged more often than that. The
        batch is compared with larger levels when it merges with them, or when `matches` is called.
        """
        length, shards = self.length, self.shards
        heights = [level.height for level in self.levels]
        height = min(set(range(len(heights) + 1)) - set(heights))
        runs = split_into_segments(documents, length).mapInArrow(
            lambda batches: _build_sorted_runs(batches, length, shards), ROW_SCHEMA
        )
        levels_to_merge = [level.rows for level in self.levels if level.height < height]
        scanned = _merge_scan([runs, *levels_to_merge], height)
        with ExitStack() as stack:
            checkpoint = stack.enter_context(CheckpointStore(self.spark)).store(scanned)
            self._matches.append(self._steps.store(_extract_matches(checkpoint)))
            merged = IndexLevel(
                height, checkpoint.filter(F.col("level") == height), stack.pop_all()
            )
        for level in self.levels:
            if level.height < height:
                level.files.close()
        self.levels = [level for level in self.levels if level.height > height] + [
            merged
        ]

    def matches(self) -> DataFrame:
        """Return the runs of windows (byte offset `start`, count `windows`) whose `anchor` repeats.

        Every occurrence of a repeated window, including the first, is covered by a run. A run may
        appear more than once. Levels that are not yet merged are scanned against each other.
        """
        all_matches = list(self._matches)
        if len(self.levels) > 1:
            scanned = _merge_scan([level.rows for level in self.levels], height=None)
            all_matches.append(self._steps.store(_extract_matches(scanned)))
        return reduce(DataFrame.union, all_matches)

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *exc_info) -> None:
        for level in self.levels:
            level.files.close()
        self._steps.__exit__(*exc_info)


def split_into_segments(documents: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping `bytes` segments so each window fits in the one it starts in."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes")
    ).filter(F.col("doc_id").isNotNull() & (F.length("bytes") >= length))
    segment_starts = F.sequence(
        F.lit(0), F.length("bytes") - length, F.lit(SEGMENT_BYTES)
    )
    segment = F.substring("bytes", F.col("base") + 1, SEGMENT_BYTES + length - 1)
    return texts.withColumn("base", F.explode(segment_starts)).withColumn(
        "bytes", segment
    )


def _anchored_suffixes(
    texts: Texts, doc_ids: np.ndarray, segment_starts: np.ndarray, length: int
):
    uint64_words = sliding_uint64(texts.data)
    n_positions = len(texts.data) - PREFIX_BYTES + 1
    hashes = np.zeros(n_positions, np.uint64)
    for offset in range(0, PREFIX_BYTES, 8):
        hashes += uint64_words[offset : offset + n_positions]
        hashes *= GOLDEN_RATIO
    # Pack the position into the low 32 bits so the minimum picks the leftmost smallest hash.
    minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        n_positions, dtype=np.uint64
    )
    width, covered = length - PREFIX_BYTES + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    start_limits = texts.bounds[1:] - length + 1
    is_boundary = np.concatenate([[True], minima[1:] != minima[:-1], [True]])
    is_boundary[texts.bounds[:-1]] = is_boundary[start_limits] = True
    run_bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(texts.bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] < start_limits[text_idx]
    starts = run_bounds[:-1][in_bounds]
    text_idx = text_idx[in_bounds]

    entries = np.empty(len(starts), ENTRY_DTYPE)
    prefixes = np.ndarray(
        n_positions, f"S{PREFIX_BYTES}", np.ascontiguousarray(texts.data), strides=(1,)
    )
    entries["prefix"] = prefixes[minima[starts].astype(np.uint32)]
    entries["doc_id"] = doc_ids[text_idx]
    entries["start"] = starts - texts.bounds[text_idx] + segment_starts[text_idx]
    entries["windows"] = np.diff(run_bounds)[in_bounds]
    return entries


def _build_suffix_array(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted and deduplicated by prefix, and all those whose prefix repeats."""
    entries = entries[np.argsort(entries["prefix"], kind="stable")]
    is_duplicate = np.zeros(len(entries) + 1, bool)
    is_duplicate[1:-1] = entries["prefix"][1:] == entries["prefix"][:-1]
    return entries[~is_duplicate[:-1]], entries[is_duplicate[:-1] | is_duplicate[1:]]


def _build_sorted_runs(batches: Iterator[pa.RecordBatch], length: int, shards: int):
    """Yield sorted runs for each shard, deduplicated map-side to avoid skew from hot prefixes."""

    def flush_run(pending: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        distinct, matched = _build_suffix_array(np.concatenate(pending))
        yield from _pack_entries(
            NEW, _split_by_shard(distinct, _anchor_hashes(distinct), shards)
        ).to_batches()
        position_hashes = mix64(
            matched["doc_id"].astype(np.uint64) + matched["start"].astype(np.uint64)
        )
        yield from _pack_entries(
            MATCHED, _split_by_shard(matched, position_hashes, shards)
        ).to_batches()

    pending, n_pending = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        segment_starts = batch["base"].to_numpy()
        for rows, texts in Texts.of(batch["bytes"]).chunks(1 << 17):
            pending.append(
                _anchored_suffixes(texts, doc_ids[rows], segment_starts[rows], length)
            )
            n_pending += len(pending[-1])
            if n_pending >= RUN_ENTRIES:
                yield from flush_run(pending)
                pending, n_pending = [], 0
    if pending:
        yield from flush_run(pending)


def _merge_scan(arrays: list[DataFrame], height: int | None) -> DataFrame:
    """Return the matches across a batch and levels, plus the merged level unless `height` is None."""
    by_shard = reduce(DataFrame.union, arrays).groupBy("shard")
    return by_shard.applyInArrow(lambda rows: _scan_and_merge(rows, height), ROW_SCHEMA)


def _extract_matches(scanned: DataFrame) -> DataFrame:
    return scanned.filter(F.col("level") == MATCHED).mapInArrow(
        _decode_matches, MATCH_SCHEMA
    )


def _scan_and_merge(rows: pa.Table, height: int | None) -> pa.Table:
    """Process one shard for `_merge_scan`, merging the batch with each level, smallest first."""
    shard = rows["shard"][0].as_py()
    rows = rows.sort_by([("level", "ascending"), ("part", "ascending")])
    levels = rows["level"].to_numpy()
    arrays = {
        level: _unpack_entries(rows["entries"].filter(levels == level))
        for level in {NEW, MATCHED, *levels.tolist()}
    }
    batch, duplicates = _build_suffix_array(arrays.pop(NEW))
    matched = [arrays.pop(MATCHED), duplicates]
    for _, array in sorted(arrays.items()):
        positions = np.searchsorted(array["prefix"], batch["prefix"])
        is_match = (
            array["prefix"][np.minimum(positions, len(array) - 1)] == batch["prefix"]
        )
        matched += [batch[is_match], array[positions[is_match]]]
        batch = np.insert(array, positions[~is_match], batch[~is_match])
    merged = [] if height is None else [_pack_entries(height, [(shard, batch)])]
    return pa.concat_tables(
        [*merged, _pack_entries(MATCHED, [(shard, np.concatenate(matched))])]
    )


def _decode_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = _unpack_entries(batch["entries"])
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"].copy(),
                "start": entries["start"].copy(),
                "windows": entries["windows"].astype(np.int32),
                "anchor": _anchor_hashes(entries).view(np.int64),
            }
        )


def _anchor_hashes(entries: np.ndarray) -> np.ndarray:
    uint64_words = (
        np.ascontiguousarray(entries["prefix"])
        .view("<u8")
        .reshape(-1, PREFIX_BYTES // 8)
    )
    return reduce(lambda acc, word: mix64(acc + word), uint64_words.T, np.uint64(0))


def _split_by_shard(entries: np.ndarray, hashes: np.ndarray, shards: int):
    shard_ids = (hashes % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, shard_starts = np.unique(shard_ids[order], return_index=True)
    return zip(distinct_shards.tolist(), np.split(entries[order], shard_starts[1:]))


def _pack_entries(level: int, arrays: Iterable[tuple[int, np.ndarray]]) -> pa.Table:
    slices = [
        (shard, offset // ROW_ENTRIES, entries[offset : offset + ROW_ENTRIES].tobytes())
        for shard, entries in arrays
        for offset in range(0, len(entries), ROW_ENTRIES)
    ]
    shards, parts, packed = zip(*slices) if slices else ((), (), ())
    return pa.table(
        {
            "shard": pa.array(shards, pa.int32()),
            "level": pa.array([level] * len(slices), pa.int32()),
            "part": pa.array(parts, pa.int32()),
            "entries": pa.array(packed, pa.binary()),
        }
    )


def _unpack_entries(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), ENTRY_DTYPE)
