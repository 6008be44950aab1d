"""Count frequent phrases using only the highest-order n-grams (top-order marginalisation).

Each word starts one window: the word and its lead columns, padded at the end of its text segment.
Only these windows are counted. A shorter phrase's count is the sum over windows with that prefix,
so one ROLLUP over the columns gives the counts for every phrase length and the total word count.

Most windows occur once, and the ROLLUP would expand each into one row per length. To reduce this,
windows are sharded by prefix and pre-aggregated: a rare window has its last word replaced with
padding and is merged with identical windows. Counts of frequent prefixes are unaffected. If a common
prefix would skew a shard, its windows are partitioned by one more word, and arbitrarily as a last resort.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    GOLDEN_RATIO,
    Texts,
    to_list_array,
    mix64,
    positions_in_group,
)
from playmart.llm.frames import materialise
from playmart.operators.joins import get_shuffle_partitions

UNDETERMINED_LANGUAGE = "und"
# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Performance tuning only: these control how windows are partitioned and do not affect the counts.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 6 << 20
MAX_SHARDS = 1 << 23
CROWDING = 3
SAMPLE_FRACTION = 0.02

_PAD = 0
_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_LOWERCASE_WORDS_TABLE = bytes.maketrans(
    b"\t" + PHRASE_DELIMITERS, b" " * (1 + len(PHRASE_DELIMITERS))
).lower()


@dataclass(frozen=True)
class _Windows:
    """Distinct windows and their `counts`. Each row of `codes` is a window of `vocabulary` indices."""

    language: str
    vocabulary: pa.Array
    word_hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def homes(self, shards: int) -> Iterator[np.ndarray]:
        """Yield each window's candidate shard for each prefix length, shortest first.

        Each length has its own range of shard ids, so `shard // shards` is the prefix length minus one.
        """
        prefix_hashes = np.zeros(len(self.codes), np.uint64)
        for position, column in enumerate(self.codes.T):
            prefix_hashes = mix64(
                prefix_hashes * GOLDEN_RATIO + self.word_hashes[column]
            )
            yield (prefix_hashes % np.uint64(shards)).astype(
                np.int64
            ) + position * shards


def count_phrases(
    documents: DataFrame, longest: int = 4, least_count: int = 30
) -> DataFrame:
    """Return `lang`, `words` and `count` for each frequent phrase of up to `longest` words.

    Texts are split into segments on `PHRASE_DELIMITERS`, then into words on spaces and tabs, with
    A-Z lowercased. Occurrences may overlap. Each language with at least one word also gets a row
    for the empty phrase, which holds its total word count.

    A null `lang` defaults to `und`, and a null text has no words. Rows are not deduplicated. Very
    long texts are processed in blocks, even if they contain no delimiters. Other columns are
    ignored, and empty input returns an empty result.
    """
    if longest < 1 or least_count < 1:
        raise ValueError("longest and least_count must be positive")
    language = F.coalesce(
        F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE)
    ).alias("lang")
    windows = _window_counts(documents.select(language, "text"), longest, least_count)
    word_cols = _word_columns(longest)
    words = F.array_compact(F.array(*word_cols))
    prefix_counts = windows.rollup("lang", *word_cols).agg(
        F.sum("count").alias("count"),
        (longest - F.bit_count(F.grouping_id())).alias("length"),
    )
    # Prefixes that include padding are not valid phrases.
    phrases = prefix_counts.filter(F.size(words) == F.col("length"))
    frequent_phrases = phrases.filter(
        (F.col("count") >= least_count) | (F.col("length") == 0)
    )
    return materialise(frequent_phrases.select("lang", words.alias("words"), "count"))


def _window_counts(texts: DataFrame, longest: int, least_count: int) -> DataFrame:
    """Count padded windows, truncating trailing words that no frequent phrase needs."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(
        max(math.ceil(total_bytes / SHARD_BYTES), get_shuffle_partitions(texts)),
        MAX_SHARDS,
    )
    sample = texts.sample(
        min(max(SAMPLE_FRACTION, BLOCK_BYTES / max(total_bytes, 1)), 1.0), seed=0
    )
    skew_mask = texts.sparkSession.sparkContext.broadcast(
        _detect_skewed_shards(sample, longest, shards)
    )
    word_cols = _word_columns(longest)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fallback_shard = longest * shards + TaskContext.get().partitionId() % shards
        for windows in _count_block_windows(batches, longest):
            shard = np.full(len(windows.codes), fallback_shard)
            for candidate_shard in windows.homes(shards):
                shard = np.where(
                    skew_mask.value[candidate_shard],
                    shard,
                    np.minimum(shard, candidate_shard),
                )
            yield _pack_by_shard(windows, shard)

    def aggregate_shard(key: tuple, packed_rows: pa.Table) -> pa.Table:
        language, shard = key
        vocabulary, codes = _dictionary_encode(
            pc.list_flatten(pc.split_pattern(packed_rows["words"], " "))
        )
        windows = dict(zip(word_cols, codes.reshape(-1, longest).T))
        windows["count"] = pc.list_flatten(packed_rows["counts"]).to_numpy()
        truncated = _truncate_rare_windows(
            pa.table(windows), shard.as_py() // shards, least_count
        )
        decoded_words = [
            vocabulary.take(truncated[name]).cast(pa.binary()) for name in word_cols
        ]
        columns = [
            pa.repeat(language, len(truncated)),
            *decoded_words,
            truncated["count"],
        ]
        return pa.table(columns, ["lang", *word_cols, "count"])

    return (
        texts.mapInArrow(
            assign_shards, "lang string, shard long, words binary, counts array<int>"
        )
        .groupBy("lang", "shard")
        .applyInArrow(
            aggregate_shard,
            f"lang string, {' binary, '.join(word_cols)} binary, count long",
        )
        .withColumns({name: F.col(name).cast("string") for name in word_cols})
        .replace("", None, word_cols)
    )


def _detect_skewed_shards(sample: DataFrame, longest: int, shards: int) -> np.ndarray:
    """Return a mask of shards with over `CROWDING` times the mean load. `MAX_SHARDS` bounds its size."""

    def count_shard_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in _count_block_windows(batches, longest):
            for candidate_shard in windows.homes(shards):
                yield pa.record_batch(
                    list(np.unique(candidate_shard, return_counts=True)),
                    ["shard", "load"],
                )

    shard_loads = (
        sample.mapInArrow(count_shard_loads, "shard long, load long")
        .groupBy("shard")
        .sum("load")
    )
    shard, load = (column.to_numpy() for column in shard_loads.toArrow().columns)
    skew_mask = np.zeros(longest * shards, bool)
    skew_mask[shard] = load > CROWDING * load.sum() / len(skew_mask)
    return skew_mask


def _count_block_windows(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[_Windows]:
    """Yield partial window counts for each single-language block of text."""
    word_cols = _word_columns(longest)
    for language, segments, owned_bytes in _split_into_blocks(batches, longest):
        words = segments.words(_LOWERCASE_WORDS_TABLE)
        if not (num_windows := np.searchsorted(words.starts, owned_bytes)):
            continue
        vocabulary, codes = _dictionary_encode(words.to_arrow())
        word_hashes = np.zeros(len(vocabulary), np.uint64)
        word_hashes[codes] = words.hashes()
        words_remaining = np.repeat(
            words.per_text, words.per_text
        ) - positions_in_group(words.per_text)
        leads = [
            np.where(words_remaining > offset, np.roll(codes, -offset), _PAD)
            for offset in range(longest)
        ]
        grouped = (
            pa.table(leads, word_cols)
            .slice(0, num_windows)
            .group_by(word_cols, use_threads=False)
        )
        grouped = grouped.aggregate([([], "count_all")])
        window_codes = np.column_stack([grouped[name].to_numpy() for name in word_cols])
        yield _Windows(
            language,
            vocabulary,
            word_hashes,
            window_codes,
            grouped["count_all"].to_numpy(),
        )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[tuple[str, Texts, int]]:
    """Yield blocks of about `BLOCK_BYTES` as (language, segments, byte count excluding overlap).

    Longer segments are split at word boundaries. Each part overlaps the next to complete its last windows.
    """
    tail_pattern = re.compile(rb"([^ \t]*)(?:[ \t]+[^ \t]*){0,%d}" % (longest - 1))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            segments = texts.cut(_IS_DELIMITER[texts.data])
            for _, block in segments.chunks(BLOCK_BYTES, rows=len(segments)):
                start = 0
                while start < len(block.data):
                    tail = tail_pattern.match(block.data, start + BLOCK_BYTES)
                    yield language.as_py(), block.within(start, tail.end()), tail.end(
                        1
                    ) - start
                    start = tail.end(1)


def _dictionary_encode(
    words: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return a vocabulary and each word's code. Code 0 is the empty string, used for padding."""
    chunks = words.chunks if isinstance(words, pa.ChunkedArray) else [words]
    encoded = pa.concat_arrays(
        [pa.array([b""], words.type), *chunks]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _pack_by_shard(windows: _Windows, shard: np.ndarray) -> pa.RecordBatch:
    """Pack windows into one row per non-empty shard, so there are never more rows than windows."""
    order = np.argsort(shard * len(windows.vocabulary) + windows.codes[:, 0])
    shard_ids, sizes = np.unique(shard, return_counts=True)
    words = windows.vocabulary.cast(pa.binary()).take(windows.codes[order].ravel())
    return pa.record_batch(
        {
            "lang": pa.repeat(windows.language, len(shard_ids)),
            "shard": shard_ids,
            "words": pc.binary_join(
                to_list_array(words, sizes * windows.codes.shape[1]), b" "
            ),
            "counts": to_list_array(windows.counts[order].astype(np.int32), sizes),
        }
    )


def _truncate_rare_windows(
    windows: pa.Table, min_length: int, least_count: int
) -> pa.Table:
    """Sum the counts of identical windows and repeatedly truncate rare ones, down to `min_length` words.

    The table must contain every window that shares a prefix longer than `min_length` with any of its
    rows. A prefix of a retained window is flagged as `needed` and kept regardless of its own count.
    """
    *word_cols, _ = windows.column_names
    windows = windows.append_column("needed", pa.repeat(False, len(windows)))
    retained = []
    for length in range(len(word_cols), min_length - 1, -1):
        prefix_cols = word_cols[:length]
        grouped = windows.group_by(prefix_cols, use_threads=False)
        grouped = grouped.aggregate([("count", "sum"), ("needed", "any")])
        windows = grouped.select(prefix_cols).append_column(
            "count", grouped["count_sum"]
        )
        if length == min_length:
            break
        is_frequent = pc.or_(
            pc.greater_equal(windows["count"], least_count), grouped["needed_any"]
        )
        keep_mask = pc.and_(is_frequent, pc.not_equal(windows[prefix_cols[-1]], _PAD))
        retained.append(windows.filter(keep_mask))
        windows = windows.select(prefix_cols[:-1]).append_column("needed", keep_mask)
        windows = windows.append_column(
            "count", pc.if_else(keep_mask, 0, grouped["count_sum"])
        )
    return pa.concat_tables([*retained, windows], promote_options="default")


def _word_columns(longest: int) -> list[str]:
    return [f"word_{position}" for position in range(1, longest + 1)]
