"""Texts as numpy arrays, for operators that work through Arrow batches inside a task."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096
SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that map word delimiters to spaces.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_WORDS_TABLE = WHITESPACE_TABLE.lower()
LOWERCASE_LETTERS_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else SPACE
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous byte buffer. Text i is `data[bounds[i] : bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def cut(self, split_before: np.ndarray) -> "Texts":
        """Split the buffer at text starts and wherever `split_before` is true. No part is empty."""
        is_boundary = np.append(split_before, True)
        is_boundary[self.bounds] = True
        return Texts(self.data, np.flatnonzero(is_boundary))

    def within(self, start: int, end: int) -> "Texts":
        """Clip each text to the buffer's byte range [start, end)."""
        return Texts(self.data[start:end], self.bounds.clip(start, end) - start)

    def chunks(
        self, target_bytes: int = CHUNK_BYTES, rows: int = CHUNK_ROWS
    ) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, chunk) pairs of about `target_bytes` each, without splitting a text."""
        start = 0
        while start < len(self):
            end_by_size = (
                np.searchsorted(self.bounds, self.bounds[start] + target_bytes, "right")
                - 1
            )
            end = min(max(end_by_size, start + 1), start + rows)
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = end

    def words(self, translation_table: bytes) -> "Words":
        """Tokenise the texts by applying `translation_table` and splitting on spaces."""
        data = np.frombuffer(self.data.tobytes().translate(translation_table), np.uint8)
        in_word = np.concatenate([[False], data != SPACE, [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        return Words(data, starts, ends - starts, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word offsets and lengths in `data`. Text i has words `bounds[i]` up to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        return Texts(
            self.data[self.data != SPACE], group_offsets(self.lengths)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)

        def load_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

        seeds = self.lengths.astype(np.uint64) * GOLDEN_RATIO
        hashes = mix64(load_blocks(self.starts, self.lengths) + seeds)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            tail_counts = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, tail_counts)
            offsets = 8 * (positions_in_group(tail_counts) + 1)
            tail_hashes = mix64(
                load_blocks(
                    self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
                )
            )
            tail_hashes = mix64(tail_hashes + offsets.astype(np.uint64) * GOLDEN_RATIO)
            hashes[long_words] += np.add.reduceat(
                tail_hashes, group_offsets(tail_counts)[:-1]
            )
        return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position in its group, for consecutive groups of the given sizes."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of `values`."""
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)
