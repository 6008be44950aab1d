"""SentencePiece tokenisation with source byte offsets for each token.

Texts are normalised here, keeping an alignment to the source (see `normalisation`). A copy of the
model with normalisation disabled then tokenises each distinct word in a chunk once. Tokens cover
the normalised text contiguously, so their byte lengths give their offsets, which the alignment maps
back to the source. This allows source annotations, such as PII labels, to be mapped to tokens.
"""

import re
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm.arrays import SPACE, Texts, to_list_array, group_offsets
from playmart.llm.frames import with_computed_columns
from playmart.llm.normalisation import (
    SPACE_MARK,
    CharacterMap,
    Normaliser,
    space_mark_mask,
)

CHUNK_BYTES = 2 << 20
MAX_MODEL_BYTES = 64 << 20

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 2, 24, 35
_CHARACTER_MAP, _ADDS_PREFIX, _REMOVES_EXTRA_SPACES, _MARKS_SPACES = 2, 3, 4, 5
# Append to a serialised model to disable its character map, dummy prefix and whitespace removal.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode(
    documents: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = False,
) -> DataFrame:
    """Tokenise `text`, adding the token `ids` and their `starts` and `ends` as UTF-8 byte offsets.

    The ids match the sentencepiece library with sampling disabled. When one source character
    produces several tokens, the last spans it and the others have empty spans, as do BOS and EOS.

    Existing columns with the same names are replaced. Null text is treated as empty. Each row is
    encoded independently, without truncation or a shuffle. Very long texts are processed in chunks
    split at spaces, or between two characters that no token spans. If there is no such split point,
    or the model's tokens can span spaces, a text needs about 50 times its size in memory. Empty
    input produces empty output. The model is read on the driver.
    """
    model = _PieceModel.read(model_path)

    def encode_batch(texts: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, chunk in Texts.of(texts).chunks(CHUNK_BYTES):
            yield rows, model.encode(chunk, add_start, add_end)

    output_schema = "ids array<int>, starts array<int>, ends array<int>"
    return with_computed_columns(documents, "text", encode_batch, output_schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, replacing any existing column with that name.

    Null ids are skipped, a null list decodes to an empty string, and an out-of-range id raises.
    """
    model = _PieceModel.read(model_path)

    def decode_batch(ids: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        rows = (
            row.values.drop_null().to_numpy() if row.is_valid else () for row in ids
        )
        texts = (model.decoder.decode(row) if len(row) else "" for row in rows)
        yield slice(None), [pa.array(texts, pa.string())]

    with_int_ids = encoded.withColumn("ids", F.col("ids").cast("array<int>"))
    return with_computed_columns(with_int_ids, "ids", decode_batch, "decoded string")


class _PieceModel:
    """A SentencePiece model that is sent to executors as bytes and loaded lazily there."""

    def __init__(self, content: bytes):
        self.content = content
        fields = list(_iter_protobuf_fields(content))
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
            _MARKS_SPACES, True
        ):
            raise ValueError(
                "Only models that mark the space before a word are supported"
            )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self.normaliser = Normaliser(
            CharacterMap.parse(normaliser_spec.get(_CHARACTER_MAP, b"")),
            tuple(user_symbols),
            adds_prefix=bool(normaliser_spec.get(_ADDS_PREFIX, True)),
            removes_extra_spaces=bool(normaliser_spec.get(_REMOVES_EXTRA_SPACES, True)),
        )
        # If no piece spans two words, no BPE merge does, so words can be tokenised independently.
        vocab = [piece[_PIECE_TEXT].decode() for piece in pieces]
        spans_words = any(map(re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search, vocab))
        self.by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and SPACE_MARK in vocab
            and not spans_words
        )
        self.spells_unknowns = bool(trainer_spec.get(_BYTE_FALLBACK))

    @classmethod
    def read(cls, path: str) -> "_PieceModel":
        if Path(path).stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(Path(path).read_bytes())

    @cached_property
    def decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def cutter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content + _NO_NORMALISER)

    @cached_property
    def widths(self) -> np.ndarray:
        """The length of each token in normalised bytes, indexed by token id."""
        ids = list(range(len(self.cutter)))
        byte_lengths = [len(piece.encode()) for piece in self.cutter.id_to_piece(ids)]
        return np.where(self.cutter.is_byte(ids), 1, byte_lengths).astype(np.int32)

    @cached_property
    def joined_pairs(self) -> set[bytes]:
        """The character bigrams that occur in any vocabulary piece."""
        pieces = self.cutter.id_to_piece(list(range(len(self.cutter))))
        return {
            "".join(pair).encode() for piece in pieces for pair in zip(piece, piece[1:])
        }

    def may_part(self, bigram: bytes) -> bool:
        """Whether no id can span two characters. Without byte fallback, unknown ones share one."""
        return self.spells_unknowns and bigram not in self.joined_pairs

    def encode(
        self, source: Texts, add_start: bool, add_end: bool
    ) -> list[pa.ListArray]:
        """Return the token ids, start offsets and end offsets for each text."""
        columns, token_counts = self._spans_by_parts(source)
        offsets = group_offsets(token_counts)
        if add_end:
            special_values = [self.cutter.eos_id(), *[np.diff(source.bounds)] * 2]
            columns = [
                np.insert(column, offsets[1:], value)
                for column, value in zip(columns, special_values)
            ]
            token_counts = token_counts + 1
        if add_start:
            offsets, special_values = group_offsets(token_counts)[:-1], [
                self.cutter.bos_id(),
                0,
                0,
            ]
            columns = [
                np.insert(column, offsets, value)
                for column, value in zip(columns, special_values)
            ]
            token_counts = token_counts + 1
        return [to_list_array(column, token_counts) for column in columns]

    def _spans_by_parts(self, source: Texts) -> tuple[list[np.ndarray], np.ndarray]:
        """Run `_spans`, chunking a long text. A dummy prefix replaces any space at a split point."""
        split_points = []
        if self.by_word and len(source) == 1:
            split_points = list(
                self.normaliser.seams(source, CHUNK_BYTES, self.may_part)
            )
        if not split_points:
            return self._spans(source, self.normaliser)
        encoded_chunks = [
            self._spans(source.within(0, split_points[0]), self.normaliser)[0]
        ]
        for split_point, chunk_end in zip(
            split_points, [*split_points[1:], len(source.data)]
        ):
            chunk_start = split_point + int(source.data[split_point] == SPACE)
            normaliser = replace(self.normaliser, adds_prefix=chunk_start > split_point)
            (ids, starts, ends), _ = self._spans(
                source.within(chunk_start, chunk_end), normaliser
            )
            starts[0] = split_point - chunk_start
            encoded_chunks.append([ids, starts + chunk_start, ends + chunk_start])
        columns = [np.concatenate(column) for column in zip(*encoded_chunks)]
        return columns, np.array([len(columns[0])])

    def _spans(
        self, source: Texts, normaliser: Normaliser
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return flat arrays of token ids, starts and ends, and the token count of each text."""
        aligned, text_ends = normaliser.apply(source)
        ids, widths = self._pieces(aligned.texts)
        token_bounds = group_offsets(widths)
        offsets = np.searchsorted(token_bounds, aligned.texts.bounds)
        token_counts = np.diff(offsets)

        starts = aligned.origins[token_bounds[:-1]]
        ends = np.roll(starts, -1)
        ends[offsets[1:][token_counts > 0] - 1] = text_ends[token_counts > 0]
        text_starts = np.repeat(source.bounds[:-1].astype(np.int32), token_counts)
        return [ids, starts - text_starts, ends - text_starts], token_counts

    def _pieces(self, texts: Texts) -> list[np.ndarray]:
        """Tokenise normalised texts into flat arrays of token ids and byte lengths."""
        space_mask = space_mark_mask(texts.data) & self.by_word
        words = (
            texts.cut(space_mask & ~np.roll(space_mask, 1))
            .to_arrow()
            .dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = self.cutter.encode(distinct_words, num_threads=1)
        token_counts = np.fromiter(map(len, encoded_words), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded_words), np.int32)
        widths = self.widths[ids]
        bounds = group_offsets(token_counts)
        # An unknown token takes the byte length of the text it covers.
        unk_positions = np.flatnonzero(ids == self.cutter.unk_id())
        for word_idx in np.unique(np.searchsorted(bounds, unk_positions, "right") - 1):
            pieces = self.cutter.encode_as_pieces(distinct_words[word_idx].decode())
            widths[bounds[word_idx] : bounds[word_idx + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        return [
            pc.list_flatten(
                to_list_array(values, token_counts).take(words.indices)
            ).to_numpy()
            for values in (ids, widths)
        ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
