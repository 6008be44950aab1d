"""SentencePiece text normalisation that tracks the source offset of each output byte.

Text is consumed in units: the longest prefix found in the model's compiled character map, or a
single character if none matches. Every output byte is aligned with its unit's first source byte.
Each step is vectorised over all texts in a chunk.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import SPACE, Texts, positions_in_group

# The marker that represents a space in SentencePiece tokens: U+2581.
SPACE_MARK = "▁"
_MARK_BYTES = np.frombuffer(SPACE_MARK.encode(), np.uint8)
_LONE_SPACE = rb"(?<! )(?<!%b) (?! |%b)(?=.)" % ((SPACE_MARK.encode(),) * 2)
_NON_SPACE_CHAR = rb"(?!%b)[^ \x80-\xbf][\x80-\xbf]*" % SPACE_MARK.encode()
_SPLIT_BOUNDARY = re.compile(
    rb"%b|(?P<left>%b)(?=(?P<right>%b))"
    % (_LONE_SPACE, _NON_SPACE_CHAR, _NON_SPACE_CHAR)
)


@dataclass(frozen=True)
class Aligned:
    """Normalised `texts`, with the source offset of each byte in `origins`."""

    texts: Texts
    origins: np.ndarray

    def without(self, drop_mask: np.ndarray) -> "Aligned":
        bounds = self.texts.bounds - np.searchsorted(
            np.flatnonzero(drop_mask), self.texts.bounds
        )
        return Aligned(
            Texts(self.texts.data[~drop_mask], bounds), self.origins[~drop_mask]
        )


@dataclass(frozen=True)
class CharacterMap:
    """A double-array trie over source bytes, whose leaves point into null-terminated `replacements`."""

    units: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, compiled: bytes) -> "CharacterMap":
        """Parse a four-byte trie size, the trie and the replacements. Empty input gives an empty map."""
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        return cls(units, np.frombuffer(compiled[trie_end:], np.uint8))

    def longest_prefixes(self, texts: Texts, starts: np.ndarray) -> np.ndarray:
        """Return each start's longest match length (0 if none), replacement offset and replacement size."""
        match_lengths, leaves = np.zeros((2, len(starts)), np.int64)
        if not len(self.units):
            return np.stack([match_lengths] * 3)
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        active, depth = np.arange(len(starts)), 0
        nodes = np.full(len(starts), _child_offset(self.units[0]))
        # A trie unit stores its label in bits 0-7 and 31. Bit 8 marks the end of a key.
        while len(active):
            labels = texts.data[starts[active] + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self.units[nodes] & 0x800000FF == labels
            active = active[has_transition]
            units = self.units[nodes[has_transition]]
            nodes = nodes[has_transition] ^ _child_offset(units)
            has_leaf = units & 0x100 != 0
            match_lengths[active[has_leaf]] = depth
            leaves[active[has_leaf]] = self.units[nodes[has_leaf]] & 0x7FFFFFFF
            has_more = starts[active] + depth < text_ends[active]
            active, nodes = active[has_more], nodes[has_more]
        terminators = np.flatnonzero(self.replacements == 0)
        return np.stack(
            [
                match_lengths,
                leaves,
                terminators[np.searchsorted(terminators, leaves)] - leaves,
            ]
        )


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation rules. `symbols` are user-defined pieces, which are left unchanged."""

    characters: CharacterMap
    symbols: tuple[bytes, ...]
    adds_prefix: bool
    removes_extra_spaces: bool

    def apply(self, source: Texts) -> tuple[Aligned, np.ndarray]:
        """Return the normalised texts and the end offset of each in the source data."""
        aligned, is_blank = self._replaced(source)
        starts = source.bounds[:-1]
        ends = source.bounds[1:]
        if self.removes_extra_spaces:
            aligned = _collapse_spaces(aligned)
            non_blank_offsets = np.flatnonzero(np.append(~is_blank, True))
            starts = non_blank_offsets[np.searchsorted(non_blank_offsets, starts)]
        if self.adds_prefix:
            aligned = _add_leading_space(aligned, starts < ends, starts)
        aligned = _escape_spaces(aligned)
        if self.removes_extra_spaces:
            return _strip_trailing_marks(aligned, ends)
        return aligned, ends

    def seams(
        self, text: Texts, min_distance: int, can_split: Callable[[bytes], bool]
    ) -> Iterator[int]:
        """Yield split offsets in one text, at least `min_distance` apart, that no rule spans.

        Each lies between two non-space characters that the map leaves unchanged. Either a single
        space separates them, or they are adjacent and `can_split` accepts the pair.
        """

        def find_next_boundary(start: int) -> re.Match | None:
            candidates = _SPLIT_BOUNDARY.finditer(text.data, start)
            return next(
                (
                    m
                    for m in candidates
                    if not m["left"] or can_split(b"".join(m.groups()))
                ),
                None,
            )

        scanned = match_end = 0
        while not self.symbols and (
            boundary := find_next_boundary(scanned + min_distance)
        ):
            starts = np.arange(scanned, boundary.end() + 1)
            match_lengths = self.characters.longest_prefixes(text, starts)[0]
            scanned = boundary.end() + 1
            match_end = (starts + match_lengths)[match_lengths > 0].max(
                initial=match_end
            )
            if match_end < (
                offset := boundary.end() if boundary["left"] else boundary.start()
            ):
                yield offset

    def _replaced(self, source: Texts) -> tuple[Aligned, np.ndarray]:
        """Return the replaced texts and a mask of the source bytes whose unit maps to a single space."""
        data = source.data
        is_char_start = data & 0xC0 != 0x80
        origins = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        is_blank = data == SPACE
        if not (len(self.characters.units) or self.symbols):
            return Aligned(source, origins), is_blank

        buffer = np.concatenate([data, self.characters.replacements])
        match_starts, match_lengths, repl_offsets, repl_sizes = self._matches(
            source, np.flatnonzero(is_char_start)
        )
        consumed = np.repeat(match_starts, match_lengths) + positions_in_group(
            match_lengths
        )
        is_blank[consumed] = np.repeat(
            (repl_sizes == 1) & (buffer[repl_offsets] == SPACE), match_lengths
        )
        output_sizes = np.ones(len(data), np.int64)
        buffer_offsets = np.arange(len(data))
        output_sizes[consumed] = 0
        output_sizes[match_starts], buffer_offsets[match_starts] = (
            repl_sizes,
            repl_offsets,
        )
        origins = np.repeat(origins, output_sizes)
        replaced = buffer[
            np.repeat(buffer_offsets, output_sizes) + positions_in_group(output_sizes)
        ]
        return (
            Aligned(Texts(replaced, np.searchsorted(origins, source.bounds)), origins),
            is_blank,
        )

    def _matches(self, source: Texts, starts: np.ndarray) -> np.ndarray:
        """Return the start, length, replacement offset and replacement size of each left-to-right match.

        Replacement offsets index the source data concatenated with the character map's replacements.
        """
        candidates = self.characters.longest_prefixes(source, starts)
        candidates[1] += len(source.data)
        if self.symbols:
            longest_first = sorted(self.symbols, key=len, reverse=True)
            pattern = re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))
            for start, end in zip(source.bounds, source.bounds[1:]):
                for symbol in pattern.finditer(source.data, start, end):
                    size = len(symbol[1])
                    candidates[:, np.searchsorted(starts, symbol.start())] = (
                        size,
                        symbol.start(),
                        size,
                    )
        matches = np.vstack([starts, candidates])[:, candidates[0] > 0]
        match_starts = matches[0]
        match_ends = matches[0] + matches[1]
        keep_mask = np.ones(len(match_starts), bool)
        # Only a multi-character match can overlap the start of another match.
        for index in np.flatnonzero(match_ends[:-1] > match_starts[1:]):
            if keep_mask[index]:
                keep_mask[
                    index + 1 : np.searchsorted(match_starts, match_ends[index])
                ] = False
        return matches[:, keep_mask]


def space_mark_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are part of a `SPACE_MARK`."""
    starts = np.flatnonzero(data[:-2] == _MARK_BYTES[0])
    starts = starts[
        (data[starts + 1] == _MARK_BYTES[1]) & (data[starts + 2] == _MARK_BYTES[2])
    ]
    mask = np.zeros(len(data), bool)
    for offset in range(len(_MARK_BYTES)):
        mask[starts + offset] = True
    return mask


def _child_offset(units: np.ndarray) -> np.ndarray:
    """Decode a trie unit's child offset: bits 10-31, shifted left by eight if bit 9 is set."""
    return units >> 10 << (units >> 6 & 8)


def _collapse_spaces(aligned: Aligned) -> Aligned:
    """Strip leading spaces and collapse each run of spaces to those produced by its first unit."""
    is_space = aligned.texts.data == SPACE
    is_text_start = np.zeros(len(is_space) + 1, bool)
    is_text_start[aligned.texts.bounds] = True
    is_run_start = ~np.roll(is_space, 1) | is_text_start[:-1]
    run_starts = np.maximum.accumulate(np.arange(len(is_space)) * is_run_start)
    return aligned.without(
        is_space
        & (is_text_start[run_starts] | (aligned.origins[run_starts] != aligned.origins))
    )


def _add_leading_space(
    aligned: Aligned, needs_prefix: np.ndarray, origins: np.ndarray
) -> Aligned:
    data = aligned.texts.data
    bounds = aligned.texts.bounds
    insert_offsets = bounds[:-1][needs_prefix]
    texts = Texts(
        np.insert(data, insert_offsets, SPACE),
        bounds + np.append(0, np.cumsum(needs_prefix)),
    )
    return Aligned(
        texts, np.insert(aligned.origins, insert_offsets, origins[needs_prefix])
    )


def _escape_spaces(aligned: Aligned) -> Aligned:
    data = aligned.texts.data
    bounds = aligned.texts.bounds
    is_space = data == SPACE
    extra_bytes = len(_MARK_BYTES) - 1
    escaped = np.frombuffer(
        data.tobytes().replace(b" ", _MARK_BYTES.tobytes()), np.uint8
    )
    texts = Texts(
        escaped,
        bounds + extra_bytes * np.searchsorted(np.flatnonzero(is_space), bounds),
    )
    return Aligned(texts, np.repeat(aligned.origins, 1 + extra_bytes * is_space))


def _strip_trailing_marks(
    aligned: Aligned, ends: np.ndarray
) -> tuple[Aligned, np.ndarray]:
    """Strip trailing space marks and move each text's source end offset to the first one removed."""
    bounds = aligned.texts.bounds
    non_mark_ends = np.flatnonzero(
        np.append(True, ~space_mark_mask(aligned.texts.data))
    )
    trim_offsets = non_mark_ends[
        np.searchsorted(non_mark_ends, bounds[1:], "right") - 1
    ].clip(bounds[:-1])
    ends = np.where(
        trim_offsets < bounds[1:], np.append(aligned.origins, 0)[trim_offsets], ends
    )
    return (
        aligned.without(
            np.arange(bounds[-1]) >= np.repeat(trim_offsets, np.diff(bounds))
        ),
        ends,
    )
