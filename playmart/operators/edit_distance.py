"""Nearest-match join within a bounded edit distance, without an all-pairs comparison.

Uses the partition filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2012). If two strings are at
most k edits apart and one is split into k + 1 segments, the other contains one segment unchanged at
nearly the same position. Only strings that share such a segment are compared, with no false
negatives.

Thousands of numbered titles can share a segment, producing an oversized block. Removing the shared
segment leaves two matching strings at most k edits apart, so such a block is filtered again on the
remainders. Once those are short, symmetric deletion is used instead: two matching strings become
equal after deleting at most k characters from each. Strings in a block that differ only at the
deleted positions are equally good matches, so each key keeps one of them, and no string is ever
compared with an entire oversized block.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import get_shuffle_partitions, skew_join
from playmart.scratch import Scratch, materialize

SHORT_REMAINDER_LENGTH = 8

_KEY = "_key"
_REST = "_rest"
_DELETED = "_deleted"


def join_nearest_by_edit_distance(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    on: Sequence[str],
    tiebreak_cols: Sequence[str],
    max_edits: int,
    max_block_size: int = 64,
) -> DataFrame:
    """Join each distinct row of `left` to its nearest row of `right` within `max_edits` edits.

    The join keys `on` must match exactly. The distance is returned as `edits`, where an edit
    inserts, deletes or substitutes one code point. Ties are broken by ascending `tiebreak_cols`,
    which are returned and must include `right_text`. Larger distances cost more to search, so each
    is only tried for rows that are still unmatched.
    """
    columns, matches = left.columns, []
    right = right.select(*on, *tiebreak_cols)
    for edits in range(1, max_edits + 1):
        with Scratch(left.sparkSession) as scratch:
            probes = left.withColumns({_KEY: F.xxhash64(*on), _REST: F.col(left_text)})
            indexed = right.withColumns(
                {_KEY: F.xxhash64(*on), _REST: F.col(right_text)}
            )
            verified = (
                _generate_candidate_pairs(
                    probes,
                    indexed,
                    [*on, _KEY],
                    tiebreak_cols,
                    edits,
                    max_block_size,
                    scratch,
                )
                .withColumn("edits", F.levenshtein(left_text, right_text, edits))
                .filter(F.col("edits") >= 0)
            )
            best = verified.groupBy(*columns).agg(
                F.min(F.struct("edits", *tiebreak_cols)).alias("best")
            )
            matches.append(materialize(best.select(*columns, "best.*")))
        if edits < max_edits:
            left = materialize(left.subtract(matches[-1].select(*columns)))
    return reduce(DataFrame.union, matches)


def _generate_candidate_pairs(
    probes: DataFrame,
    indexed: DataFrame,
    keys: list[str],
    tiebreak_cols: Sequence[str],
    max_edits: int,
    max_block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Generate candidate pairs that include the best match for each probe row.

    Each iteration shortens the remainders in the oversized blocks.
    """
    segments = range(max_edits + 1)
    index_specs = [(0, segment, 0) for segment in segments]
    # Some segment has at most one edit per preceding segment and at most one per following segment.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    short_length = max(SHORT_REMAINDER_LENGTH, max_edits)
    num_partitions = get_shuffle_partitions(probes)

    def filter_by_blocks(
        df: DataFrame, blocks: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return skew_join(df, blocks.select(*keys), keys, how)

    pairs = []
    while True:
        probes = _extract_segments(probes, probe_specs, len(segments))
        indexed = _extract_segments(indexed, index_specs, len(segments))
        block_stats = indexed.groupBy(*keys).agg(
            F.count("*").alias("size"), F.max(F.length(_REST)).alias("rest")
        )
        oversized_blocks = scratch.store(
            block_stats.filter(F.col("size") > max_block_size)
        )
        if oversized_blocks.isEmpty():
            pairs.append(skew_join(probes.drop(_REST), indexed.drop(_REST), keys))
            return reduce(DataFrame.unionByName, pairs)
        # These rows are small but expensive downstream, so repartition explicitly and materialize.
        probes = scratch.store(
            probes.repartition(num_partitions, *probes.columns).distinct()
        )
        small_block_rows = filter_by_blocks(indexed, oversized_blocks, "left_anti")
        pairs.append(skew_join(probes.drop(_REST), small_block_rows.drop(_REST), keys))

        probed_blocks = scratch.store(
            oversized_blocks.join(probes.select(*keys).distinct(), keys, "left_semi")
        )
        probes = scratch.store(
            filter_by_blocks(probes, probed_blocks).repartition(
                num_partitions, *probes.columns
            )
        )
        indexed = scratch.store(
            filter_by_blocks(indexed, probed_blocks).repartition(
                num_partitions, *indexed.columns
            )
        )
        short_text_blocks = probed_blocks.filter(F.col("rest") <= short_length)
        if not short_text_blocks.isEmpty():
            probe_variants = _generate_deletion_variants(
                filter_by_blocks(probes, short_text_blocks),
                short_length + max_edits,
                max_edits,
            )
            best = (
                _generate_deletion_variants(
                    filter_by_blocks(indexed, short_text_blocks),
                    short_length,
                    max_edits,
                )
                .groupBy(*keys, _DELETED)
                .agg(F.min(F.struct(*tiebreak_cols)).alias("best"))
                .select(*keys, "best.*")
            )
            pairs.append(
                skew_join(probe_variants.drop(_DELETED), scratch.store(best), keys)
            )
            probes, indexed = (
                filter_by_blocks(df, short_text_blocks, "left_anti")
                for df in (probes, indexed)
            )


def _generate_deletion_variants(
    df: DataFrame, max_length: int, max_edits: int
) -> DataFrame:
    """Emit one row per set of positions deleted from the remainder, keyed by the resulting text."""
    deletion_masks = [
        sum(1 << position for position in positions)
        for count in range(max_edits + 1)
        for positions in combinations(range(max_length), count)
    ]
    deletion_mask = F.col(_DELETED)
    retained_chars = (
        F.when(
            F.getbit(deletion_mask, F.lit(position)) == 0,
            F.substring(_REST, position + 1, 1),
        )
        for position in range(max_length)
    )
    return (
        df.withColumn(_DELETED, F.explode(F.expr(f"array{tuple(deletion_masks)}")))
        .filter(deletion_mask < F.expr(f"shiftleft(1, length({_REST}))"))
        .withColumn(_KEY, F.xxhash64(_KEY, F.concat_ws("", *retained_chars)))
        .drop(_REST)
    )


def _extract_segments(
    df: DataFrame, specs: Sequence[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Emit one row per spec, with its segment removed from the remainder and hashed into the key.

    A spec `(length_diff, segment, shift)` selects the bounds that `segment` would have in a string
    `length_diff` code points shorter, offset by `shift`.
    """
    specs_sql = ", ".join(f"array{spec}" for spec in specs)
    length_diff, segment, shift = (F.col("_cut")[index] for index in range(3))
    length = F.length(_REST) - length_diff
    start, end = (
        F.floor((segment + step) * length / num_segments).cast("int") + shift
        for step in (0, 1)
    )
    key = F.xxhash64(_KEY, length, segment, F.substr(_REST, start + 1, end - start))
    remainder = F.concat(F.left(_REST, start), F.substr(_REST, end + 1))
    exploded = df.withColumn("_cut", F.explode(F.expr(f"array({specs_sql})")))
    return exploded.withColumns({_KEY: key, _REST: remainder}).drop("_cut")
