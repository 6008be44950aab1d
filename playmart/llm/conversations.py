"""Repair conversations into an optional system turn followed by user/assistant turn pairs.

The minimum-cost edits are a shortest path through the four states of that grammar, decoded by
`SurvivorPaths`. Decoding has two levels, so that no task decodes all of a very long conversation:

1. Turns are range-partitioned and sorted without their text, then split into bounded segments.
   Each segment is decoded from every possible entry state. A conversation's first segment has
   only one.
2. The same decoder runs over each conversation's segments and selects one path through each.

The selected paths are then expanded into edits, segment by segment, and joined back to the text.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import CheckpointStore, materialise, streamed
from playmart.llm.survivors import Transition, SurvivorPaths

SEGMENT_TURNS = 1024
SEGMENT_CACHE_SIZE = 1024
PREFIX_CHARS = 64
_IDS_PER_PARTITION = 1 << 33

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = [".", "!", "?"]
VALID_ROLE_PAIRS = ("su", "ua", "au")

# Grammar states, each with its expected role, its next state, and the number of turns missing if
# the conversation ends there.
_START, _BRIEFED, _ASKED, _ANSWERED, _ENDED = range(5)
_EXPECTED_ROLE = {
    _START: "user",
    _BRIEFED: "user",
    _ASKED: "assistant",
    _ANSWERED: "user",
}
_NEXT_STATE = {_START: _ASKED, _BRIEFED: _ASKED, _ASKED: _ANSWERED, _ANSWERED: _ASKED}
_MISSING_TURNS = {_START: 0, _BRIEFED: 2, _ASKED: 1, _ANSWERED: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn is free, apart from the penalty if `truncated`."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )


def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits that repair each conversation, one row per turn or insertion.

    `turns` has `conv_id`, `turn`, `role` and `text`. The result adds the turn's first `fault`, a
    one-letter `edit` code, its `cost`, the `new_role` (null if deleted) and a `step` sort key.
    Roles are matched on their first letter. Blank turns and duplicates of an earlier role and text
    are always deleted. Cost ties go to the lexicographically smallest sequence of edit codes.

    Null turn numbers sort first. Equal turn numbers are ordered by role, text prefix and text
    digest. Null text counts as blank, a null role matches no expected role, and rows with a null
    `conv_id` form one conversation. Texts are compared in full regardless of length. Extra columns
    are ignored, and empty input gives an empty result.
    """
    turn = F.col("turn").cast("long")
    indexed_turns = turns.select("conv_id", turn, "role", "text").withColumns(
        {
            "row_id": F.monotonically_increasing_id(),
            "opening": F.substring("text", 1, PREFIX_CHARS),
            "digest": F.unhex(F.sha2("text", 256)),
            "fault": _detect_text_fault(),
        }
    )
    indexed_turns = materialise(indexed_turns)
    with CheckpointStore(turns.sparkSession) as checkpoints:
        segments = checkpoints.store(
            _split_into_segments(indexed_turns.drop("text"), checkpoints)
        )
        best_paths = _select_best_paths(_candidate_paths(segments, costs), costs)
        edits = materialise(
            _expand_paths_to_edits(segments.join(best_paths, "segment"), costs)
        )
    is_insert = F.col("edit") == INSERT
    return edits.join(indexed_turns.drop("fault"), "row_id").select(
        "conv_id",
        "step",
        F.when(~is_insert, F.col("turn")).alias("turn"),
        F.when(~is_insert, F.col("role")).alias("role"),
        F.when(is_insert, "").otherwise(F.col("text")).alias("text"),
        "fault",
        "edit",
        "cost",
        F.when(F.col("edit") == KEEP, F.col("role"))
        .otherwise(F.col("new_role"))
        .alias("new_role"),
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the turns left by `plan_repairs` with their new `role`. Sort by `step` to read."""
    retained = edits.filter(F.col("edit") != DELETE)
    return retained.select("conv_id", "step", F.col("new_role").alias("role"), "text")


def repair_report(edits: DataFrame) -> DataFrame:
    """Summarise the output of `plan_repairs` with one row per conversation.

    `gaps` counts missing turn numbers between the first and last turn. `blank`, `duplicate` and
    `truncated` count faults, and `illegal` counts adjacent turns with an invalid role transition.
    `audit` concatenates the edit codes, and `repaired_sha256` hashes the repaired turns as
    `role:text` lines. Hashing is sequential, so each conversation streams through a single task,
    which buffers only the audit string.
    """

    def summarise_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            metrics = Counter()
            audit = io.StringIO()
            digest = hashlib.sha256()
            prev_turn = None
            prev_initial = None
            separator = ""
            for _, turn, initial, fault, edit, cost, line in conv_rows:
                audit.write(edit)
                metrics[fault] += 1
                metrics["cost"] += cost
                if edit != DELETE:
                    digest.update((separator + line).encode())
                    separator = "\n"
                if edit != INSERT:
                    if prev_turn is not None:
                        metrics["gaps"] += max(turn - prev_turn - 1, 0)
                    if prev_initial is not None:
                        metrics["illegal"] += (
                            prev_initial + initial not in VALID_ROLE_PAIRS
                        )
                    prev_turn, prev_initial = turn, initial
            yield conv_id, *map(
                metrics.__getitem__, metric_cols
            ), audit.getvalue(), digest.hexdigest()

    metric_cols = ["gaps", *FAULTS, "illegal", "cost"]
    line = F.concat("new_role", F.lit(":"), "text").alias("line")
    sorted_edits = (
        edits.select(
            "conv_id", "step", "turn", _role_initial(), "fault", "edit", "cost", line
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .drop("step")
    )
    columns_ddl = (
        f"{' long, '.join(metric_cols)} long, audit string, repaired_sha256 string"
    )
    return streamed(
        sorted_edits, summarise_conversations, f"{_id_column_ddl(edits)}, {columns_ddl}"
    )


def _detect_text_fault() -> Column:
    last_char = F.right(
        F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1)
    )
    return F.when(last_char == "", BLANK).when(
        ~last_char.isin(SENTENCE_ENDS), TRUNCATED
    )


def _role_initial() -> Column:
    return F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial")


def _id_column_ddl(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"


def _split_into_segments(turns: DataFrame, steps: CheckpointStore) -> DataFrame:
    """Group each conversation's turns into segments, keyed by their first position as `segment`.

    `opens` flags segments that start at neither a `SEGMENT_TURNS` nor a partition boundary, and so
    must be the first of their conversation.
    """
    sort_keys = ["conv_id", "turn", "role", "opening", "digest", "row_id"]
    sorted_turns = steps.store(
        turns.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("position", F.monotonically_increasing_id())
        .drop("turn", "opening")
    )
    first_seen = sorted_turns.groupBy("conv_id", "role", "digest").agg(
        F.min("position").alias("position")
    )
    first_seen = first_seen.select("position", F.lit(True).alias("is_first"))
    is_duplicate = F.col("is_first").isNull() & ~F.col("fault").eqNullSafe(BLANK)
    fault = F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault")).alias("fault")
    turn = F.struct("position", "row_id", _role_initial(), fault)
    is_conv_start = (F.col("segment") % SEGMENT_TURNS != 0) & (
        F.col("segment") % _IDS_PER_PARTITION != 0
    )
    return (
        sorted_turns.join(first_seen, "position", "left")
        .groupBy("conv_id", F.expr(f"position div {SEGMENT_TURNS}"))
        .agg(
            F.min("position").alias("segment"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
        .select("conv_id", "segment", "turns.row_id", "turns.initial", "turns.fault")
        .withColumn("opens", is_conv_start)
    )


def _candidate_paths(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's minimum-cost path per entry and exit state, as [entry, exit, cost]."""

    def decode_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_cached_paths = lru_cache(SEGMENT_CACHE_SIZE)(_min_cost_paths)
        for conv_id, segment, initials, faults, is_conv_start in rows:
            turns = tuple(zip(initials, faults))
            yield conv_id, segment, [
                [entry, state, cost]
                for entry in ([_START] if is_conv_start else _EXPECTED_ROLE)
                for state, (cost, _) in get_cached_paths(turns, entry, costs).items()
            ]

    schema = f"{_id_column_ddl(segments)}, segment long, ways array<array<long>>"
    return streamed(segments.drop("row_id"), decode_segments, schema)


def _select_best_paths(candidates: DataFrame, costs: EditCosts) -> DataFrame:
    """Select the `entry` and `exit` state of each segment.

    A conversation's last segment gets a second row for the transition to the end state.
    """

    def select_paths(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, conv_rows in groupby(rows, itemgetter(0)):
            decoder = SurvivorPaths(
                _START, lambda state_costs: _viable(state_costs, costs)
            )
            for _, segment, paths in conv_rows:
                # Paths from an entry state are sorted by their edits, so the index breaks ties.
                yield from decoder.advance(
                    Transition(entry, state, cost, (index, segment, entry, state))
                    for index, (entry, state, cost) in enumerate(paths)
                )
            yield from decoder.advance(
                Transition(
                    state,
                    _ENDED,
                    num_missing * costs.insert,
                    (0, segment, state, _ENDED),
                )
                for state, num_missing in _MISSING_TURNS.items()
            )

    sorted_candidates = candidates.repartition("conv_id").sortWithinPartitions(
        "segment"
    )
    return streamed(
        sorted_candidates, select_paths, "place int, segment long, entry int, exit int"
    )


def _expand_paths_to_edits(best_paths: DataFrame, costs: EditCosts) -> DataFrame:
    """Expand paths into edits. Each turn reserves four `step` values for itself and insertions."""

    def expand_paths(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_cached_paths = lru_cache(SEGMENT_CACHE_SIZE)(_min_cost_paths)
        for segment, row_ids, initials, faults, state, exit_state in rows:
            if exit_state == _ENDED:
                next_step = 4 * (segment + len(row_ids)) - 2
                for step in range(next_step, next_step + _MISSING_TURNS[state]):
                    yield row_ids[-1], step, None, INSERT, costs.insert, _EXPECTED_ROLE[
                        state
                    ]
                    state = _NEXT_STATE[state]
                continue
            _, path = get_cached_paths(tuple(zip(initials, faults)), state, costs)[
                exit_state
            ]
            for position, (row_id, fault, edits) in enumerate(
                zip(row_ids, faults, path), segment
            ):
                *insertions, turn_edit = edits
                yield from ((row_id, 4 * position, None, *edit) for edit in insertions)
                yield row_id, 4 * position + 1, fault, *turn_edit

    return streamed(
        best_paths.select("segment", "row_id", "initial", "fault", "entry", "exit"),
        expand_paths,
        "row_id long, step long, fault string, edit string, cost long, new_role string",
    )


def _min_cost_paths(
    turns: tuple, entry: int, costs: EditCosts
) -> dict[int, tuple[int, list]]:
    """Map each exit state to its minimum cost and per-turn edits, in lexicographic edit order."""
    decoder = SurvivorPaths(entry, lambda state_costs: _viable(state_costs, costs))
    transitions = {turn: list(_turn_transitions(*turn, costs)) for turn in set(turns)}
    resolved = [edits for turn in turns for edits in decoder.advance(transitions[turn])]
    return {
        state: (cost, resolved + suffix) for state, cost, suffix in decoder.unresolved()
    }


def _turn_transitions(
    initial: str, fault: str | None, costs: EditCosts
) -> Iterator[Transition]:
    """Yield a turn's possible transitions, labelled with edits as (edit code, cost, new role).

    Only a single insertion before a retained turn is considered: an insertion before a deletion
    could equally follow it, which sorts first, and two consecutive insertions are redundant.
    """
    truncation_cost = costs.truncated if fault == TRUNCATED else 0
    keep_edit = (KEEP, truncation_cost, None)

    def keep_or_rerole(state: int) -> tuple:
        role = _EXPECTED_ROLE[state]
        return (
            keep_edit
            if initial == role[0]
            else (REROLE, truncation_cost + costs.rerole, role)
        )

    def build_transition(source: int, target: int, *edits: tuple) -> Transition:
        return Transition(source, target, sum(cost for _, cost, _ in edits), edits)

    for state, next_state in _NEXT_STATE.items():
        yield build_transition(state, state, (DELETE, costs.delete, None))
        if fault not in (BLANK, DUPLICATE):
            yield build_transition(state, next_state, keep_or_rerole(state))
            insert_edit = (INSERT, costs.insert, _EXPECTED_ROLE[state])
            yield build_transition(
                state, _NEXT_STATE[next_state], insert_edit, keep_or_rerole(next_state)
            )
            if state == _START and initial == "s":
                yield build_transition(state, _BRIEFED, keep_edit)


def _viable(state_costs: Mapping[int, int], costs: EditCosts) -> list[int]:
    """Return the non-dominated states. Keeping the others would prevent paths from merging.

    A complete conversation can continue like one in any other state, at the cost of inserting the
    unanswered user turn or deleting a late system turn.
    """
    min_complete_cost = min(
        cost + _MISSING_TURNS.get(state, 0) * costs.insert
        for state, cost in state_costs.items()
    )
    cost_margins = {_START: costs.delete, _ASKED: costs.insert}
    return [
        state
        for state, cost in state_costs.items()
        if cost <= min_complete_cost + cost_margins.get(state, 0)
    ]
