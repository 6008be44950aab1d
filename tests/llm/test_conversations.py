"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from playmart.llm import conversations
from playmart.llm.conversations import (
    EditCosts,
    plan_repairs,
    repair_report,
    apply_repairs,
)
from playmart.llm.survivors import Transition, SurvivorPaths
from tests.llm.corpus import create_df
from tests.support import assert_same_rows

WELL_FORMED = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the cheapest (cost, audit, lines), trying every edit for each role sequence."""
    repairs = {"": (0, "", ())}

    def extend_repair(
        best: dict, initials: str, repair: tuple, cost: int, edit: str, *lines: str
    ) -> None:
        if BEGUN.fullmatch(initials):
            candidate = (repair[0] + cost, repair[1] + edit, repair[2] + lines)
            best[initials] = min(best.get(initials, candidate), candidate)

    for turn in [*turns, None]:
        for _, role in itertools.product(range(3), ["user", "assistant"]):
            for initials, repair in list(repairs.items()):
                extend_repair(
                    repairs, initials + role[0], repair, costs.insert, "I", f"{role}:"
                )
        if turn is None:
            return min(
                repair for key, repair in repairs.items() if WELL_FORMED.fullmatch(key)
            )
        (role, text, fault), previous_repairs, repairs = turn, repairs, {}
        penalty = costs.truncated * (fault == "truncated")
        for initials, repair in previous_repairs.items():
            extend_repair(repairs, initials, repair, costs.delete, "D")
            if fault not in ("blank", "duplicate"):
                extend_repair(
                    repairs,
                    initials + (role or "?")[0],
                    repair,
                    penalty,
                    "K",
                    f"{role}:{text}",
                )
                for new_role in ("user", "assistant"):
                    cost = penalty + costs.rerole
                    extend_repair(
                        repairs,
                        initials + new_role[0],
                        repair,
                        cost,
                        "R",
                        f"{new_role}:{text}",
                    )


def brute_force_repair_report(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    rows_by_conv_id, report = defaultdict(list), []
    for conv_id, *row in rows:
        rows_by_conv_id[conv_id].append(row)
    for conv_id, conv_rows in rows_by_conv_id.items():
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        turns = []
        for index, (_, role, text) in enumerate(conv_rows):
            fault_flags = {
                "blank": not re.search("[^ \t-\r]", text or ""),
                "duplicate": [role, text] in (row[1:] for row in conv_rows[:index]),
                "truncated": not re.search(r"[.!?][ \t-\r]*\Z", text or ""),
            }
            turns.append((role, text, next(filter(fault_flags.get, fault_flags), None)))
        turn_numbers = {turn for turn, *_ in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = (
            [turn[2] for turn in turns].count(fault) for fault in fault_flags
        )
        role_pairs = itertools.pairwise((role or "?")[0] for role, *_ in turns)
        invalid_transitions = sum(
            "".join(pair) not in ("su", "ua", "au") for pair in role_pairs
        )
        cost, audit, lines = find_min_cost_repair(turns, costs)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
    return report


def make_edge_case_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    endings = [".", "!", "? \n", ".", "é.", ".", ".", "", ".\xa0"]

    def make_text() -> str | None:
        if rng.random() < 0.1:
            return rng.choice([None, "", " \t\v\r"])
        return f"Turn {rng.randrange(12)}{rng.choice(endings)}"

    rows = [
        (conv_id, rng.choice([None, *range(-2, 30)]), rng.choice(roles), make_text())
        for conv_id in [None, *range(250)]
        for _ in range(rng.choice([1, 2, 3, 4, 6, 9, 14]))
    ]
    return rows + rng.sample(rows, 50)


@pytest.mark.parametrize(
    "segment_turns, costs",
    [
        (1024, EditCosts()),
        (3, EditCosts()),
        (4, EditCosts(2, 2, 1, 1)),
        (1, EditCosts(3, 9, 3, 0)),
    ],
)
def test_repairs_match_brute_force_regardless_of_segment_size(
    spark, monkeypatch, segment_turns, costs
):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment_turns)
    rows = make_edge_case_rows(segment_turns)
    turns_df = create_df(spark, rows, "conversations").selectExpr(
        "*", "1 step", "2 fault", "3 row_id"
    )
    assert_same_rows(
        repair_report(plan_repairs(turns_df, costs)),
        brute_force_repair_report(rows, costs),
    )


def test_repaired_turns_are_well_formed_and_preserve_full_text(spark):
    long_text = "word " * 100_000
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", f"{long_text}a?"),
        (1, 2, "user", f"{long_text}b?"),
    ]
    rows += [
        (1, 3, "user", f"{long_text}a?"),
        (1, 5, "assistant", "Yes."),
        (1, 6, "tool", "Why?"),
    ]
    edits_df = plan_repairs(create_df(spark, rows, "conversations"), EditCosts(4, 9, 1))
    assert [row[2:] for row in apply_repairs(edits_df).orderBy("step").collect()] == [
        ("system", "Be brief."),
        ("user", f"{long_text}a?"),
        ("assistant", ""),
        ("user", f"{long_text}b?"),
        ("assistant", "Yes."),
        ("user", ""),
        ("assistant", "Why?"),
    ]


def test_last_turn_of_long_conversation_determines_first_edit(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (size, n, "user", f"Turn {n}.") for size in (6000, 6001) for n in range(size)
    ]
    report_df = repair_report(plan_repairs(create_df(spark, rows, "conversations")))
    assert_same_rows(
        report_df.select("conv_id", "cost", "audit"),
        [(6000, 3000, "KR" * 3000), (6001, 3002, "D" + "KR" * 3000)],
    )


def test_edits_are_emitted_as_soon_as_survivor_paths_converge():
    costs, rng = EditCosts(), random.Random(0)
    survivors = SurvivorPaths(0, lambda states: conversations._viable(states, costs))
    num_emitted = max_nodes = 0
    for turn_number in range(20_000):
        role_initial = (
            "ua"[turn_number % 2] if rng.random() < 0.9 else rng.choice("sua")
        )
        fault = rng.choice([None] * 10 + ["blank", "truncated"])
        num_emitted += len(
            survivors.advance(
                conversations._turn_transitions(role_initial, fault, costs)
            )
        )
        max_nodes = max(max_nodes, survivors.nodes)
    assert max_nodes < 100 and num_emitted > 20_000 - 50


def test_ties_between_long_paths_are_broken_by_earliest_difference():
    survivors = SurvivorPaths(0)
    assert survivors.advance([Transition(0, 1, 0, "b"), Transition(0, 2, 0, "a")]) == []
    for _ in range(5000):
        assert (
            survivors.advance([Transition(1, 1, 1, "a"), Transition(2, 2, 1, "z")])
            == []
        )
    emitted = survivors.advance([Transition(1, 3, 0, "a"), Transition(2, 3, 0, "z")])
    assert "".join(emitted) == "a" + "z" * 5001 and survivors.nodes == 1


def test_empty_input_returns_no_edits_and_zero_insert_cost_is_rejected(spark):
    assert (
        repair_report(plan_repairs(create_df(spark, [], "conversations"))).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
