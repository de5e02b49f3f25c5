"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridops.llm import edit_search
from gridops.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from gridops.llm.dialogue_grammar import ANSWERED, EMPTY, END, EditCosts, Grammar
from gridops.operators import skew
from tests.llm.corpus import frame, with_conflicting_columns
from tests.support import losing_work, collect_rows

LOW_INSERT_COSTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)
TURN_CODES = [role + fault for role in "suuaa?" for fault in "---BDT"]


def enumerate_repairs(codes, costs, role_sequence="", consecutive_inserts=0):
    """Yield the cost and audit string of every edit sequence that produces a well-formed conversation."""
    if not re.fullmatch("s?(ua)*u?", role_sequence):
        return
    if not codes and re.fullmatch("(s?(ua)+)?", role_sequence):
        yield 0, ""
    edits = [("I", costs.insert, role) for role in "ua" if consecutive_inserts < 2]
    for original_role, fault in codes[:1]:
        edits.append(("D", costs.delete, ""))
        if fault in "-T":
            penalty = costs.truncated * (fault == "T")
            edits += [
                ("K", penalty, original_role),
                *(("R", penalty + costs.rerole, role) for role in "ua"),
            ]
    for edit, edit_cost, role in edits:
        remaining_codes, next_inserts = (
            (codes, consecutive_inserts + 1) if edit == "I" else (codes[1:], 0)
        )
        for cost, audit in enumerate_repairs(
            remaining_codes, costs, role_sequence + role, next_inserts
        ):
            yield edit_cost + cost, edit + audit


def reference_repair(rows, costs=EditCosts()):
    """Compute one conversation's counts, audit string and repaired turns by dynamic programming over suffixes."""
    filled_turns = [
        (
            row["turn"],
            *(" " if row[name] is None else row[name] for name in ("role", "text")),
        )
        for row in rows
    ]
    turns = sorted(filled_turns, key=lambda turn: (turn[0] is not None, turn))
    faults = []
    seen = set()
    for _, role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_complete = non_whitespace and non_whitespace[-1] in ".!?"
        faults.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate" if (role, text) in seen else not is_complete and "truncated"
            )
        )
        seen.add((role, text))

    @cache
    def repair_suffix(index, prev_role, consecutive_inserts=0):
        expected_role = "assistant" if prev_role == "u" else "user"
        candidates = (
            [(0, "", ())] if index == len(turns) and prev_role in ("", "a") else []
        )

        def add_candidate(edit, edit_cost, turn, *next_state):
            cost, audit, repaired_turns = repair_suffix(*next_state)
            candidates.append(
                (
                    edit_cost + cost,
                    edit + audit,
                    ((*turn, edit), *repaired_turns) if turn else repaired_turns,
                )
            )

        if consecutive_inserts < 2:
            add_candidate(
                "I",
                costs.insert,
                (None, expected_role, ""),
                index,
                expected_role[0],
                consecutive_inserts + 1,
            )
        for turn_number, role, text in turns[index : index + 1]:
            add_candidate("D", costs.delete, None, index + 1, prev_role)
            if faults[index] not in ("blank", "duplicate"):
                penalty = costs.truncated * (faults[index] == "truncated")
                add_candidate(
                    "R",
                    penalty + costs.rerole,
                    (turn_number, expected_role, text),
                    index + 1,
                    expected_role[0],
                )
                if role[:1] == expected_role[0] or (role[:1], prev_role) == ("s", ""):
                    add_candidate(
                        "K", penalty, (turn_number, role, text), index + 1, role[0]
                    )
        return min(
            candidates, key=lambda candidate: candidate[:2], default=(10**9, "", ())
        )

    for index, prev_role in itertools.product(
        reversed(range(len(turns))), ("", *"sua")
    ):
        repair_suffix(index, prev_role)
    cost, audit, repaired_turns = repair_suffix(0, "")
    turn_numbers = {turn[0] for turn in turns} - {None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "turns": list(repaired_turns),
    }


def generate_edge_case_turns(seed, sizes):
    rng, rows = random.Random(seed), []
    for conv_id, size in zip([None, *range(len(sizes))], sizes):
        for i in range(size):
            role = rng.choice(
                [("user", "assistant")[i % 2]] * 12
                + ["user", "system", "tool", "User", "", None]
            )
            text = rng.choice(
                [f"Line {i}."] * 9
                + ["Same?", "Really!\v ", "cut of", "é😀", "", " \t\n", None]
            )
            turn = rng.choice([i] * 12 + [i + 2, -3, None])
            rows += [
                {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
            ] * rng.choice([1] * 9 + [2])
    return rng.sample(rows, len(rows))


def group_by_conversation(rows):
    return {
        conv_id: [row for row in rows if row["conv_id"] == conv_id]
        for conv_id in {row["conv_id"] for row in rows}
    }


def merge_parts(parts):
    parts = sorted(parts, key=lambda part: part["part"])
    assert [part["part"] for part in parts] == list(range(len(parts)))
    assert all(part["is_whole"] == (len(parts) == 1) for part in parts)
    return {
        **{name: sum(part[name] for part in parts) for name in COUNT_COLUMNS},
        "audit": "".join(part["audit"] for part in parts),
        "turns": [tuple(turn.values()) for part in parts for turn in part["turns"]],
    }


def assert_repair_matches_reference(spark, rows, costs=EditCosts(), **options):
    turns_df = with_conflicting_columns(
        frame(spark, rows, "conversations"), "part", "code", "cost", "group_key"
    )
    parts = collect_rows(repair_conversations(turns_df, costs=costs, **options))
    actual = {
        conv_id: merge_parts(conv_parts)
        for conv_id, conv_parts in group_by_conversation(parts).items()
    }
    assert actual == {
        conv_id: reference_repair(conv_rows, costs)
        for conv_id, conv_rows in group_by_conversation(rows).items()
    }
    return parts


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(TURN_CODES), max_size=4),
    st.builds(
        EditCosts,
        st.integers(0, 4),
        st.integers(0, 9),
        st.integers(1, 5),
        st.integers(0, 5),
    ),
)
def test_search_finds_min_cost_repair(codes, costs):
    best_path = edit_search.find_min_cost_path(
        Grammar(costs).stages("".join(codes) + END), EMPTY, ANSWERED
    )
    assert (best_path.cost, best_path.label) == min(enumerate_repairs(codes, costs))


@pytest.mark.parametrize("costs", [EditCosts(), LOW_INSERT_COSTS])
def test_chunked_search_preserves_cost_and_audit(monkeypatch, costs):
    stages = Grammar(costs).stages(
        "".join(random.Random(2).choices(TURN_CODES, k=120)) + END
    )
    expected = edit_search.find_min_cost_path(stages, EMPTY, ANSWERED)
    monkeypatch.setattr(edit_search, "STAGES_PER_SEARCH", 3)
    assert edit_search.find_min_cost_path(stages, EMPTY, ANSWERED) == expected


def test_many_ties_do_not_take_exponential_time():
    best_path = edit_search.find_min_cost_path(
        Grammar(EditCosts()).stages("u-u-a-u-a-u-a-u-a-" * 1000 + END), EMPTY, ANSWERED
    )
    assert (best_path.cost, best_path.label) == (2000, "DKKKKKKKK" * 1000)


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    rows = [
        {"conv_id": 1, "turn": 2 * turn, "role": role, "text": text}
        for turn, (role, text) in enumerate(messages)
    ]
    (repaired,) = assert_repair_matches_reference(spark, rows)
    assert [repaired[name] for name in (*COUNT_COLUMNS, "audit")] == [
        4,
        0,
        1,
        1,
        3,
        5,
        "KKDRD",
    ]
    assert repaired["turns"][-1] == {
        "turn": 6,
        "role": "assistant",
        "text": "Hello.",
        "edit": "R",
    }


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [(EditCosts(), 2048), (EditCosts(), 1), (LOW_INSERT_COSTS, 5)],
)
def test_edge_case_repairs_match_reference_regardless_of_part_size(
    spark, costs, part_turns
):
    rows = generate_edge_case_turns(3, [7, 300, *range(1, 12), *range(1, 12)])
    rows.append(
        {"conv_id": 99, "turn": None, "role": "user", "text": "long " * 2_000_000}
    )
    assert_repair_matches_reference(spark, rows, costs, part_turns=part_turns)


def test_skewed_conversation_with_duplicate_turns_is_split_and_survives_recomputation(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    rows = (
        generate_edge_case_turns(4, [4, 60, 5])
        + [{"conv_id": 0, "turn": 9, "role": "user", "text": "Again."}] * 500
    )
    with losing_work(spark):
        parts = assert_repair_matches_reference(spark, rows, part_turns=50)
    assert max(len(part["audit"]) for part in parts) <= 50


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(repair_conversations(frame(spark, [], "conversations"))) == []
