"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import batched, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellmap.llm import edit_search
from dwellmap.llm.conversation_repair import (
    build_audit_trails,
    count_faults,
    repair_conversations,
    apply_edits,
)
from dwellmap.llm.edit_search import (
    EMPTY,
    ACCEPTING_STATES,
    EditCosts,
    find_min_cost_repair,
)
from dwellmap.llm.tables import CONVERSATIONS
from tests.llm.support import CONFLICTING_COLUMN_NAMES, count_values
from tests.support import make_df, force_small_slices

TURN_CODES = "suaoSUAOx"
EDIT_COSTS = st.builds(EditCosts, *[st.integers(1, 6)] * 3, st.integers(0, 6))
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def get_edit_options(turn_code: str, costs: EditCosts) -> list[tuple[int, str, str]]:
    """Return the cost, edit code and resulting role initial for each possible edit of a turn."""
    penalty = costs.truncated * turn_code.isupper()
    retain_options = [(penalty, "K", turn_code.lower())]
    retain_options += [(penalty + costs.rerole, "R", role) for role in "ua"]
    return [(costs.delete, "D", "")] + retain_options * (turn_code != "x")


def brute_force_repair(shape: str, costs: EditCosts) -> tuple[int, str]:
    inserts = [
        (costs.insert * len(new_roles), "I" * len(new_roles), new_roles)
        for new_roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts] + [
        c for turn_code in shape for c in (get_edit_options(turn_code, costs), inserts)
    ]
    scripts = (zip(*script) for script in product(*choices))
    return min(
        (sum(c), "".join(a))
        for c, a, roles in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


def shortest_path_repair(
    shape: str, costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Find the minimum-cost repair with Dijkstra's algorithm over (turns consumed, last role)."""
    queue, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, position, roles = heapq.heappop(queue)
        if (position, roles[-1:]) in visited or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if position == len(shape) and VALID_ROLE_PATTERN.fullmatch(roles):
            return cost, audit, roles
        visited.add((position, roles[-1:]))
        edits = (
            get_edit_options(shape[position], costs) if position < len(shape) else []
        )
        for edit_cost, edit, role in edits + [
            (costs.insert, "I", role) for role in "ua"
        ]:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + (edit != "I"),
                    roles + role,
                ),
            )


def expected_report(turns: list[tuple]) -> tuple:
    """Compute the expected counts, cost, audit and digest for a conversation's (turn, role, text) rows."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, *row))
    faults, shape, seen = Counter(), "", set()
    for _, role, text in turns:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        fault = (
            "blank"
            if not last_char
            else "copy" if (role, text) in seen else last_char not in ".!?"
        )
        role_code = role[0] if role[:1] in ("s", "u", "a") else "o"
        shape += {False: role_code, True: role_code.upper()}.get(fault, "x")
        faults[fault] += 1
        seen.add((role, text))
    cost, audit, initials = shortest_path_repair(shape)
    lines, remaining_turns = [], iter(turns)
    roles = ({"u": "user", "a": "assistant"}.get(initial) for initial in initials)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(remaining_turns)
        if edit != "D":
            new_role = next(roles)
            lines.append(f"{role if edit == 'K' else new_role}:{text}")
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults[fault] for fault in ("blank", "copy", True)),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def assert_repaired_as_expected(edits, rows) -> None:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: expected_report(turns) for conv_id, turns in conversations.items()
    }
    assert count_values(count_faults(edits), "*") == {
        (n, *row[:-2]): 1 for n, row in expected.items()
    }
    assert count_values(build_audit_trails(edits), "*") == {
        (n, *row[-2:]): 1 for n, row in expected.items()
    }


def random_conversation(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    """Generate alternating turns, about a third with an edge-case turn number, role or text."""
    rows = []
    for turn in range(num_turns):
        row = [conv_id, turn, ("user", "assistant")[turn % 2], f"Line {turn}."]
        edge_cases = {
            1: [None, turn - 1, turn + 50],
            2: [None, "", "user", "assistant", "system", "tool", "agent", "User"],
            3: [
                None,
                "",
                " \t\v",
                "Again.",
                "Again.",
                f"Cut {turn}",
                f"Why {turn}? \n",
                "é ",
            ],
        }
        if (col_index := rng.randrange(9)) in edge_cases:
            row[col_index] = rng.choice(edge_cases[col_index])
        rows += [tuple(row)] * rng.choices([0, 1, 2], [1, 18, 1])[0]
    return rows


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(st.text(TURN_CODES, max_size=3), EDIT_COSTS)
def test_min_cost_repair_matches_brute_force(shape, costs):
    assert find_min_cost_repair(
        shape, EMPTY, ACCEPTING_STATES, costs
    ) == brute_force_repair(shape, costs)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text(TURN_CODES, min_size=1, max_size=40), EDIT_COSTS, st.integers(1, 7))
def test_blockwise_repair_matches_full_repair(shape, costs, block_size):
    expected = shortest_path_repair(shape, costs)[:2]
    assert find_min_cost_repair(shape, EMPTY, ACCEPTING_STATES, costs) == expected
    assert edit_search.compute_suffix_lower_bounds(shape, costs)[0] <= expected[0]
    blocks = ["".join(block) for block in batched(shape, block_size)]
    boundary_states = edit_search.find_best_boundary_states(
        edit_search.build_transfer_table(block, costs) for block in blocks
    )
    repairs = [
        find_min_cost_repair(block, start, [end], costs)
        for block, (start, end) in zip(blocks, pairwise(boundary_states))
    ]
    assert (
        sum(repair.cost for repair in repairs),
        "".join(repair.audit for repair in repairs),
    ) == expected


def test_edge_case_repairs_match_reference(spark):
    rng = random.Random(3)
    rows = [
        row
        for n in [None, *range(150)]
        for row in random_conversation(rng, n, rng.randint(1, 9))
    ]
    rows += random_conversation(rng, -1, 32) + random_conversation(rng, -2, 150)
    rows += [(900, 0, "user", "word " * 400_000 + "?"), (900, 1, "assistant", "Yes.")]
    rng.shuffle(rows)
    turns = make_df(spark, CONVERSATIONS, rows).withColumns(
        {n: F.lit("other") for n in CONFLICTING_COLUMN_NAMES}
    )
    assert_repaired_as_expected(repair_conversations(turns), rows)


def test_skewed_conversation_is_split_and_repaired_exactly(spark):
    rng = random.Random(4)
    rows = random_conversation(rng, None, 900) + [
        row for n in range(40) for row in random_conversation(rng, n, 6)
    ]
    with force_small_slices(spark):
        edits = repair_conversations(make_df(spark, CONVERSATIONS, rows), block_turns=5)
    assert_repaired_as_expected(edits, rows)


def test_apply_edits_produces_valid_conversation(spark):
    roles = ["system", "user", "user", "user", "user", "assistant", "user"]
    texts = ["Be brief.", "Hi!", "Hi!", "Hello.", "Why?", "Because.", "And th"]
    turns = make_df(
        spark, CONVERSATIONS, [(1, n, *row) for n, row in enumerate(zip(roles, texts))]
    )
    repaired = apply_edits(repair_conversations(turns)).orderBy("turn").collect()
    assert [f"{row.role}: {row.text}" for row in repaired] == [
        "system: Be brief.",
        "user: Hi!",
        "assistant: Hello.",
        "user: Why?",
        "assistant: Because.",
    ]


def test_inserts_turns_when_insertion_is_cheapest(spark):
    turns = make_df(
        spark, CONVERSATIONS, [(1, n, "assistant", f"Part {n}.") for n in range(3)]
    )
    edits = repair_conversations(
        turns, EditCosts(rerole=9, delete=9, insert=1), block_turns=2
    )
    assert count_values(build_audit_trails(edits), "audit") == {("IKIKIK",): 1}
    assert count_values(edits.filter("edit = 'I'"), "role", "text", "turn") == {
        ("user", "", None): 3
    }


def test_empty_input_returns_no_rows(spark):
    edits = repair_conversations(make_df(spark, CONVERSATIONS, []))
    assert (
        edits.isEmpty()
        and count_faults(edits).isEmpty()
        and build_audit_trails(edits).isEmpty()
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
