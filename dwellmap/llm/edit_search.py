"""Minimum-cost edits that make conversation turns alternate, by depth-first branch and bound.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs. This
is modelled as a four-state machine. Each search repairs a segment of turns between an entry and an
exit state, so the segments of a long conversation can be searched independently and then combined.

A segment is encoded as a *shape* string with one letter per turn: the role's initial ``s``, ``u``
or ``a``, or ``o`` for any other role; uppercase if the turn is truncated; and ``x`` if it must be
deleted. An *edit script* has one code per edit: ``D`` (delete), ``I`` (insert), ``K`` (keep) or
``R`` (reassign the role).
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

STATES = EMPTY, PRIMED, ASKED, ANSWERED = range(4)
ACCEPTING_STATES = (EMPTY, ANSWERED)

_TRANSITIONS = {
    (EMPTY, "s"): PRIMED,
    (EMPTY, "u"): ASKED,
    (PRIMED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus the penalty for retaining a ``truncated`` turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no surcharge may be negative"
            )


class EditStep(NamedTuple):
    """A single edit: its code, cost, assigned role and resulting search node (``done``, ``state``)."""

    edit: str
    cost: int
    role: str | None
    done: int
    state: int


class Repair(NamedTuple):
    """A total cost and its edit script (``audit``). The repair that sorts first is preferred."""

    cost: float
    audit: str


INFEASIBLE_REPAIR = Repair(math.inf, "")


def find_min_cost_repair(
    shape: str, entry_state: int, exit_states: Collection[int], costs: EditCosts
) -> Repair:
    """Return the minimum-cost repair from ``entry_state`` to any of ``exit_states``.

    Edits are explored in alphabetical order of their codes. A prefix that reaches a node later
    therefore sorts later, and is dominated unless it is strictly cheaper.
    """
    lower_bounds = compute_suffix_lower_bounds(shape, costs)
    incumbent = _greedy_repair(shape, entry_state, exit_states, costs)
    min_cost_by_node: dict[tuple[int, int], int] = {}
    stack = [(0, "", 0, entry_state)]
    while stack:
        cost, script, position, state = stack.pop()
        if (cost + lower_bounds[position], script) >= incumbent:
            continue
        if cost >= min_cost_by_node.get((position, state), math.inf):
            continue
        min_cost_by_node[position, state] = cost
        if position == len(shape) and state in exit_states:
            incumbent = Repair(cost, script)
            continue
        for step in reversed(_get_candidate_steps(shape, position, state, costs)):
            if _can_reach(step.state, exit_states):
                stack.append(
                    (cost + step.cost, script + step.edit, step.done, step.state)
                )
    return incumbent


def compute_suffix_lower_bounds(shape: str, costs: EditCosts) -> list[int]:
    """Return, for each position, a lower bound on the cost of repairing the remaining turns.

    Each invalid turn contributes its minimum cost. Two valid turns with the same role and no valid
    turn between them need an extra edit. One edit can fix two such pairs, so only disjoint pairs
    are counted.
    """
    min_truncated_cost = min(costs.delete, costs.truncated)
    min_wrong_role_cost = min(costs.delete, costs.rerole)
    min_repeated_role_cost = min(
        min_wrong_role_cost, costs.insert, costs.truncated - min_truncated_cost
    )
    bounds, unpaired_role = [0], None
    for turn_code in reversed(shape):
        if turn_code == "x":
            cost = costs.delete
        elif turn_code.isupper():
            cost = min_truncated_cost
        elif turn_code == "o":
            cost, unpaired_role = min_wrong_role_cost, None
        elif turn_code == unpaired_role:
            cost, unpaired_role = min_repeated_role_cost, None
        else:
            cost, unpaired_role = 0, turn_code
        bounds.append(bounds[-1] + cost)
    return bounds[::-1]


def replay_edits(
    shape: str, entry_state: int, script: str, costs: EditCosts
) -> Iterator[EditStep]:
    """Yield the step for each code in an edit script."""
    position, state = 0, entry_state
    for edit in script:
        step = next(
            step
            for step in _get_candidate_steps(shape, position, state, costs)
            if step.edit == edit
        )
        position, state = step.done, step.state
        yield step


def build_transfer_table(shape: str, costs: EditCosts) -> list[int | None]:
    """Build a row-major table of the best repair for each (entry state, exit state) pair.

    Each value is 4 * cost + the edit script's rank within its entry state, or None if infeasible.
    """
    table = []
    for entry_state in STATES:
        repairs = [
            find_min_cost_repair(shape, entry_state, [state], costs) for state in STATES
        ]
        scripts = sorted(repair.audit for repair in repairs)
        table += [
            (
                None
                if repair == INFEASIBLE_REPAIR
                else len(STATES) * repair.cost + scripts.index(repair.audit)
            )
            for repair in repairs
        ]
    return table


def find_best_boundary_states(tables: Iterable[Sequence[int | None]]) -> list[int]:
    """Return the states before, between and after consecutive segments in the best overall repair.

    Concatenated edit scripts sort segment by segment, so ranks can be compared in their place.
    """
    frontier, backpointers = {EMPTY: (0, 0)}, []
    for table in tables:
        best: dict[int, tuple[int, tuple[int, int], int]] = {}
        for entry_state, (cost, rank) in frontier.items():
            for state in STATES:
                if (packed := table[len(STATES) * entry_state + state]) is not None:
                    segment_cost, segment_rank = divmod(packed, len(STATES))
                    candidate = cost + segment_cost, (rank, segment_rank), entry_state
                    best[state] = min(candidate, best.get(state, candidate))
        sort_keys = sorted(key for _, key, _ in best.values())
        frontier = {
            state: (cost, sort_keys.index(key))
            for state, (cost, key, _) in best.items()
        }
        backpointers.append(
            bytes(best[state][2] if state in best else EMPTY for state in STATES)
        )
    boundary_states = [min(ACCEPTING_STATES, key=frontier.get)]
    for predecessors in reversed(backpointers):
        boundary_states.append(predecessors[boundary_states[-1]])
    return boundary_states[::-1]


def _get_candidate_steps(
    shape: str, position: int, state: int, costs: EditCosts
) -> list[EditStep]:
    """Return the edits allowed at a search node, in alphabetical order of their codes."""
    role = "assistant" if state == ASKED else "user"
    next_state = _TRANSITIONS[state, role[0]]
    insert_step = EditStep("I", costs.insert, role, position, next_state)
    if position == len(shape):
        return [insert_step]
    steps = [EditStep("D", costs.delete, None, position + 1, state), insert_step]
    if (turn_code := shape[position]) != "x":
        penalty = costs.truncated if turn_code.isupper() else 0
        if (state, turn_code.lower()) in _TRANSITIONS:
            steps.append(
                EditStep(
                    "K",
                    penalty,
                    None,
                    position + 1,
                    _TRANSITIONS[state, turn_code.lower()],
                )
            )
        if turn_code.lower() != role[0]:
            steps.append(
                EditStep("R", costs.rerole + penalty, role, position + 1, next_state)
            )
    return steps


def _can_reach(state: int, exit_states: Collection[int]) -> bool:
    """Return whether an exit state is reachable. Only ASKED and ANSWERED can be re-entered."""
    return min(state, ASKED) <= max(exit_states)


def _greedy_repair(
    shape: str, state: int, exit_states: Collection[int], costs: EditCosts
) -> Repair:
    """Build the initial incumbent: keep valid in-order turns, delete the rest, insert at the end."""
    cost, script, position = 0, "", 0
    while position < len(shape) or state not in exit_states:
        steps = [
            s
            for s in _get_candidate_steps(shape, position, state, costs)
            if _can_reach(s.state, exit_states)
        ]
        if not steps:
            return INFEASIBLE_REPAIR
        step = next((step for step in steps if step.cost == 0), steps[0])
        cost, script, position, state = (
            cost + step.cost,
            script + step.edit,
            step.done,
            step.state,
        )
    return Repair(cost, script)
