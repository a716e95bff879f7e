"""Find the minimum-cost edits that make a conversation's roles match the grammar ``(s?(ua)+)?``.

Turns are aligned to the grammar's string of each feasible length (Wagner and Fischer, 1974). The
best cost so far prunes most lengths and limits the rest to a band of diagonals (Ukkonen, 1985).
A repair's edit script has one letter per edit: Delete, Insert, Keep or Rerole (change the role).
Ties on cost are broken by the lexicographically smallest edit script.

Long conversations are aligned in chunks. The boundary state between two chunks is the last role
before the boundary, and turns inserted at a boundary belong to the later chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

# Boundary states besides the role codes s, u and a: before any role and after the conversation.
START, END = "^", "$"
# Single-character fault codes.
BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"

Repair = tuple[float, str]
_INFEASIBLE_REPAIR: Repair = (math.inf, "")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus the penalty for retaining a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"edits must cost at least 1, and truncation at least 0, got {self}"
            )


def find_min_cost_repair(
    roles: str, faults: str, from_state: str, to_state: str, costs: EditCosts
) -> Repair:
    """Return the cost and edit script of the best repair between two boundary states.

    The cost is infinite if no repair exists. ``roles`` and ``faults`` have one character per turn.
    """
    return _search_targets(roles, faults, from_state, to_state, costs, _align_to_target)


def _search_targets(
    roles: str,
    faults: str,
    from_state: str,
    to_state: str,
    costs: EditCosts,
    align: Callable[..., Repair],
) -> Repair:
    """Return the best repair over all targets, trying those closest to the usable turn count first.

    The first target is aligned in the narrowest band to get an initial upper bound on the cost.
    """
    num_usable = len(faults) - faults.count(BLANK) - faults.count(DUPLICATE)
    # An optimal repair inserts at most one turn before each retained turn, and two at the end.
    candidates = _candidate_targets(
        from_state, to_state, 2 * num_usable + 2, has_system="s" in roles
    )
    targets = sorted(
        candidates, key=lambda target: (abs(len(target) - num_usable), target)
    )
    if not targets:
        return _INFEASIBLE_REPAIR
    best = align(roles, faults, targets[0], 0, to_state == END, costs)
    for target in targets:
        length_diff = len(target) - len(roles)
        slack = best[0] - max(length_diff * costs.insert, -length_diff * costs.delete)
        if slack >= 0:
            # Each additional diagonal costs one more insertion and one more deletion.
            extra_diagonals = int(
                min(slack / (costs.insert + costs.delete), len(roles))
            )
            best = min(
                best,
                align(roles, faults, target, extra_diagonals, to_state == END, costs),
            )
    return best


def _candidate_targets(
    from_state: str, to_state: str, max_length: int, has_system: bool
) -> set[str]:
    """Return the valid role sequences between two boundary states, up to ``max_length`` turns."""
    alternating = ("au" if from_state == "u" else "ua") * max_length
    sequences = (
        [alternating, f"s{alternating}"]
        if from_state == START and has_system
        else [alternating]
    )
    accepting_states = (START, "a") if to_state == END else (to_state,)
    prefixes = (
        sequence[:length] for sequence in sequences for length in range(max_length + 1)
    )
    return {
        prefix for prefix in prefixes if (from_state + prefix)[-1] in accepting_states
    }


def _align_to_target(
    roles: str, faults: str, target: str, spare: int, closing: bool, costs: EditCosts
) -> Repair:
    """Align ``roles`` to one target using banded edit distance.

    The band covers the diagonals between the DP table's corners, plus ``spare`` on each side. The
    table is filled backwards, so the traceback visits the edits in order and can break every tie
    with the lexicographically smallest one.
    """
    n, m = len(roles), len(target)
    min_diagonal = min(m - n, 0) - spare
    max_diagonal = max(m - n, 0) + spare
    # Edits may not create a system turn or go past the end of the target.
    target_penalty = [
        math.inf if target_role in ("s", END) else 0 for target_role in target + END
    ]
    next_row = [math.inf] * m + [0, math.inf]
    backpointers = [["I"] * m]
    for j in reversed(range(m if closing else 0)):
        next_row[j] = next_row[j + 1] + costs.insert + target_penalty[j]
    for i in reversed(range(n)):
        fault_costs = {BLANK: math.inf, DUPLICATE: math.inf, TRUNCATED: costs.truncated}
        keep_cost = fault_costs.get(faults[i], 0)
        row = [math.inf] * (m + 2)
        row_edits = [""] * (m + 1)
        for j in range(min(i + max_diagonal, m), max(i + min_diagonal, 0) - 1, -1):
            row[j], row_edits[j] = min(
                (next_row[j] + costs.delete, "D"),
                (row[j + 1] + costs.insert + target_penalty[j], "I"),
                (
                    (next_row[j + 1] + keep_cost, "K")
                    if target[j : j + 1] == roles[i]
                    else (
                        next_row[j + 1] + keep_cost + costs.rerole + target_penalty[j],
                        "R",
                    )
                ),
            )
        next_row = row
        backpointers.append(row_edits)
    if next_row[0] == math.inf:
        return _INFEASIBLE_REPAIR
    edit_script, i, j = "", 0, 0
    while (i, j) != (n, m):
        edit = backpointers[n - i][j]
        edit_script = edit_script + edit
        i = i + (edit != "I")
        j = j + (edit != "D")
    return next_row[0], edit_script


def crossings(roles: str, faults: str, is_last: bool, costs: EditCosts) -> list[dict]:
    """Return a chunk's feasible state transitions, sorted by edit script.

    Each transition holds the repair ``cost`` from boundary state ``after`` to state ``until``.
    """
    # Cache alignments: three of the four states expect a user turn next, so they share most targets.
    align = cache(_align_to_target)
    repairs = [
        (
            *_search_targets(roles, faults, from_state, to_state, costs, align),
            from_state,
            to_state,
        )
        for from_state in f"{START}sua"
        for to_state in (END if is_last else f"{START}sua")
    ]
    return [
        {"after": from_state, "until": to_state, "cost": cost}
        for cost, _, from_state, to_state in sorted(
            repairs, key=lambda repair: repair[1]
        )
        if cost < math.inf
    ]


def select_boundary_states(chunk_transitions: Sequence[list[dict]]) -> str:
    """Return the boundary states of the best overall repair, given each chunk's ``crossings``.

    A chunk's edit scripts are prefix-free, so the first chunk that differs breaks a tie.
    """
    cost_to_end, successors_by_chunk = {END: 0}, []
    for transitions in reversed(chunk_transitions):
        min_costs, successors = {}, {}
        for transition in transitions:
            total_cost = transition["cost"] + cost_to_end.get(
                transition["until"], math.inf
            )
            if total_cost < min_costs.get(transition["after"], math.inf):
                min_costs[transition["after"]], successors[transition["after"]] = (
                    total_cost,
                    transition["until"],
                )
        cost_to_end = min_costs
        successors_by_chunk.append(successors)
    states = [START]
    for successors in reversed(successors_by_chunk):
        states.append(successors[states[-1]])
    return "".join(states)


def iter_repaired_turns(
    roles: str, edit_script: str, from_state: str
) -> Iterator[dict]:
    """Apply an edit script and yield one dict per output turn.

    ``source`` is the input turn's index (None if inserted), and ``role`` is the newly assigned
    role (None if unchanged).
    """
    source_index, prev_role = 0, from_state
    for edit in edit_script:
        if edit != "D":
            role = None if edit == "K" else "assistant" if prev_role == "u" else "user"
            prev_role = (role or roles[source_index])[0]
            yield {"source": None if edit == "I" else source_index, "role": role}
        source_index += edit != "I"
