"""Tests for conversation repair. All chat turns in this file are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.alignment import (
    END,
    START,
    EditCosts,
    find_min_cost_repair,
    select_boundary_states,
    crossings,
)
from shelfcast.llm.conversations import repair_conversations, summarize_repairs
from shelfcast.llm.queries import conversation_repairs
from shelfcast.llm.tables import CONVERSATIONS
from shelfcast.operators.lookups import BROADCAST_LIMIT_SETTING
from tests import support
from tests.llm.corpus import read_sample_rows
from tests.support import create_df, physical_plan, collect_sorted


def brute_force_repair(roles, defects, costs=EditCosts()):
    """Find the cheapest repair by trying every edit, with up to two insertions around each turn."""
    insertions = [
        (len(new_roles) * costs.insert, "I" * len(new_roles), new_roles)
        for new_roles in ("", "u", "a", "ua")
    ]
    choices = [insertions]
    for role, defect in zip(roles, defects):
        penalty = costs.truncated * (defect == "t")
        keep_edits = [
            (penalty, "K", role),
            *((penalty + costs.rerole, "R", new_role) for new_role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_edits * (defect not in "bd"))],
            insertions,
        ]
    repairs = (zip(*edits) for edits in product(*choices))
    return min(
        (sum(cost), "".join(audit))
        for cost, audit, result in repairs
        if re.fullmatch("(s?(ua)+)?", "".join(result))
    )


def dynamic_programming_repair(roles, defects, costs=EditCosts()):
    """Iterate over the turns in reverse, tracking the cheapest suffix repair per previous role."""
    next_role = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {
        "": (0, ""),
        "s": (2 * costs.insert, "II"),
        "u": (costs.insert, "I"),
        "a": (0, ""),
    }
    for role, defect in zip(roles[::-1], defects[::-1]):
        penalty, suffix_best, best = costs.truncated * (defect == "t"), best, {}
        for prev_role in next_role:
            edits = [(costs.delete, "D", prev_role)]
            if defect not in "bd":
                edits.append((penalty + costs.rerole, "R", next_role[prev_role]))
                edits += [(penalty, "K", role)] * (
                    role == next_role[prev_role] or (prev_role, role) == ("", "s")
                )
            best[prev_role] = min(
                (cost + suffix_best[state][0], edit + suffix_best[state][1])
                for cost, edit, state in edits
            )
        with_insert = {
            prev_role: (costs.insert + best[state][0], f"I{best[state][1]}")
            for prev_role, state in next_role.items()
        }
        best = {
            prev_role: min(best[prev_role], with_insert[prev_role])
            for prev_role in next_role
        }
    return best[""]


def reference_report(turns):
    """Return defect counts, repair and checksum for a conversation's ``(turn, role, text)`` rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = "", set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        defects += (
            "b"
            if not last_char
            else "d" if is_duplicate else "-" if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    roles = "".join(role[:1] or "-" for _, role, _ in turns)
    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(roles)
    )
    cost, audit = dynamic_programming_repair(roles, defects)
    lines, remaining = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(remaining)
        expected_role = "assistant" if lines and lines[-1].startswith("u") else "user"
        lines += [f"{role if edit == 'K' else expected_role}:{text}"] * (edit != "D")
    checksum = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *map(defects.count, "bdt"), invalid_transitions, cost, audit, checksum


def reference_reports(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return {
        conv_id: reference_report(turns) for conv_id, turns in conversations.items()
    }


def index_by_conv_id(summary_df):
    rows = summary_df.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: row[1:] for row in rows}


def random_turns(conv_id, num_turns, rng):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usr", "User", "", None]
    endings = [".", "!", "?", ". \n", ".", ".", "", ".\xa0"]
    for turn in range(num_turns):
        text = f"line {rng.randrange(3 * num_turns)}{rng.choice(endings)}"
        text = rng.choice([text] * 15 + [None, "", " \t\n"])
        turn_number = rng.choice([turn] * 12 + [None, turn + 1, 3 * turn])
        yield from [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
            [1] * 9 + [3]
        )


def turn_patterns_strategy(max_turns):
    turn = st.tuples(st.sampled_from("suaua-"), st.sampled_from("----tbd"))
    turns = st.lists(turn, min_size=1, max_size=max_turns)
    return turns.map(lambda turns: tuple(map("".join, zip(*turns))))


edit_costs_strategy = st.just(EditCosts()) | st.builds(
    EditCosts,
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(0, 5),
)


@settings(max_examples=60, deadline=None)
@given(turn_patterns_strategy(3), edit_costs_strategy)
def test_alignment_matches_brute_force(pattern, costs):
    expected = brute_force_repair(*pattern, costs)
    assert find_min_cost_repair(*pattern, START, END, costs) == expected
    assert dynamic_programming_repair(*pattern, costs) == expected


@settings(max_examples=300, deadline=None)
@given(turn_patterns_strategy(40), edit_costs_strategy, st.integers(1, 12))
def test_banded_and_chunked_alignment_find_optimal_repair(pattern, costs, chunk_size):
    expected = dynamic_programming_repair(*pattern, costs)
    assert find_min_cost_repair(*pattern, START, END, costs) == expected
    offsets = range(0, len(pattern[0]), chunk_size)
    chunks = [
        [sequence[offset : offset + chunk_size] for sequence in pattern]
        for offset in offsets
    ]
    boundary_states = select_boundary_states(
        [crossings(*chunk, chunk is chunks[-1], costs) for chunk in chunks]
    )
    repairs = [
        find_min_cost_repair(*chunk, *states, costs)
        for chunk, states in zip(chunks, pairwise(boundary_states))
    ]
    assert (
        sum(cost for cost, _ in repairs),
        "".join(audit for _, audit in repairs),
    ) == expected


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    messages += [("assistant", " "), ("user", "And the")]
    rows = [(7, turn, *message) for turn, message in zip([0, 1, 2, 3, 6, 7], messages)]
    row = repair_conversations(create_df(spark, CONVERSATIONS.ddl, rows)).first()
    assert row[:-1] == (7, 0, 1, 2, 1, 1, 1, 2, 15, "KKDRDD")
    assert row.repaired == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", "Hello."),
    ]


def test_job_matches_reference_with_single_shuffle(spark, corpus_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(corpus_dir, "conversations")
    ]
    assert index_by_conv_id(
        conversation_repairs(spark, corpus_dir)
    ) == reference_reports(rows)
    plan = physical_plan(
        repair_conversations(create_df(spark, CONVERSATIONS.ddl, rows))
    )
    assert plan.count("Exchange") == plan.count("align(") == 1


@pytest.mark.parametrize(
    ("piece_turns", "broadcast_limit"), [(32, "1000000"), (5, "0")]
)
def test_repairs_malformed_and_long_conversations_at_any_chunk_size(
    spark, piece_turns, broadcast_limit
):
    rng = random.Random(1)
    turn_counts = {None: 90, -1: 700} | {
        conv_id: rng.randint(1, 12) for conv_id in range(60)
    }
    rows = [
        row
        for conv_id, num_turns in turn_counts.items()
        for row in random_turns(conv_id, num_turns, rng)
    ]
    rows += [(100, None, None, None)] * 2 + [(101, 0, "user", "Again.")] * 300
    rows += [
        (102, 0, "user", "long " * 200_000 + "?"),
        (102, 2**40, "assistant", "é語."),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("piece", "n_pieces", "cost", "turns", "place")
    }
    turns_df = (
        create_df(spark, CONVERSATIONS.ddl, rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    with support.settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        chunks_df = repair_conversations(turns_df, piece_turns=piece_turns)
        assert index_by_conv_id(summarize_repairs(chunks_df)) == reference_reports(rows)
    input_turn_count = F.length(F.replace("audit", F.lit("I")))
    max_size_exprs = (
        F.max(F.when(F.col("n_pieces") > 1, input_turn_count)),
        F.max(input_turn_count) <= 2 * piece_turns,
    )
    assert collect_sorted(chunks_df.agg(*max_size_exprs, F.sum(input_turn_count))) == [
        (piece_turns, True, len(rows))
    ]


def test_empty_input_returns_no_rows(spark):
    chunks_df = repair_conversations(create_df(spark, CONVERSATIONS.ddl, []))
    assert summarize_repairs(chunks_df).collect() == []


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
