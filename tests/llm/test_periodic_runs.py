import hashlib
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.periodic_runs import RunThresholds, detect_runs, summarize_runs
from shelfcast.llm.queries import periodic_runs
from shelfcast.llm.tandem_repeats import find_runs, lcp_array, suffix_array
from tests.llm.corpus import random_text, read_sample_rows, texts, words
from tests.support import physical_plan, collect_sorted


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_runs(items, min_length=24, min_repeats=3):
    """Find runs by brute force, trying periods in ascending order so each gets its smallest."""
    symbol_ids, period_by_span = {}, {}
    symbols = np.array([symbol_ids.setdefault(item, len(symbol_ids)) for item in items])
    for period in range(1, len(items) // min_repeats + 1):
        matches = np.r_[False, symbols[period:] == symbols[:-period], False]
        starts, stops = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        long_enough = stops + period - starts >= max(min_length, min_repeats * period)
        for start, stop in zip(
            starts[long_enough].tolist(), stops[long_enough].tolist()
        ):
            period_by_span.setdefault((start, stop + period - start), period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_summary(doc_words):
    runs = reference_runs(doc_words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    most_repeated = (None,) * 4
    if runs:
        start, length, period = max(runs, key=lambda run: Fraction(run[1], run[2]))
        most_repeated = start, length, period, 1000 * length // period
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(word for i, word in enumerate(doc_words) if i not in dropped)
    return (
        len(runs),
        *most_repeated,
        sha256(serialized_runs),
        sha256(collapsed),
        len(doc_words),
    )


def fibonacci_word(length):
    shorter, longer = "a", "ab"
    while len(longer) < length:
        shorter, longer = longer, longer + shorter
    return longer[:length]


repetitive_sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 6)),
    max_size=8,
).map(
    lambda parts: [symbol for pattern, repeats in parts for symbol in pattern * repeats]
)


@settings(max_examples=400, deadline=None)
@given(repetitive_sequences, st.integers(1, 4), st.integers(0, 14), st.integers(2, 4))
def test_find_runs_matches_brute_force(pattern, repeats, min_length, min_repeats):
    symbols = pattern * repeats
    runs = find_runs(np.array(symbols, np.int64), min_length, min_repeats)
    assert list(zip(*runs.tolist())) == reference_runs(symbols, min_length, min_repeats)


@settings(deadline=None)
@given(repetitive_sequences.filter(len))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    order, inverse = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in order] == suffixes
    assert inverse[order].tolist() == list(range(len(symbols)))
    expected_lcp = [
        max(k for k in range(len(previous) + 1) if previous[:k] == current[:k])
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(np.append(symbols, -1), order, inverse).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


def test_job_matches_reference_without_shuffle(spark, corpus_dir):
    result = periodic_runs(spark, corpus_dir)
    docs = read_sample_rows(corpus_dir, "documents")
    expected = sorted((d["doc_id"], *reference_summary(words(d["text"]))) for d in docs)
    assert collect_sorted(result) == expected and any(row[1] for row in expected)
    plan = physical_plan(result)
    assert "Exchange" not in plan and plan.count("search(") == 1


def test_run_is_collapsed_to_first_period(spark):
    text = "Buy\tnow: " + "best cheap offer\n" * 9 + "best regards"
    row = detect_runs(texts(spark, [(1, text)])).first()
    assert [tuple(run) for run in row.runs] == [(2, 28, 3)]
    assert row.collapsed == "Buy now: best cheap offer regards" and row.text == text


def test_edge_case_texts(spark):
    cases = [None, "", " \n\t", "a " * 23, "a " * 24, "a " * 12, "a " * 12, "a A " * 12]
    cases += ["é\xa0語 🙂\v\0\r" * 10, ("x " * 30 + "y ") * 3, "a " * 25 + "b " * 25]
    cases += [
        "w" * 100_000,
        " ".join(fibonacci_word(3000)),
        f"{random_text(1, 9)} " * 3,
    ]
    rows = [(None, "a b " * 15), (0, None), *enumerate(cases)]
    conflicting_columns = {
        name: F.lit("x") for name in ("runs", "best", "start", "collapsed")
    }
    result = summarize_runs(
        detect_runs(texts(spark, rows).coalesce(1).withColumns(conflicting_columns))
    )
    assert collect_sorted(result) == [
        (i, *reference_summary(words(text))) for i, text in rows
    ]
    assert detect_runs(texts(spark, [])).collect() == []


def test_very_long_texts_are_searched_in_full(spark):
    period = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, "a " * 300_000), (2, f"start {period} {period} {period} w0 end")]
    first, second = detect_runs(texts(spark, rows)).orderBy("doc_id").collect()
    assert (first.runs, first.collapsed) == ([(0, 300_000, 1)], "a")
    assert (second.runs, second.collapsed) == (
        [(1, 180_001, 60_000)],
        f"start {period} end",
    )


def test_thresholds_require_at_least_two_repeats():
    with pytest.raises(ValueError, match="at least twice"):
        RunThresholds(least_repeats=1)
