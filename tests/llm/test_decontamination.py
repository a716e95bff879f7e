"""Tests for benchmark decontamination. All benchmark items defined in this file are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import decontamination
from shelfcast.llm.decontamination import ContaminationSettings, find_contamination
from shelfcast.llm.queries import benchmark_contamination
from shelfcast.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from shelfcast.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import random_text, read_sample_rows, texts
from tests.support import create_df, settings, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(docs, items, ngram_size=10):
    """Yield each document's ID, word count, matched word positions and matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - ngram_size, 0) + 1 if tokens else 0):
            item_ids_by_ngram[tokens[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def assert_matches_reference(result_df, docs, items, ngram_size=10):
    rows = result_df.collect()
    assert all(
        a.end < b.start for row in rows for a, b in zip(row.spans, row.spans[1:])
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.spans for i in range(*span)],
            row.item_ids,
        )
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_contamination(docs, items, ngram_size), key=repr
    )


def build_overlapping_case():
    """Build documents and mixed-length items whose tiny vocabulary causes overlaps and near misses."""
    rng = random.Random(3)

    def generate_text(num_words, vocabulary):
        return " ".join(rng.choices(vocabulary, k=num_words))

    items = [(i, generate_text(rng.randint(4, 9), "abc")) for i in range(25)]
    items += [(30, "e"), (31, "d a"), (32, "d d b")]
    return [
        (i, generate_text(rng.randint(0, 400), "abc" * 9 + "dde")) for i in range(60)
    ], items


def test_job_matches_reference(spark, corpus_dir):
    docs, items = (
        [tuple(row.values())[:2] for row in read_sample_rows(corpus_dir, table)]
        for table in ("documents", "benchmark")
    )
    expected = []
    for doc_id, num_words, matched_positions, item_ids in reference_contamination(
        docs, items
    ):
        checksum = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(matched_positions),
                len(item_ids),
                checksum,
                bool(matched_positions),
            )
        )
    assert collect_sorted(benchmark_contamination(spark, corpus_dir)) == sorted(
        expected
    )
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 5


@pytest.mark.parametrize(("slots", "broadcast_limit"), [(1 << 20, "1000000"), (7, "0")])
def test_matches_mixed_length_patterns_at_any_hash_table_size(
    spark, slots, broadcast_limit
):
    docs, items = build_overlapping_case()
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result_df = find_contamination(
            texts(spark, docs),
            create_df(spark, ITEMS_SCHEMA, items),
            ContaminationSettings(6, slots),
        )
        assert_matches_reference(result_df, docs, items, 6)


def test_exact_comparison_resolves_hash_collisions(spark, monkeypatch):
    original_hashes = TokenizedTexts.hashes
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda *args: original_hashes(*args) & 0
    )
    docs, items = build_overlapping_case()
    result_df = find_contamination(
        texts(spark, docs[:9]),
        create_df(spark, ITEMS_SCHEMA, items),
        ContaminationSettings(6),
    )
    assert_matches_reference(result_df, docs[:9], items, 6)


def test_scan_skips_most_words_in_uncontaminated_text(spark, monkeypatch):
    items_df = create_df(
        spark, ITEMS_SCHEMA, [(i, random_text(i, 40)) for i in range(50)]
    )
    search_tables = decontamination._build_search_tables(
        decontamination._extract_patterns(items_df, 10),
        ContaminationSettings.most_slots,
    )
    hash_counts = []
    original_hashes = TokenizedTexts.hashes

    def spy_hashes(tokenized, starts, lengths):
        hash_counts.append(len(starts))
        return original_hashes(tokenized, starts, lengths)

    monkeypatch.setattr(TokenizedTexts, "hashes", spy_hashes)
    text = f"{random_text(99, 20_000)} {random_text(7, 11)}"
    starts, _ = search_tables.candidates(
        TokenizedTexts.split(pa.array([text]), ALPHANUMERIC_TRANSLATION)
    )
    assert {20_000, 20_001} <= set(starts) and len(starts) < 5
    assert sum(hash_counts) < 20_000 / 6


def test_handles_edge_case_documents_and_items(spark):
    question = "Which of the 3 naïve rules, if any, gives the Answer here?"
    items = [
        (2, question),
        (2, question),
        (10, question.upper()),
        (3, None),
        (4, " ?! "),
        (5, ""),
    ]
    items += [
        (None, "no id at all"),
        (6, "語彙"),
        (7, random_text(1, 30_000)),
        (2, "a second text"),
    ]
    cases = [
        None,
        "",
        "_-_",
        question,
        question.replace(" ", "_\n"),
        question.replace("ï", "Ï"),
    ]
    cases += [
        *question.split("rules"),
        "NO ID AT ALL; a second text",
        "語彙 語彙語",
        "z" * 100_000,
    ]
    cases += [f"{random_text(2, 200_000)} {random_text(1, 25)}"]
    docs = [
        (None, question),
        (None, None),
        (3, question),
        (3, "other"),
        *enumerate(cases),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("row", "spans", "phrase", "found", "n_words")
    }
    input_dfs = texts(spark, docs).coalesce(1), create_df(spark, ITEMS_SCHEMA, items)
    result_df = find_contamination(
        *(df.withColumns(conflicting_columns) for df in input_dfs)
    )
    assert_matches_reference(result_df, docs, items)


def test_handles_empty_inputs(spark):
    docs_df = texts(spark, [(1, "one two")])
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "one")])
    assert collect_sorted(find_contamination(docs_df, items_df.limit(0))) == [
        (1, 2, [], [])
    ]
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
