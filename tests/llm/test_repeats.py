import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import shards
from shelfcast.llm.arrays import RaggedArray
from shelfcast.llm.fragments import split_into_fragments, decode, encode
from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.suffix_arrays import TieredSuffixIndex, SuffixArray
from tests.llm.corpus import replace_words, random_text, read_sample_rows, texts
from tests.support import collect_sorted


def reference_repeat_masks(rows, length=50):
    """Yield each row's bytes and a boolean mask of the bytes to remove."""
    contents = [(text or "").encode() for _, text in rows]
    min_doc_ids = {}
    for (doc_id, _), content in zip(rows, contents):
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for (doc_id, _), content in zip(rows, contents):
        removed = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if min_doc_ids[content[start : start + length]] < doc_id:
                removed[start : start + length] = True
        yield np.frombuffer(content, np.uint8), removed


def generate_overlapping_texts(seed, count):
    """Generate texts by concatenating overlapping substrings of a few passages, some periodic."""
    rng = random.Random(seed)
    passages = [random_text(1, 60), random_text(2, 60, "aé語\0"), "ab" * 99, "z" * 200]

    def sample_substring():
        passage = rng.choice([*passages, random_text(rng.getrandbits(30), 30)])
        return passage[rng.randrange(100) :][: rng.randint(20, 90)]

    ids = rng.sample(range(-count, count), count)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randrange(5))))
        for doc_id in ids
    ]


@pytest.mark.parametrize("length", [32, 50, 77])
def test_tiered_index_finds_all_repeats_and_keeps_one_level_per_set_bit(length):
    rows = generate_overlapping_texts(length, 260)
    suffix_index = TieredSuffixIndex(length)
    masks = {doc_id: np.zeros(len(text.encode()), bool) for doc_id, text in rows}
    for batch_number in range(1, 14):
        ids, batch = zip(*rows[20 * (batch_number - 1) : 20 * batch_number])
        fragments = split_into_fragments(
            RaggedArray.from_binary(pa.array(batch)),
            np.array(ids),
            np.zeros(20),
            length,
        )
        for doc_id, _, start, end in suffix_index.add(
            decode(encode(fragments, length), length)
        ):
            masks[doc_id][start:end] = True
        assert [level.batches for level in suffix_index.levels] == [
            n for n in (8, 4, 2, 1) if batch_number & n
        ]
    for actual, (_, expected) in zip(
        masks.values(), reference_repeat_masks(rows, length)
    ):
        assert actual.tolist() == expected.tolist()


def test_job_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(corpus_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(content),
            removed.sum(),
            (np.diff(removed.astype(int), prepend=0) == 1).sum(),
            hashlib.sha256(content[~removed]).hexdigest(),
        )
        for (doc_id, _), (content, removed) in zip(rows, reference_repeat_masks(rows))
    ]
    assert collect_sorted(repeated_passages(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "most_parts", [4096, 4], ids=["dealt at once", "dealt in three stages"]
)
def test_splitting_hot_passage_across_shards_preserves_results(
    spark, monkeypatch, most_parts
):
    monkeypatch.setattr(shards, "_MOST_PARTS", most_parts)
    line = "this line is in nearly every text, and short"
    rows = [
        (i, f"{random_text(i % 900, 3)} {line} {random_text(i % 1100, 3)}")
        for i in range(1000, 4000)
    ]
    rows += generate_overlapping_texts(0, 200)
    find_hot_seeds, hot_seeds = shards._hot_seeds, []
    monkeypatch.setattr(
        shards,
        "_hot_seeds",
        lambda *args: hot_seeds.append(find_hot_seeds(*args)) or hot_seeds[0],
    )
    result = remove_repeats(texts(spark, rows).repartition(5), shard_bytes=10_000)
    expected = [
        (i, bytes(text[~removed]))
        for (i, _), (text, removed) in zip(rows, reference_repeat_masks(rows))
    ]
    assert collect_sorted(result.select("doc_id", "kept_bytes")) == sorted(expected)
    assert len(hot_seeds[0]) > 0


def test_cross_batch_repeats_require_level_scan(spark, monkeypatch):
    rows = [(i, random_text(i % 150, 30)) for i in range(300)]
    docs = texts(spark, rows).repartitionByRange(6, "doc_id")

    def count_fully_removed():
        return remove_repeats(docs, shard_bytes=10_000).where("kept_text = ''").count()

    assert count_fully_removed() == 150
    monkeypatch.setattr(SuffixArray, "scan", lambda *_: (np.zeros(0, int),) * 2)
    assert count_fully_removed() < 50


def test_duplicate_rows_add_no_fragments_or_spans():
    def count_fragments_and_spans(copies):
        ids = [1] + [2] * copies
        batch = pa.record_batch(
            {"doc_id": ids, "version": ids, "text": [random_text(0, 16)] * len(ids)}
        )
        return [
            (fragments.size, len(spans))
            for fragments, spans in shards.read_texts([batch], 50)
        ]

    assert count_fragments_and_spans(20_000) == count_fragments_and_spans(1)


def test_edge_case_rows(spark):
    passage = "x" * 9 + random_text(7, 20)[:41]
    long_text = random_text(0, 900_000)
    cases = [
        (None, passage, passage),
        (1, None, ""),
        (2, "", ""),
        (3, f"{passage}é|{passage}", f"{passage}é|{passage}"),
        (3, f"{passage}é|{passage}", f"{passage}é|{passage}"),
        (4, f"<{passage[:49]}>", f"<{passage[:49]}>"),
        (5, f"a{passage}è", "a"),
        (5, f"bb{passage}{passage}!", "bb!"),
        *[(5, f"c{passage}", "c")] * 3000,
        (6, long_text, long_text),
        (7, replace_words(long_text, 500_000, mark="#"), "#500000"),
    ]
    docs = texts(spark, [case[:2] for case in cases])
    result = remove_repeats(docs.withColumns({"removed": F.lit(1), "_key": F.lit("x")}))
    assert collect_sorted(result.select("doc_id", "kept_text")) == [
        (i, kept_text) for i, _, kept_text in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(texts(spark, [])).collect() == []
