import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import repeat_index
from shelfcast.llm.arrays import RaggedArray
from shelfcast.llm.fragments import split_into_fragments, decode, encode
from shelfcast.llm.queries import repeated_passages, repeated_passages_in_batches
from shelfcast.llm.repeat_index import RepeatIndex, add_in_batches
from shelfcast.llm.suffix_arrays import TieredSuffixIndex, SuffixArray
from shelfcast.sources.files import Folder
from tests.llm.corpus import random_text, texts
from tests.llm.test_repeats import reference_repeat_masks, generate_overlapping_texts
from tests.support import collect_sorted


def test_incremental_runs_match_full_corpus_reference(spark, tmp_path):
    """The frequent line is a hot key only in later levels, and overflows a first-level shard."""
    line = "this line is in nearly every text, and short"
    first = [
        *generate_overlapping_texts(0, 200),
        (900, f"{random_text(0, 3)} {line}"),
        (901, random_text(901, 9000)),
    ]
    second = [
        (i, f"{random_text(i % 900, 3)} {line} {random_text(i % 1100, 3)}")
        for i in range(1000, 3000)
    ]
    third = [
        (i + 5000, text)
        for i, text in [*generate_overlapping_texts(1, 30), *second[::200]]
    ]
    actual, level_sizes = [], []
    for batch in (first, second, third):
        index = RepeatIndex(spark, str(tmp_path), shard_bytes=10_000)
        actual += collect_sorted(
            index.add(texts(spark, batch)).select("doc_id", "kept_bytes")
        )
        level_sizes.append([level.runs for level in index.levels])
    rows = first + second + third
    expected = [
        (i, bytes(text[~removed]))
        for (i, _), (text, removed) in zip(rows, reference_repeat_masks(rows))
    ]
    assert actual == sorted(expected)
    assert [len(sizes) for sizes in level_sizes] == [1, 1, 2] and level_sizes[2][
        0
    ] == level_sizes[1][0] > level_sizes[0][0]
    assert index.levels[0].layout.hot and len(index.superseded()) == 1
    with pytest.raises(ValueError, match="50 bytes"):
        RepeatIndex(spark, str(tmp_path), length=60)


def test_batched_job_matches_single_pass_job(spark, corpus_dir, tmp_path):
    result = repeated_passages_in_batches(spark, corpus_dir, str(tmp_path))
    assert collect_sorted(result) == collect_sorted(
        repeated_passages(spark, corpus_dir)
    )
    assert RepeatIndex(spark, str(tmp_path)).batches == 3


def test_each_row_is_assigned_to_exactly_one_batch(spark, tmp_path):
    text = random_text(1, 40)
    index = RepeatIndex(spark, str(tmp_path))
    cases = [
        (None, text, text),
        *[(-5, text, text)] * 4,
        (2**62 + 1, f"<{text}>", "<>"),
    ]
    docs = texts(spark, [case[:2] for case in cases])
    assert (
        collect_sorted(
            add_in_batches(index, docs, 4).select("doc_id", "text", "kept_text")
        )
        == cases
    )
    assert index.batches == 2
    with pytest.raises(ValueError, match="at least one batch"):
        add_in_batches(index, docs, 0)


def test_handles_edge_case_rows_retry_and_stale_writer(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped for the test")

    text_a = random_text(1, 40)
    text_b = random_text(2, 40)
    index = RepeatIndex(spark, str(tmp_path))
    stale_index = RepeatIndex(spark, str(tmp_path))
    assert index.add(texts(spark, [])).collect() == [] and index.levels == []
    index.add(texts(spark, [(5, text_a)]))
    cases = [
        (None, text_a, text_a),
        (1, text_a, text_a),
        (6, None, ""),
        (7, f"<{text_b}>", f"<{text_b}>"),
    ]
    cases += [(8, f"[{text_b}]", "[]")] * 2 + [(9, f"({text_a})", "()")]
    batch = texts(spark, [case[:2] for case in cases]).withColumn("removed", F.lit(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_json", fail_publish)
        index.add(batch)
    assert RepeatIndex(spark, str(tmp_path)).levels == index.levels
    retried = index.add(batch).select("doc_id", "kept_text")
    assert collect_sorted(retried) == [(i, kept_text) for i, _, kept_text in cases]
    assert index.batches == 3 and index.superseded() == []
    with pytest.raises(FileExistsError):
        stale_index.add(texts(spark, []))


@pytest.mark.parametrize("length, share", [(32, 0.4), (50, 0.85), (77, 1.0)])
def test_pages_round_trip_and_are_smaller_than_materialized_suffixes(length, share):
    ids, doc_texts = zip(
        *generate_overlapping_texts(length, 200), (900, random_text(900, 9000))
    )
    fragments = split_into_fragments(
        RaggedArray.from_binary(pa.array(doc_texts)),
        np.array(ids),
        np.zeros(len(ids)),
        length,
    )
    suffix_index = TieredSuffixIndex(length)
    spans = suffix_index.add(decode(encode(fragments, length), length))
    pages = pa.table(repeat_index._to_pages(0, suffix_index, spans))
    suffixes = suffix_index.levels[0].suffixes
    restored = repeat_index._load_suffix_array(pages[::-1], length).suffixes
    assert encode(restored, length) == encode(suffixes, length)
    materialized_pages = (
        suffixes.take(slice(start, start + 512))
        for start in range(0, suffixes.size, 512)
    )
    materialized_bytes = sum(len(encode(page, length)) for page in materialized_pages)
    assert pages.select(["suffixes", "order"]).nbytes < share * materialized_bytes


def test_batch_writes_one_level_and_only_requested_columns(
    spark, tmp_path, monkeypatch
):
    docs = texts(spark, [(i, random_text(i % 20, 40)) for i in range(40)])
    writer_cls, written_columns = type(docs.write), []
    original_parquet = writer_cls.parquet

    def write_and_record_columns(self, path):
        original_parquet(self, path)
        written_columns.extend(spark.read.parquet(path).columns)

    monkeypatch.setattr(writer_cls, "parquet", write_and_record_columns)
    index = RepeatIndex(spark, str(tmp_path))
    result = add_in_batches(index, docs, 2, lambda df: df.select("doc_id", "kept_text"))
    assert collect_sorted(result) == [
        (i, random_text(i, 40) if i < 20 else "") for i in range(40)
    ]
    assert len(index.levels) == 1 and written_columns.count("suffixes") == 2
    assert not {"text", "kept_bytes", "fragments"} & set(written_columns)


def test_level_with_materialized_suffixes_is_scanned_and_merged(
    spark, tmp_path, monkeypatch
):
    def to_materialized_pages(shard, suffix_index, spans):
        suffixes = SuffixArray.merge(suffix_index.levels).suffixes
        page = {"shard": [shard], "page": [0], "runs": [suffixes.size]}
        page |= {"suffixes": [encode(suffixes, 50)], "order": pa.nulls(1, pa.binary())}
        return pa.record_batch(page | {"spans": [spans.tobytes()]})

    text = random_text(1, 900)
    with monkeypatch.context() as patch:
        patch.setattr(repeat_index, "_to_pages", to_materialized_pages)
        RepeatIndex(spark, str(tmp_path)).add(texts(spark, [(1, text)]))
    state = json.loads(next(tmp_path.glob("family-*.json")).read_text())
    del state["levels"][0]["size"]
    Folder(spark, str(tmp_path)).publish_json(
        "family-000000000002.json", state | {"batches": 2}
    )
    index = RepeatIndex(spark, str(tmp_path))
    for doc_id, passage, expected_levels in ((2, text[100:160], 2), (3, text, 1)):
        result = index.add(texts(spark, [(doc_id, f"<{passage}>")]))
        assert (
            collect_sorted(result.select("kept_text")) == [("<>",)]
            and len(index.levels) == expected_levels
        )
