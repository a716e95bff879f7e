import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import (
    MixSettings,
    cyclic_weights,
    plan_mix,
    repeat_copies,
    with_copies,
)
from shelfcast.llm.queries import source_mix
from tests.llm.corpus import documents, read_sample_rows, words
from tests.support import create_df, physical_plan, collect_sorted

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_allocation(sizes, weights):
    """Allocate 150% of the total size by weight.

    Each source is capped at 200% of its own size, and the excess is redistributed to the others.
    """
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def group_by_source(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return dict(sorted(groups.items(), key=lambda group: (group[0] is None, group[0])))


def assert_balanced(groups):
    sizes = {
        source: sum(row["size"] or 0 for row in rows) for source, rows in groups.items()
    }
    targets = reference_allocation(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(groups)}
    )
    for source, rows in groups.items():
        target = targets[source]
        assert [(r.source_size, r.target) for r in rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(rows)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        rows = [row for row in rows if row["size"]]
        assert sum(row.rate * row["size"] for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        deviation = sum(row.copies * row["size"] for row in rows) - target
        assert abs(deviation) <= max((row["size"] for row in rows), default=0) / 2
        tilts = [math.log(row.rate) / row["size"] for row in rows if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_job_meets_source_targets_without_python_udfs(spark, corpus_dir):
    mixed_df = source_mix(spark, corpus_dir)
    assert_balanced(group_by_source(mixed_df))
    sizes = [
        (d["doc_id"], len(words(d["text"])))
        for d in read_sample_rows(corpus_dir, "documents")
    ]
    assert collect_sorted(
        mixed_df.where("taken = copies * size").select("doc_id", "size")
    ) == sorted(sizes)
    assert "Python" not in physical_plan(mixed_df)


def test_edge_case_mix_is_balanced_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["Z", "a", "b", "b", "b", "é", None]
    rows = [
        (i, rng.choice(sources), int(rng.lognormvariate(4, 1.5)) + 1)
        for i in range(600)
    ]
    rows += [
        (700, "b", 2_000_000),
        (701, "empty", 0),
        (702, "a", None),
        (None, "a", 5),
        rows[0],
    ]
    sizes_df = create_df(spark, DOC_SIZES_SCHEMA, rows).withColumns(
        {"target": F.lit("x"), "tilt": F.lit("x")}
    )

    def apply_mix(df):
        return with_copies(df, plan_mix(df, cyclic_weights(df, (3, 1, 2))))

    baseline_df = apply_mix(sizes_df)
    assert_balanced(group_by_source(baseline_df))
    assert collect_sorted(apply_mix(sizes_df.repartition(7))) == collect_sorted(
        baseline_df
    )
    assert baseline_df.where("doc_id IN (701, 702) AND copies = 0").count() == 2


def test_excludes_sources_without_weight_and_caps_copies(spark):
    sizes_df = create_df(
        spark, DOC_SIZES_SCHEMA, [(1, "in", 10), (2, "in", 30), (3, "out", 500)]
    )
    weights_df = create_df(spark, "source string, weight double", [("in", 1.0)])
    mix_settings = MixSettings(most_copies=3)
    copies_df = repeat_copies(
        with_copies(
            sizes_df, plan_mix(sizes_df, weights_df, mix_settings), mix_settings
        )
    )
    assert sorted(row.doc_id for row in copies_df.collect()) == [1, 1, 1, 2, 2, 2]


def test_long_document_is_counted_and_sampled_without_truncation(spark, tmp_path):
    rows = [(1, "word " * 1_000_000, "en", "a"), (2, "word " * 1_000_000, "en", "b")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(
        source_mix(spark, str(tmp_path)).select("doc_id", "size", "taken")
    )
    assert actual == [(1, 1_000_000, 2_000_000), (2, 1_000_000, 1_000_000)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, DOC_SIZES_SCHEMA, [])
    assert (
        with_copies(
            empty_df, plan_mix(empty_df, cyclic_weights(empty_df, [1]))
        ).collect()
        == []
    )
