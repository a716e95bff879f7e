import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import near_duplicates
from shelfcast.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfcast.llm.queries import duplicate_groups
from shelfcast.llm.superminhash import compute_signatures
from shelfcast.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import replace_words, random_text, read_sample_rows, texts, words
from tests.support import create_df, settings, collect_sorted


def reference_near_duplicates(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        shingles[doc_id] = {hash(tuple(tokens[i : i + shingle_size])) for i in starts}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return sorted(
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    )


def test_early_termination_matches_full_permutation_signature():
    signature_size = 16
    sets = [
        mix64(np.arange(count, dtype=np.uint64) + 100 * count) for count in (1, 3, 90)
    ]
    for elements, signature in zip(
        sets, compute_signatures(RaggedArray.of(sets), signature_size)
    ):
        candidates_by_slot = [[] for _ in range(signature_size)]
        for element in elements:
            permutation = list(range(signature_size))
            random_values = mix64(
                element
                + GOLDEN_GAMMA * np.arange(1, signature_size + 1, dtype=np.uint64)
            ).tolist()
            for rank, random_value in enumerate(random_values):
                swap_index = rank + (
                    (random_value >> 40) * (signature_size - rank) >> 24
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                candidates_by_slot[permutation[rank]].append(
                    (rank << 40) + random_value % 2**40
                )
        assert signature.tolist() == [
            min(candidates) for candidates in candidates_by_slot
        ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    left, right = (
        compute_signatures(RaggedArray.of(list(sets)), 64)
        for sets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 64)


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(path),
        *((900, leaf) for leaf in range(5, 400)),
        (7, 7),
        (2, 1),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = collect_sorted(
            connected_components(create_df(spark, "a long, b long", edges))
        )
    star_roots = [(node, 5) for node in [*range(6, 400), 900]]
    assert roots == [(2, 1), *star_roots, *((node, 1000) for node in range(1001, 1300))]


def test_job_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(corpus_dir, "documents")
    ]
    assert collect_sorted(
        duplicate_groups(spark, corpus_dir)
    ) == reference_near_duplicates(rows, 3, 85)


def test_finds_matches_across_blocks_of_large_cluster_without_broadcast(spark):
    rng = random.Random(3)
    base_text = random_text(1, 150)
    rows = [
        (i, replace_words(base_text, *rng.sample(range(7, 150, 15), 3 + i % 2)))
        for i in range(45)
    ]
    rows += [(100 + i, f"{base_text} {random_text(50 + i, 40)}") for i in range(15)]
    expected = reference_near_duplicates(rows, 5, 93)
    assert sum(not is_canonical for *_, is_canonical in expected) == 19
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result_df = find_near_duplicate_groups(
            texts(spark, rows), SimilaritySettings(5, 93), block_shingles=1000
        )
        assert collect_sorted(result_df) == expected


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = random_text(0, 150_000)
    boundary_words = [f"w{i}" for i in range(22)]
    contents = [
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE",
        "É",
        "é",
        long_text,
        replace_words(long_text, 9),
    ]
    contents += [
        "a " * 99,
        "a a a",
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    rows = list(enumerate(contents))
    docs_df = texts(spark, [*rows, rows[4], (None, "hi there")]).withColumn(
        "group", F.lit("x")
    )
    expected = reference_near_duplicates(rows, 3, 85)
    assert [row[2] for row in expected] == [0, 1, 2, 3, 3, 5, 6, 7, 7, 9, 9, 11, 11, 13]
    actual = collect_sorted(
        find_near_duplicate_groups(docs_df, SimilaritySettings(3, 85))
    )
    assert actual == [(None, 1, None, True), *sorted([*expected, expected[4]])]


def test_skewed_doc_id_is_verified_in_small_tiles(spark, monkeypatch):
    original_verify = near_duplicates._verify
    max_tile_sizes = []

    def spy_verify(tiles_df, contents_df, similarity):
        tile_sizes_df = (
            tiles_df.join(contents_df, ["doc_id", "version"])
            .groupBy("star", "tile")
            .count()
        )
        max_tile_sizes.append(tile_sizes_df.agg(F.max("count")).first()[0])
        return original_verify(tiles_df, contents_df, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    base_text = random_text(0, 200)
    other_text = random_text(1, 200)
    hot_key_texts = [
        *[base_text] * 500,
        *(replace_words(base_text, position) for position in range(200)),
        other_text,
    ]
    rows = [
        *((1, text) for text in hot_key_texts),
        (2, replace_words(base_text, 3, 90)),
        (3, replace_words(other_text, 5)),
    ]
    result_df = find_near_duplicate_groups(
        texts(spark, [*rows, (4, random_text(2, 200))]), block_shingles=5000
    )
    components = collect_sorted(result_df.groupBy("doc_id", "component_id").count())
    assert components == [(1, 1, len(hot_key_texts)), (2, 1, 1), (3, 1, 1), (4, 4, 1)]
    assert max(max_tile_sizes) < 30


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(0, 200)
    rows = [
        (5, text),
        (2, replace_words(text, 7)),
        (2, replace_words(text, 7)),
        (9, None),
        (None, "x"),
    ]
    assert collect_sorted(drop_near_duplicates(texts(spark, rows))) == [
        rows[4],
        rows[1],
        rows[3],
    ]


def test_deduplication_preserves_non_orderable_columns(spark):
    docs_df = texts(spark, [(1, "a b"), (1, "a b"), (2, "a b")]).selectExpr(
        "*", "map(1, 2) AS tags"
    )
    assert drop_near_duplicates(docs_df).collect() == [(1, "a b", {1: 2})]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(texts(spark, [])).collect() == []
