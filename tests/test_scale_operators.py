"""Tests that lookup joins, ranks and quantiles are exact regardless of partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.lookups import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    find_hot_keys,
)
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.ranking import with_rank
from shelfcast.plans import evaluation, evaluation_sql, features, features_sql
from tests.support import (
    assert_matches_sql,
    column,
    final_plan,
    create_df,
    settings,
    collect_sorted,
)

# Disable broadcast joins and partition coalescing so small data is planned like a large table.
LARGE_TABLE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third duplicates of key 7, one third null) and a lookup."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id") % 1000)
    df = spark.range(90_000, numPartitions=48).select(key.alias("key"))
    return df, Lookup(
        spark.range(900).selectExpr("id as key", "2 * id as twice"), ["key"]
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed):
    plan = final_plan(join_lookups(*skewed))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_lookup_salts_hot_keys_and_preserves_rows(spark, skewed):
    df, lookup = skewed
    expected = collect_sorted(
        df.join(lookup.table, "key", "left").groupBy("key", "twice").count()
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = join_lookups(df, lookup)
        assert collect_sorted(joined_df.groupBy("key", "twice").count()) == expected
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 0.25 * 90_000
    assert column(find_hot_keys(df, ["key"]), "key") == [None, 7]


def test_large_lookup_supports_maps_and_special_column_names(spark, skewed):
    df = spark.range(3, 4).selectExpr("id AS key", "map(1, 2) AS tags", "5 AS `a.``b`")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert join_lookups(df, skewed[1]).collect() == [(3, {1: 2}, 5, 6)]


def test_lookup_size_estimate_includes_string_length(spark):
    lookup = Lookup(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), 5000)), ["id"]
    )
    with settings(spark, LARGE_TABLE_SETTINGS | {BROADCAST_LIMIT_SETTING: "10000"}):
        assert "_salt" in final_plan(join_lookups(spark.range(5), lookup))


def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 6, 2), 0) as team", "hash(id) as score"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        ranked_df = with_rank(df, [F.desc("score")], by=["team"])
        for team_filter, size in (
            ("team is null", 500),
            ("team = 1", 500),
            ("team = 2", 2000),
        ):
            assert column(ranked_df.where(team_filter), "rank", "score") == list(
                range(size, 0, -1)
            )


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tails": rng.standard_cauchy(2001) ** 3,
        "one bucket": 1e9 + rng.random(1500),
        "ties": rng.integers(-1, 2, 1000).astype(float),
        "extremes": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300]),
        "single": np.array([4.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("single", None), ("single", float("nan")), ("empty", None), (None, 1.0)]
    probabilities = {f"q{i}": p for i, p in enumerate([0, 0.013, 0.25, 0.5, 0.75, 1])}
    with settings(spark, LARGE_TABLE_SETTINGS):
        actual = collect_sorted(
            exact_quantiles(
                create_df(spark, "g string, x double", rows), "x", probabilities, ["g"]
            )
        )
    assert [name for name, *_ in actual] == sorted(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values())), rel=1e-14
        )


def test_quantiles_without_grouping_columns(spark):
    assert collect_sorted(exact_quantiles(spark.range(10), "id", {"median": 0.5})) == [
        (4.5,)
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.build_feature_table, features_sql.BUILD_FEATURE_TABLE),
        (
            evaluation.skill_over_naive_by_horizon,
            evaluation_sql.SKILL_OVER_NAIVE_BY_HORIZON,
        ),
    ],
    ids=["features", "skill"],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, dirty_dir, job, sql):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_matches_sql(job(spark, dirty_dir), sql, dirty_dir)
