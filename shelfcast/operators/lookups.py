"""Skew-aware many-to-one joins to lookup tables of any size.

Each lookup table is materialized once and its size estimated. A small one is broadcast to avoid a
shuffle. A large one uses a salted shuffle join that spreads every hot key over several tasks.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_of, null_to_zero, all_not_null
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import stage

BROADCAST_LIMIT_SETTING = "spark.shelfcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16
# Hot keys are detected from a sample. This affects only load balancing, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# A key is hot above this fraction of the average partition size. Its splits are assigned to tasks
# at random, so they must be much smaller than a partition to balance out.
_HOT_KEY_SHARE = 0.25
_SPLITS_PER_SHARE = 64


@dataclass(frozen=True)
class Lookup:
    """A table of simple-typed columns, unique on the keys ``on``, joined ``left`` or ``inner``."""

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False


def group_statistics(
    df: DataFrame, by: Sequence[str], statistics: Mapping[str, Column]
) -> Lookup:
    """Build a lookup of aggregates per group, excluding rows with a null in ``by``."""
    aggregates = [value.alias(name) for name, value in statistics.items()]
    return Lookup(df.where(all_not_null(*by)).groupBy(*by).agg(*aggregates), by)


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Add the columns of every lookup to ``df``. The lookup tables are materialized eagerly."""

    def stage_and_plan(lookup: Lookup) -> tuple[Lookup, DataFrame | None]:
        staged = replace(lookup, table=stage(lookup.table))
        return staged, plan_lookup_join(df, staged)

    joined_df = df
    for lookup, hot in run_concurrently(df.sparkSession, stage_and_plan, lookups):
        joined_df = join_as_planned(joined_df, lookup, hot)
    return joined_df


def plan_lookup_join(df: DataFrame, lookup: Lookup) -> DataFrame | None:
    """Return None if the lookup is small enough to broadcast, or else the hot keys to salt."""
    return None if is_broadcastable(lookup.table) else find_hot_keys(df, lookup.on)


def join_as_planned(df: DataFrame, lookup: Lookup, hot: DataFrame | None) -> DataFrame:
    """Run a broadcast join if ``hot`` is None, or else a salted join.

    ``hot`` comes from ``plan_lookup_join``, for this lookup or one with the same keys and size.
    """
    if hot is None:
        return join_on(
            df, F.broadcast(lookup.table), lookup.on, lookup.how, lookup.nulls_match
        )
    return _salted_join(df, lookup, hot)


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on columns with the same names, leaving the left side's columns unchanged."""
    equal = F.equal_null if nulls_match else operator.eq
    right_keys = {name: f"_right_{name}" for name in on}
    condition = all_of(
        equal(F.col(name), F.col(alias)) for name, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys too frequent for one task, each with the number of ``_splits`` it needs.

    Each hot key exceeds a fixed fraction of the average shuffle partition size, so their number
    is bounded by a multiple of the partition count, regardless of data size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        df.select(*on).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*on).count()
    )
    partition_share = (
        F.col("count") * num_partitions / counts_df.agg(F.sum("count")).scalar()
    )
    num_splits = F.ceil(partition_share * _SPLITS_PER_SHARE).cast("int")
    return stage(
        counts_df.where(partition_share > _HOT_KEY_SHARE).select(
            *on, num_splits.alias("_splits")
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a table of scalars and arrays fits the broadcast limit, by estimated size."""
    limit_bytes = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type == "string":
            row_bytes += null_to_zero(F.octet_length(name))
        elif data_type.startswith("array"):
            string_bytes = F.octet_length(F.col(name).cast("string"))
            row_bytes += null_to_zero(
                string_bytes + _BYTES_PER_FIELD * F.array_size(name).cast("long")
            )
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0] <= int(limit_bytes)


def comparable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can hash and compare: those without maps or variants."""
    return [
        name
        for name, data_type in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b(?!:)", data_type)
    ]


def _salted_join(df: DataFrame, lookup: Lookup, hot: DataFrame) -> DataFrame:
    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        with_splits_df = join_on(
            table, F.broadcast(hot), lookup.on, "left", nulls_match=True
        )
        return with_splits_df.withColumn("_salt", salt).drop("_splits")

    num_splits = F.coalesce("_splits", F.lit(1))
    # The column values spread distinct rows and the partition ID spreads exact duplicates. Neither
    # depends on row order, so a retried task assigns every row the same salt as before.
    quoted_cols = (
        "`" + name.replace("`", "``") + "`" for name in comparable_columns(df)
    )
    row_salt = F.pmod(F.hash(*quoted_cols, F.spark_partition_id()), num_splits)
    lookup_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    salted_dfs = add_salt(df, row_salt), add_salt(lookup.table, lookup_salts)
    return join_on(
        *salted_dfs, [*lookup.on, "_salt"], lookup.how, lookup.nulls_match
    ).drop("_salt")
