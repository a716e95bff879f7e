"""Union, unpivot and explode helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_measure, all_not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a ``label_col`` column naming each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], label_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``measures`` to long format, with names in ``label_col`` and values in ``value``."""
    measures_df = df.select(
        *id_cols, *(as_measure(name).alias(name) for name in measures)
    )
    return measures_df.unpivot(list(id_cols), list(measures), label_col, "value")


def explode_levels(
    df: DataFrame, levels: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one per aggregation ``level``, with its ``member`` and ``keep_cols``.

    Members are cast to string. A null member excludes the row from that level only.
    """
    members = (
        F.struct(F.lit(level).alias("level"), member.cast("string").alias("member"))
        for level, member in levels.items()
    )
    return df.select(*keep_cols, F.inline(F.array(*members))).where(
        all_not_null("member")
    )
