"""Exact and approximate column profiles and distinct counts, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_of, null_to_zero, all_not_null
from shelfcast.operators.panel import nan_to_null

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count and, except for strings, range.

    The input is unpivoted into one value column per data type, so all columns are counted in one
    aggregation and each keeps the sort order of its type.
    """
    dtypes = dict(rows.dtypes)
    value_cols = {
        dtype: f"_slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    null_fields = {
        dtype: F.lit(None).cast(dtype).alias(col) for dtype, col in value_cols.items()
    }

    def build_struct(index: int, name: str) -> Column:
        field = {
            dtypes[name]: nan_to_null(rows, name)
            .cast(dtypes[name])
            .alias(value_cols[dtypes[name]])
        }
        return F.struct(F.lit(index).alias("_column"), *(null_fields | field).values())

    unpivoted_df = rows.select(
        F.inline(F.array(*starmap(build_struct, enumerate(dtypes))))
    )
    # Add a zero-count placeholder per column so that an empty table still yields a row for each.
    placeholders_df = rows.sparkSession.range(len(dtypes), numPartitions=1).select(
        F.col("id").cast("int").alias("_column"),
        *null_fields.values(),
        F.lit(0).alias("count"),
    )
    counts_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns).count().unionByName(placeholders_df)
    )

    def aggregate_as_string(agg_func: Callable[[str], Column]) -> Column:
        non_string_cols = [
            col for dtype, col in value_cols.items() if dtype != "string"
        ]
        agg_exprs = [agg_func(col).cast("string") for col in non_string_cols]
        return F.coalesce(*agg_exprs, F.lit(None).cast("string"))

    is_missing = all_of(map(F.isnull, value_cols.values()))
    null_count = F.sum(F.when(is_missing, F.col("count")))
    null_pct = F.try_divide((100 * null_count).cast("decimal(20,0)"), F.sum("count"))
    return (
        counts_df.groupBy("_column")
        .agg(
            F.get(F.lit(list(dtypes)), "_column").alias("column_name"),
            F.get(F.lit(list(dtypes.values())), "_column").alias("dtype"),
            null_count.alias("null_count"),
            F.bround(null_pct, 2).cast("double").alias("null_pct"),
            F.count_if(~is_missing).alias("nunique"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
        )
        .drop("_column")
    )


def _distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch. Values are hashed to support all types and empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)


def estimate_profile(rows: DataFrame) -> DataFrame:
    """Return each column's row, null and approximate distinct counts without shuffling values."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(nan_to_null(rows, name).isNull()).alias("null_count"),
            null_to_zero(
                F.hll_sketch_estimate(_distinct_sketch(nan_to_null(rows, name)))
            ).alias("approx_nunique"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def estimate_active_entities(
    rows: DataFrame, date: Column, entities: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts of ``entities`` per month, per year and overall (``all``).

    Sketches are built once per month and merged for the longer periods.
    """
    monthly_df = (
        rows.where(all_not_null(date))
        .groupBy(F.trunc(date, "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                _distinct_sketch(F.col(column)).alias(name)
                for name, column in entities.items()
            ),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                null_to_zero(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(name)
                for name in entities
            ),
        )
    )
