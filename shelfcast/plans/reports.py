"""Jobs that profile the data and build the tables for exploratory charts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null, ratio_of_sums
from shelfcast.operators import distribution, profiling, seasonality, trends
from shelfcast.operators.panel import resample
from shelfcast.operators.quantiles import approx_quantiles
from shelfcast.operators.reshape import unpivot_measures, union_with_label
from shelfcast.plans.inputs import DEMAND, demand_panel, demand_reports, demand_totals
from shelfcast.sources.feeds import DG, FEEDS, SF, standardize_columns, read_unified
from shelfcast.sources.tables import PRODUCT_FEED, WEEKLY_DEMAND
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import MONTHLY, PanelSpec

TARGETS = (DEMAND.target, "revenue")


def _profile_each_feed(
    spark: SparkSession, data_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = {
        feed.table.name: profile(feed.table.read(spark, data_dir)) for feed in FEEDS
    }
    return union_with_label("table_name", profiles)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column: data type, null count, distinct count and min/max."""
    return _profile_each_feed(spark, data_dir, profiling.profile_columns)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large feeds cheaply using approximate distinct counts."""
    return _profile_each_feed(spark, data_dir, profiling.estimate_profile)


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores, products, cards and transactions per month, year and overall."""
    entity_cols = {
        "n_stores": "storenumber",
        "n_products": "upcnumber",
        "n_cards": "poscardnumber",
        "n_transactions": "transactionkey",
    }
    return profiling.estimate_active_entities(
        SF.table.read(spark, data_dir), SF.column("date"), entity_cols
    )


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of reported units and revenue per region."""
    long_df = unpivot_measures(
        demand_reports(spark, data_dir), TARGETS, "target", ["sales_region"]
    )
    return approx_quantiles(long_df, "value", percents, ["sales_region", "target"])


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, window: int = 8
) -> DataFrame:
    """Write the column profile, retailer trends and seasonality table, and return the trends."""
    reports = WEEKLY_DEMAND.read(spark, data_dir)
    retailer_trends, *_ = Workspace(spark, output_dir).write_all(
        {
            "reports/retailer_trends": _compute_smoothed_totals(
                spark, data_dir, window, "retailer_id"
            ),
            "reports/column_profile": profiling.profile_columns(reports),
            "reports/seasonality_year_week": seasonality_year_week(spark, data_dir),
        }
    )
    return retailer_trends


def target_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, skewness and kurtosis of weekly units and revenue."""
    return distribution.moments(
        resample(demand_reports(spark, data_dir), DEMAND, TARGETS), TARGETS
    )


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Compute an equal-width histogram of weekly units sold."""
    return distribution.histogram(demand_panel(spark, data_dir), DEMAND.target, bins)


def retailer_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the quantity sold per retailer."""
    return distribution.box_statistics(
        read_unified(spark, data_dir), "qty_sold", ["retailer"]
    )


def category_sales_trend(
    spark: SparkSession, data_dir: str, dimension: str = "category"
) -> DataFrame:
    """Compute total weekly units and revenue, grouped by ``dimension``."""
    spec = PanelSpec((dimension,), DEMAND.target)
    return trends.sales_trend(demand_reports(spark, data_dir), spec, ["revenue"])


def total_sales_trend(spark: SparkSession, data_dir: str, window: int = 8) -> DataFrame:
    """Compute total weekly units sold across all series, with a trailing moving average."""
    return _compute_smoothed_totals(spark, data_dir, window)


def _compute_smoothed_totals(
    spark: SparkSession, data_dir: str, window: int, *keys: str
) -> DataFrame:
    totals, spec = demand_totals(spark, data_dir, *keys)
    return trends.with_trailing_mean(totals.fillna({spec.target: 0}), spec, window)


def seasonality_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly sales by calendar year and ISO week, for a heat map."""
    year = F.year(DEMAND.date).alias("year")
    means = seasonality.mean_by_week(demand_panel(spark, data_dir), DEMAND, [year])
    return means.withColumnRenamed("mean", "mean_units")


def seasonality_retailer_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean sales to one row per retailer and one column per ISO week."""
    return seasonality.pivot_weekly_means(
        demand_panel(spark, data_dir), DEMAND, ["retailer_id"]
    )


def product_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales to every level of the product hierarchy."""
    spec = PanelSpec((), "qty_sold", grain=MONTHLY)
    sales = PRODUCT_FEED.read(spark, data_dir).withColumnRenamed("sale_date", spec.date)
    levels = {"department": "department_nbr", "class": "class_nbr", "product": "upc"}
    return trends.hierarchy_totals(sales, spec, levels, ["net_sales"])


def unit_price_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized unit price and units per transaction by state, city and department."""
    group_cols = ("state", "city", "department")
    return (
        standardize_columns(DG.table.read(spark, data_dir), DG)
        .where(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            ratio_of_sums("net_sales", "qty_sold").alias("unit_price"),
            ratio_of_sums("qty_sold", "trans_ct").alias("units_per_transaction"),
        )
    )
