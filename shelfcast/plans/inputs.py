"""Input panels and panel specs shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.panel import resample_complete_periods, resample
from shelfcast.operators.reshape import unpivot_measures
from shelfcast.sources.csv_lines import parse_csv_lines
from shelfcast.sources.feeds import WG, read_unified, to_unified_schema
from shelfcast.sources.series_table import repartition_if_large
from shelfcast.sources.tables import (
    PLANNER_FORECASTS,
    PRODUCT_CSV_LINES,
    PRODUCT_FEED,
    WEEKLY_DEMAND,
)
from shelfcast.spec import DAILY, PanelSpec

HORIZON = 13

DEMAND = PanelSpec(("retailer_id", "object_id"), "units_sold")
DEMAND_LABELS = ("category", "brand", "sales_region", "channel")
DEMAND_MONETARY_COLUMNS = ("revenue", "margin")
# Known at the start of each week, so models can use same-week values without leakage.
DEMAND_COVARIATES = ("price", "promo_flag", "inventory")

FEED_TARGETS = ("qty_sold", "net_sales")
ITEM_WEEKS = PanelSpec(("retailer", "item"), "qty_sold")
PRODUCT_DAYS = PanelSpec(("store", "upc"), "qty_sold", "sale_date", DAILY)
CATEGORY_DAYS = PanelSpec(("store", "category"), "qty_sold", grain=DAILY)


def rename_week_date(weekly_df: DataFrame) -> DataFrame:
    """Rename ``week_date`` to the standard ``date`` column."""
    return weekly_df.withColumnRenamed("week_date", DEMAND.date)


def demand_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weekly reports, including duplicates, adjustments and non-Monday dates."""
    return rename_week_date(WEEKLY_DEMAND.read(spark, data_dir))


def reports_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports, repartitioning by series key if the input is large.

    Few reports share a series and week, so they are not pre-aggregated before the shuffle.
    """
    return repartition_if_large(demand_reports(spark, data_dir), DEMAND.keys)


def demand_panel(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Return units sold per series and week, with the weekly maximum of each attribute."""
    return resample(reports_by_series(spark, data_dir), DEMAND, greatest=attributes)


def demand_totals(
    spark: SparkSession, data_dir: str, *keys: str
) -> tuple[DataFrame, PanelSpec]:
    """Sum weekly demand by ``keys`` and return the panel with its spec."""
    spec = PanelSpec(keys, DEMAND.target)
    return (
        resample(
            demand_reports(spark, data_dir).where(all_not_null(*DEMAND.keys)), spec
        ),
        spec,
    )


def delivered_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts delivered by external systems."""
    return rename_week_date(PLANNER_FORECASTS.read(spark, data_dir))


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unified sales with a non-null date and ``item`` (product, falling back to category)."""
    sales = read_unified(spark, data_dir).withColumn(
        "item", F.coalesce("product", "category")
    )
    return sales.where(all_not_null("item", "date"))


def complete_weekly_totals(
    sales: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> tuple[DataFrame, PanelSpec]:
    """Return totals for complete weeks, one series per ``target`` and key, and the panel spec."""
    wide_spec = PanelSpec(tuple(keys), targets[0])
    weekly_totals = unpivot_measures(
        resample_complete_periods(sales, wide_spec, targets),
        targets,
        "target",
        wide_spec.row_key,
    )
    spec = PanelSpec(("target", *keys), "value")
    return repartition_if_large(weekly_totals, spec.keys), spec


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category feed rows with a non-null date, store and category."""
    return to_unified_schema(WG.table.read(spark, data_dir), WG).where(
        all_not_null(*CATEGORY_DAYS.row_key)
    )


def parse_product_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV lines with the product feed schema, skipping each file's header."""
    lines = PRODUCT_CSV_LINES.read(spark, data_dir).where(F.col("line_no") != 1)
    return parse_csv_lines(lines, PRODUCT_FEED.schema)


def sales_totals(sales: DataFrame, spec: PanelSpec) -> DataFrame:
    """Aggregate unified sales to quantity, net sales and ``n_rows`` per series and period."""
    return resample(sales, spec, sums=["net_sales"], n_rows=F.count("*"))
