"""Jobs that aggregate raw rows into panels, fill date gaps and create train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators import panel, splits
from shelfcast.operators.features import add_lag_features
from shelfcast.plans.inputs import (
    CATEGORY_DAYS,
    DEMAND,
    DEMAND_COVARIATES,
    DEMAND_LABELS,
    DEMAND_MONETARY_COLUMNS,
    ITEM_WEEKS,
    PRODUCT_DAYS,
    category_sales,
    demand_panel,
    demand_reports,
    item_sales,
    reports_by_series,
    sales_totals,
)
from shelfcast.sources.feeds import read_unified
from shelfcast.sources.scratch import stage
from shelfcast.sources.series_table import (
    estimate_bucket_count,
    read_series_table,
    write_series_table,
)
from shelfcast.sources.tables import PRODUCT_FEED
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import DAILY, SUNDAY, PanelSpec, Weekly

SERIES_TABLE = "weekly_panel_by_series"
# Distinct counts reported in weekly panel summaries: output column -> columns to count.
COVERAGE = {
    "n_dates": [DEMAND.date],
    "n_retailers": ["retailer_id"],
    "n_objects": ["object_id"],
    "n_series": DEMAND.keys,
}


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw weekly reports to one row per series and week, keeping all attributes."""
    weekly_df = panel.resample(
        reports_by_series(spark, data_dir),
        DEMAND,
        sums=DEMAND_MONETARY_COLUMNS,
        greatest=DEMAND_LABELS + DEMAND_COVARIATES,
        n_rows=F.count("*"),
    )
    return weekly_df.select(
        *DEMAND.row_key,
        *DEMAND_LABELS,
        DEMAND.target,
        *DEMAND_MONETARY_COLUMNS,
        *DEMAND_COVARIATES,
        "n_rows",
    )


def store_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str = SERIES_TABLE,
    buckets: int = 0,
) -> DataFrame:
    """Save the gap-filled weekly panel as a table, bucketed by series and sorted by date.

    Any existing table with that name is overwritten. ``buckets`` also determines the task count
    of every downstream job that reads the table; pass 0 to estimate it from the input size.
    """
    weekly_df = weekly_panel(spark, data_dir)
    buckets = buckets or estimate_bucket_count(weekly_df)
    path = _table_path(spark, output_dir, table)
    filled_df = panel.fill_gaps(weekly_df.repartition(buckets, *DEMAND.keys), DEMAND)
    write_series_table(filled_df.fillna({"n_rows": 0}), DEMAND, table, path, buckets)
    return read_series_table(spark, table)


def stored_panel_lags(
    spark: SparkSession,
    output_dir: str,
    table: str = SERIES_TABLE,
    lags: Sequence[int] = DEMAND.grain.lags,
) -> DataFrame:
    """Add lag features to the table written by ``store_weekly_panel``, without a shuffle."""
    bucketed_df = read_series_table(spark, table, _table_path(spark, output_dir, table))
    return add_lag_features(bucketed_df, DEMAND, lags)


def panel_stored_by_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = SERIES_TABLE,
    buckets: int = 0,
) -> DataFrame:
    """Run ``store_weekly_panel`` and then ``stored_panel_lags``, which share only the table."""
    root = Workspace(spark, output_dir).root
    store_weekly_panel(spark, data_dir, root, table, buckets)
    return stored_panel_lags(spark, root, table)


def _table_path(spark: SparkSession, output_dir: str, table: str) -> str:
    return Workspace(spark, output_dir).path(f"processed/by_series/{table}")


def feeds_to_weekly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all feeds into a single weekly panel keyed by retailer and item, and write it.

    The ``skipped_rows`` report counts rows with a missing date or item.
    """
    missing_date = F.isnull("date")
    missing_item = F.isnull("product") & F.isnull("category")
    skipped_counts = (
        read_unified(spark, data_dir)
        .groupBy("retailer")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(missing_date | missing_item).alias("n_skipped"),
            F.count_if(missing_date).alias("no_day"),
            F.count_if(missing_item).alias("no_item"),
        )
    )
    weekly_df = sales_totals(item_sales(spark, data_dir), ITEM_WEEKS)
    written_df, _ = Workspace(spark, output_dir).write_all(
        {
            "processed/weekly_item_panel": weekly_df,
            "reports/skipped_rows": skipped_counts,
        }
    )
    return written_df


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row for each missing Monday to every series in the raw reports, without aggregating."""
    reports = demand_reports(spark, data_dir)
    return panel.add_missing_periods(
        reports.select(*DEMAND.row_key, DEMAND.target, "revenue", "category"), DEMAND
    )


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily panel per store and category, with null sales on unreported days."""
    daily_df = sales_totals(category_sales(spark, data_dir), CATEGORY_DAYS)
    return panel.fill_gaps(daily_df, CATEGORY_DAYS).fillna({"n_rows": 0})


def sunday_week_totals(
    spark: SparkSession, data_dir: str, first_weekday: int = SUNDAY
) -> DataFrame:
    """Aggregate daily sales to trading weeks, flagging weeks the feed only partially covers."""
    sales = category_sales(spark, data_dir)
    spec = replace(CATEGORY_DAYS, grain=Weekly(first_weekday))
    # Count distinct days with a weekday bitmask to avoid a second shuffle.
    weekday_bit = F.when(
        spec.value.isNotNull(), F.pow(2, F.weekday(spec.date)).cast("int")
    )
    day_count = F.bit_count(F.bit_or(null_to_zero(weekday_bit)))
    weekly_df = panel.resample(sales, spec, ["net_sales"], n_days=day_count)
    return weekly_df.withColumn("is_partial", panel.is_partial_period(sales, spec))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length and completeness of each store-product series, as a pre-forecast check."""
    daily_df = panel.resample(PRODUCT_FEED.read(spark, data_dir), PRODUCT_DAYS)
    return panel.daily_completeness(daily_df, PRODUCT_DAYS)


def store_reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-reporting stores per retailer and day, to separate missing data from low sales."""
    spec = PanelSpec(("retailer", "store"), "qty_sold", grain=DAILY)
    daily_df = panel.resample(read_unified(spark, data_dir), spec)
    return panel.reporting_calendar(daily_df, spec, by=["retailer"])


def holdout_split_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 12
) -> DataFrame:
    """Write and summarize a train/test split that holds out the last ``horizon`` weeks."""
    weekly_df = stage(demand_panel(spark, data_dir))
    return _write_split_overview(
        splits.hold_out_dates(weekly_df, DEMAND, horizon), Workspace(spark, output_dir)
    )


def quantile_split_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.8,
) -> DataFrame:
    """Write and summarize a train/test split that trains on the earliest ``fraction`` of rows."""
    weekly_df = stage(demand_panel(spark, data_dir))
    split = splits.split_by_quantile(weekly_df, DEMAND, fraction)
    return _write_split_overview(split, Workspace(spark, output_dir))


def _write_split_overview(
    split: splits.TrainTestSplit, workspace: Workspace
) -> DataFrame:
    written_dfs = workspace.write_all(
        {"processed/train": split.train, "processed/test": split.test}
    )
    overview = splits.split_overview(
        splits.TrainTestSplit(*written_dfs), DEMAND, COVERAGE
    )
    return workspace.write(overview, "reports/split_overview")
