"""Jobs that update stored tables incrementally from new deliveries, without a full rebuild.

The ``update_*`` functions are the recurring loads. Each job replays its input through one of them
in two batches; rerunning it with the same ``output_dir`` ingests only new data. On a rerun, the
refresh jobs read only new or modified files, plus any files that share a delivery with them.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null
from shelfcast.operators import merge
from shelfcast.operators.deliveries import DeliveryLog, FileLog, LoadBatch
from shelfcast.operators.features import add_lag_features
from shelfcast.operators.panel import fill_gaps, first_date, last_date, resample
from shelfcast.plans.inputs import (
    DEMAND,
    PRODUCT_DAYS,
    demand_reports,
    parse_product_csv_lines,
)
from shelfcast.sources.feeds import SF, standardize_columns
from shelfcast.sources.key_rule import MergeRule
from shelfcast.sources.scratch import stage
from shelfcast.sources.series_table import repartition_if_large
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import PRODUCT_FEED, TRANSACTION_FEED, WEEKLY_DEMAND
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import PanelSpec

STORE_PRODUCT_WEEKS = PanelSpec(("store", "product"), "qty_sold")


@dataclass(frozen=True)
class _IncrementalTable:
    """An incrementally loaded table whose source deliveries are keyed by the ``delivery`` columns.

    Source rows with the same ``series`` values are similar, so they are colocated.
    """

    name: str
    date: str
    delivery: Sequence[str]
    series: Sequence[str] = ()

    def table(self, workspace: Workspace) -> StoredTable:
        return workspace.table(self.name, self.date)

    def next_load(
        self, rows: DataFrame, workspace: Workspace, table: StoredTable
    ) -> LoadBatch | None:
        log = DeliveryLog(workspace.spark, workspace.path(f"{self.name}_deliveries"))
        return log.next_load(rows, self.delivery, table, self.series)

    def start(
        self, rows: DataFrame, workspace: Workspace, update_fn: Callable
    ) -> StoredTable:
        """Return the existing table, or create it by calling ``update_fn`` on ``rows``."""
        table = self.table(workspace)
        if not table.exists and self._files(workspace).exists:
            raise ValueError(
                f"{self.name} is gone but its logs remain; use a new output folder"
            )
        return table if table.exists else update_fn(rows, workspace)

    def catch_up(
        self, rows: DataFrame, source: str, workspace: Workspace, update_fn: Callable
    ) -> StoredTable:
        """Apply ``update_fn`` to the ``rows`` of pending ``source`` files and return the table."""
        self._files(workspace).take_in(
            rows, source, self.delivery, lambda batch_df: update_fn(batch_df, workspace)
        )
        return self.table(workspace)

    def _files(self, workspace: Workspace) -> FileLog:
        return FileLog(workspace.spark, workspace.path(f"{self.name}_files"))


_TOTALS = _IncrementalTable(
    "processed/weekly_store_totals", STORE_PRODUCT_WEEKS.date, ("filename", "filedate")
)
_LAGS = _IncrementalTable(
    "processed/lag_table", DEMAND.date, ("load_date",), DEMAND.keys
)


def merge_product_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge restated days from CSV deliveries into the stored daily product sales.

    For each day, store and product, the last line of the last file overwrites both measures. The
    ``action`` column shows whether this run inserted, updated or kept each row.
    """
    spec = PRODUCT_DAYS
    measures = ("qty_sold", "net_sales")
    merge_key = [spec.date, *spec.keys]
    table = Workspace(spark, output_dir).table(
        "processed/daily_product_sales", spec.date
    )
    if not table.exists:
        daily_sales = resample(PRODUCT_FEED.read(spark, data_dir), spec, measures)
        merge.upsert(table, daily_sales.select(*merge_key, *measures), merge_key)
    base_version = table.version

    order_cols = ["file_name", "line_no"]
    lines = parse_product_csv_lines(spark, data_dir).select(
        *merge_key, *measures, *order_cols
    )
    changes = (
        MergeRule(merge_key, latest_by=order_cols)
        .combine(stage(lines).where(all_not_null(*merge_key)))
        .drop(*order_cols)
    )
    merge.upsert(table, changes, merge_key)
    return merge.changes_since(table, base_version)


def update_transactions(transactions: DataFrame, workspace: Workspace) -> StoredTable:
    """Upsert the latest delivered version of each transaction with a non-null key.

    Only the incoming batch is written. Out-of-order and duplicate versions are handled safely.
    """
    rule = MergeRule(SF.key, latest_by=("filedate", "rownumber"))
    table = workspace.table("processed/transactions", rule=rule)
    table.append(rule.combine(transactions.where(all_not_null(*SF.key))))
    return table


def upsert_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    later_from: int = 20240101,
) -> DataFrame:
    """Keep the latest version of every transaction, handling late-arriving and corrected rows.

    Files dated on or after ``later_from`` form a second batch. Null-key rows are quarantined.
    """
    workspace = Workspace(spark, output_dir)
    transactions = TRANSACTION_FEED.read(spark, data_dir)
    workspace.write(
        transactions.where(~all_not_null(*SF.key)), "quarantine/keyless_transactions"
    )
    in_second_batch = F.coalesce(F.col("filedate") >= later_from, F.lit(False))
    update_transactions(transactions.where(~in_second_batch), workspace)
    return update_transactions(transactions.where(in_second_batch), workspace).read()


def update_weekly_totals(transactions: DataFrame, workspace: Workspace) -> StoredTable:
    """Add unprocessed transactions to the stored weekly totals per store and product."""
    table = _TOTALS.table(workspace)
    if batch := _TOTALS.next_load(transactions, workspace, table):
        sales = standardize_columns(
            batch.weighted("itemquantity", "totalnetpriceamount"), SF
        )
        totals = resample(
            sales, STORE_PRODUCT_WEEKS, ["net_sales"], n_rows=F.sum("times")
        )
        merge.add_to_totals(table, totals, STORE_PRODUCT_WEEKS.row_key, batch.name)
    return table


def refresh_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    later_from: int = 20240101,
) -> DataFrame:
    """Incrementally refresh weekly totals per store and product, including late-arriving rows.

    The initial load covers files dated before ``later_from``; the second load covers all files.
    """
    workspace = Workspace(spark, output_dir)
    transactions = TRANSACTION_FEED.read(spark, data_dir)
    in_initial_batch = F.isnull("filedate") | (F.col("filedate") < later_from)
    _TOTALS.start(transactions.where(in_initial_batch), workspace, update_weekly_totals)
    source = TRANSACTION_FEED.path(data_dir)
    return _TOTALS.catch_up(
        transactions, source, workspace, update_weekly_totals
    ).read()


def update_lag_table(
    reports: DataFrame, workspace: Workspace, lags: Sequence[int] = DEMAND.grain.lags
) -> StoredTable:
    """Merge unprocessed reports into the stored lag table."""
    table = _LAGS.table(workspace)
    if batch := _LAGS.next_load(reports, workspace, table):
        new_reports = batch.weighted(DEMAND.target).where(all_not_null(*DEMAND.row_key))
        weekly_deltas = resample(repartition_if_large(new_reports, DEMAND.keys), DEMAND)
        if table.exists:
            changes = merge.changed_lag_rows(table.read(), weekly_deltas, DEMAND, lags)
        else:
            filled = fill_gaps(
                weekly_deltas,
                DEMAND,
                span=(first_date(new_reports), last_date(new_reports)),
            )
            changes = add_lag_features(filled, DEMAND, lags)
        merge.upsert(table, changes, DEMAND.row_key, batch.name)
    return table


def refresh_lag_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    later_from: datetime.date = datetime.date(2024, 10, 1),
) -> DataFrame:
    """Incrementally refresh the lag table with new weeks, new series and late corrections.

    The initial load covers reports loaded before ``later_from``; the second covers all reports.
    The ``action`` column shows whether the second load inserted, updated or kept each row.
    """
    workspace = Workspace(spark, output_dir)
    reports = demand_reports(spark, data_dir)
    initial_reports = reports.where(F.col("load_date") < later_from)
    base_version = _LAGS.start(initial_reports, workspace, update_lag_table).version
    table = _LAGS.catch_up(
        reports, WEEKLY_DEMAND.path(data_dir), workspace, update_lag_table
    )
    return merge.changes_since(table, base_version)
