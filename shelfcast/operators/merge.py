"""Strategies for merging new rows into a stored table. Each rewrites only the affected months.

An update with a ``load_id`` is idempotent, so it is safe to retry after an interruption.
Keys must be non-null and include the date column by which the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import any_of
from shelfcast.operators.features import add_lag_features
from shelfcast.operators.lookups import (
    join_lookups,
    group_statistics,
    is_broadcastable,
    join_on,
)
from shelfcast.operators.panel import fill_gaps, resample, cross_join_calendar
from shelfcast.sources.key_rule import MergeRule
from shelfcast.sources.scratch import stage
from shelfcast.sources.stored_table import StoredTable, collect_months
from shelfcast.spec import PanelSpec


def _merge(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    load_id: str | None,
) -> None:
    """Merge ``changes_df``, one row per key. ``combine`` reduces a stored and a new row to one."""
    if table.has_load(load_id):
        return
    if not table.exists:
        table.append(changes_df, load_id)
        return
    changes_df, keys = stage(changes_df), list(keys)
    months = collect_months(changes_df, table.date)
    affected_df, unaffected_df = _split_affected_rows(
        table, months, changes_df.select(*keys)
    )
    merged_df = combine(changes_df.unionByName(affected_df)).select(*changes_df.columns)
    table.replace(months, merged_df, load_id, unaffected_df)


def _split_affected_rows(
    table: StoredTable, months: Collection[str], changed_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows of ``months`` into those that may have a changed key and the rest.

    When many keys changed, most are usually new. A semi join that shuffles only the key columns
    filters those out.
    """
    stored_df = table.read(months)
    keys = changed_keys_df.columns
    if not is_broadcastable(changed_keys_df):
        changed_keys_df = stage(
            changed_keys_df.join(stored_df.select(*keys), keys, "left_semi")
        )
        if not is_broadcastable(changed_keys_df):
            affected_months = set(collect_months(changed_keys_df, table.date))
            return table.read(affected_months), table.read(
                set(months) - affected_months
            )
    broadcast_keys_df = F.broadcast(changed_keys_df)
    return stored_df.join(broadcast_keys_df, keys, "left_semi"), stored_df.join(
        broadcast_keys_df, keys, "left_anti"
    )


def add_to_totals(
    table: StoredTable, totals_df: DataFrame, keys: Sequence[str], load_id: str
) -> None:
    """Add ``totals_df`` to the stored totals, summing all columns except the ``keys``."""
    _merge(table, totals_df, keys, MergeRule(keys).combine, load_id)


def append_new_rows(
    table: StoredTable, rows: DataFrame, load_id: str | None = None
) -> None:
    """Append the ``rows`` that aren't in the table yet. The input must be deduplicated."""
    if table.has_load(load_id):
        return
    if table.exists:
        stored_df = table.read(collect_months(rows, table.date))
        rows = join_on(rows, stored_df, rows.columns, "left_anti", nulls_match=True)
    table.append(rows, load_id)


def upsert(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    load_id: str | None = None,
) -> None:
    """Insert or replace one row per key, recording the versions that added and last changed it."""
    next_version = F.lit(table.version + 1)

    def keep_latest(rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys)
        return (
            rows.withColumn("_added_in", F.min("_added_in").over(key_window))
            .withColumn("_newest", F.max("_changed_in").over(key_window))
            .where(F.col("_changed_in") == F.col("_newest"))
        )

    _merge(
        table,
        changes_df.withColumns(
            {"_added_in": next_version, "_changed_in": next_version}
        ),
        keys,
        keep_latest,
        load_id,
    )


def changes_since(table: StoredTable, version: int) -> DataFrame:
    """Return the upserted rows with the ``action`` since ``version``: inserted, updated or kept."""
    action = (
        F.when(F.col("_added_in") > version, "inserted")
        .when(F.col("_changed_in") > version, "updated")
        .otherwise("kept")
    )
    return table.read().withColumn("action", action).drop("_added_in", "_changed_in")


def changed_lag_rows(
    stored_df: DataFrame, incoming_df: DataFrame, spec: PanelSpec, lags: Sequence[int]
) -> DataFrame:
    """Return the rows of a gap-filled lag table that the panel ``incoming_df`` adds or changes.

    A series is only recomputed from the longest lag before its earliest incoming row, or before
    the table's end if the date range has grown. Old and new lags come from the same window, so
    change detection needs no join.
    """
    incoming_df = stage(incoming_df)
    date = F.col(spec.date)
    old_start, old_end, new_start, new_end = (
        F.lit(bound).cast("date")
        for df in (stored_df, incoming_df)
        for bound in df.agg(F.min(date), F.max(date)).first()
    )
    start_date = F.least(old_start, new_start)
    end_date = F.greatest(old_end, new_end)
    earliest_lookup = group_statistics(
        incoming_df, spec.keys, {"_earliest": F.min(date)}
    )
    stored_df = join_lookups(
        stored_df.select(*spec.row_key, spec.target), earliest_lookup
    )

    def is_within_lookback(change_date: Column) -> Column:
        return date >= spec.grain.shift(
            F.least(change_date, F.when(end_date > old_end, old_end)), -max(lags)
        )

    lookback_df = stored_df.where(
        is_within_lookback(new_start) & is_within_lookback(F.col("_earliest"))
    ).select(
        *spec.row_key,
        spec.target,
        spec.value.alias("_old"),
        F.lit(True).alias("_stored"),
    )
    combined_df = lookback_df.unionByName(
        incoming_df, allowMissingColumns=True
    ).repartition(*spec.keys)
    resampled_df = resample(combined_df, spec, greatest=("_old", "_stored"))
    filled_df = fill_gaps(
        resampled_df,
        spec,
        span=(F.when(F.col("_stored"), date).otherwise(start_date), end_date),
    )
    value_changed = ~spec.value.eqNullSafe(F.col("_old"))
    was_stored = (F.count("_stored").over(spec.series) > 0) & date.between(
        old_start, old_end
    )
    lag_changed = any_of(
        F.lag(value_changed, lag, False).over(spec.timeline) for lag in lags
    )
    changed_df = (
        add_lag_features(filled_df, spec, lags)
        .withColumn("_changed", ~was_stored | value_changed | lag_changed)
        .where("_changed")
        .drop("_old", "_stored", "_changed")
    )
    # If the date range now starts earlier, pad series that have no new data there with null rows.
    series_to_pad_df = stored_df.where(
        (date == old_start) & (F.least("_earliest", date) == date)
    )
    padding_df = cross_join_calendar(
        series_to_pad_df.select(*spec.keys),
        spec.grain,
        start_date,
        spec.grain.shift(old_start, -1),
        spec.date,
    )
    return changed_df.unionByName(padding_df, allowMissingColumns=True)
