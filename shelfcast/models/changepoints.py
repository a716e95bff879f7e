"""Piecewise linear changepoint detection using PELT (Killick et al., 2012)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.models.batches import map_series
from shelfcast.models.series import History, build_series_histories
from shelfcast.spec import PanelSpec

MIN_SEGMENT_SIZE = 26
PENALTY = 3.0

_MIN_VARIANCE = 1e-9


def trend_segments(
    panel: DataFrame,
    spec: PanelSpec,
    least_values: int = MIN_SEGMENT_SIZE,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return one row per trend ``segment``, numbered from 1, for series with at least two values.

    Each segment's ``slope`` comes from a least-squares fit against calendar periods. Changepoints
    minimize the total squared error plus a per-changepoint cost of ``penalty * ln(n)`` times the
    mean squared error of the unsegmented fit. If a series is split, every segment has at least
    ``least_values`` observations.
    """
    if least_values < 2 or penalty < 0:
        raise ValueError(
            "a segment needs at least two values, and the penalty can't be negative"
        )
    history, period = History(), F.col("_periods")
    changepoints = map_series(
        history.with_gaps(),
        lambda batch: [
            find_changepoints(series, least_values, penalty) for series in batch
        ],
        "array<int>",
    )
    segment = 1 + F.size(
        F.filter("_cuts", lambda changepoint: changepoint <= F.col("pos"))
    )
    return (
        build_series_histories(panel, spec)
        .where(F.size(history.values) >= 2)
        .withColumn("_origin", arrays.element_from_end(history.periods))
        .withColumn("_cuts", changepoints)
        .select(
            *spec.keys,
            "_cuts",
            F.posexplode(F.arrays_zip(history.periods, history.values)),
        )
        .select(*spec.keys, segment.alias("segment"), "col.*")
        .groupBy(*spec.keys, "segment")
        .agg(
            spec.grain.start(F.min(period)).alias("start_date"),
            spec.grain.start(F.max(period)).alias("end_date"),
            F.count("*").alias("n_periods"),
            F.regr_slope("_values", period).alias("slope"),
        )
    )


def find_changepoints(
    series: np.ndarray, least_values: int, penalty: float
) -> list[int]:
    """Return the number of observations before each changepoint. NaN marks a missing period."""
    periods = np.flatnonzero(~np.isnan(series))
    n = len(periods)
    if n < 2 * least_values or np.isinf(series).any():
        return []
    # Removing the global linear trend keeps the prefix sums small without changing segment errors.
    x = periods - periods[n // 2]
    y = series[periods] - series[periods].mean()
    y -= np.polyval(np.polyfit(x, y, 1), x)
    if (variance := y @ y / n) < _MIN_VARIANCE:
        return []
    terms = np.array([np.ones(n), x, y, x * x, x * y, y * y])
    prefix_sums = np.cumulative_sum(terms, axis=1, include_initial=True)
    split_cost = penalty * np.log(n)

    min_cost = np.full(n + 1, np.inf)
    best_start = np.zeros(n + 1, int)
    min_cost[0], starts, prune_at = 0, np.array([0]), np.full(n + 1, n + 1)
    for end in range(least_values, n + 1):
        if end >= 2 * least_values:
            starts = np.append(starts[prune_at[starts] > end], end - least_values)
        count, sx, sy, sxx, sxy, syy = prefix_sums[:, [end]] - prefix_sums[:, starts]
        sse = syy - sy**2 / count - (sxy - sx * sy / count) ** 2 / (sxx - sx**2 / count)
        costs = min_cost[starts] + sse / variance
        min_cost[end], best_start[end] = (
            costs.min() + split_cost,
            starts[costs.argmin()],
        )
        # A start that costs more than splitting here can be pruned, but only once a
        # minimum-size segment fits after the split.
        np.minimum.at(prune_at, starts[costs > min_cost[end]], end + least_values)
    changepoints = [n]
    while best_start[changepoints[-1]]:
        changepoints.append(int(best_start[changepoints[-1]]))
    return changepoints[:0:-1]
