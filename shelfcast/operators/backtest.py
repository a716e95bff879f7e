"""Rolling-origin backtests: each fold trains up to a cutoff and forecasts the following periods."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.metrics import METRICS, AccuracyMetrics
from shelfcast.functions.numeric import as_measure, null_to_zero
from shelfcast.models.series import (
    History,
    SeriesModel,
    forecast_histories,
    truncate_histories,
    build_series_histories,
)
from shelfcast.operators.lookups import Lookup, join_lookups, group_statistics
from shelfcast.operators.panel import nan_to_null, cross_join_calendar
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.reshape import union_all
from shelfcast.operators.scoring import MODEL_COLUMN, accuracy_by, mark_best_model
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import stage
from shelfcast.spec import PanelSpec

# Takes a fold's training rows and its test rows without the target. Returns the series keys, the
# date and a ``prediction`` for each test row it can forecast.
PanelModel = Callable[[DataFrame, DataFrame, PanelSpec], DataFrame]


class InsufficientHistoryError(ValueError):
    """Raised when the panel has too few dates for the requested backtest."""


class Fold(NamedTuple):
    """One train/test split of a backtest. Training starts at the panel's first date."""

    fold: int
    train_end: datetime.date
    test_start: datetime.date
    test_end: datetime.date


@dataclass(frozen=True)
class Backtest:
    """Backtest configuration.

    Defines ``folds`` evenly spaced origins after ``min_train`` dates, each followed by ``horizon``
    test dates.
    """

    horizon: int = 13
    folds: int = 4
    min_train: int = 52

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.folds < 1 or self.min_train < 0:
            raise ValueError(
                f"a backtest needs a horizon and at least one fold, got {self}"
            )

    def place(self, dates: Sequence[datetime.date]) -> list[Fold]:
        """Build folds from sorted, distinct ``dates``. Leftover trailing dates are not tested."""
        spacing = (len(dates) - self.min_train - self.horizon) // self.folds
        if spacing < 1:
            min_dates = self.min_train + self.horizon + self.folds
            raise InsufficientHistoryError(
                f"{self.folds} folds of {self.horizon} dates after {self.min_train} training dates "
                f"need {min_dates} dates, but there are {len(dates)}"
            )
        train_sizes = (
            self.min_train + spacing * fold_id for fold_id in range(1, self.folds + 1)
        )
        return [
            Fold(
                fold_id,
                dates[n_train - 1],
                dates[n_train],
                dates[n_train + self.horizon - 1],
            )
            for fold_id, n_train in enumerate(train_sizes, start=1)
        ]

    def over_calendar(self, panel: DataFrame, spec: PanelSpec) -> list[Fold]:
        """Build folds over the panel's full date range, including periods with no rows."""
        date_range = panel.agg(
            F.min(spec.date).alias("first"), F.max(spec.date).alias("last")
        )
        calendar = cross_join_calendar(
            date_range, spec.grain, F.col("first"), F.col("last")
        )
        return self.place(sorted(row.date for row in calendar.collect()))


def _explode_folds(folds: Sequence[Fold]) -> Column:
    """Return a generator expression that emits one row per fold, with its fields as columns."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in fold._asdict().items()))
        for fold in folds
    )
    return F.inline(F.array(*structs))


def fold_sizes(
    panel: DataFrame, spec: PanelSpec, backtest: Backtest = Backtest()
) -> DataFrame:
    """Count training and test rows per fold, building folds from the dates present in the panel."""
    counts_by_date = stage(panel.groupBy(spec.date).count())
    folds = backtest.place(sorted(row[spec.date] for row in counts_by_date.collect()))
    date, row_count = F.col(spec.date), F.col("count")
    is_test = date.between(F.col("test_start"), F.col("test_end"))
    return (
        counts_by_date.select("*", _explode_folds(folds))
        .groupBy(*Fold._fields)
        .agg(
            F.sum(F.when(date <= F.col("train_end"), row_count)).alias("n_train"),
            F.sum(F.when(is_test, row_count)).alias("n_test"),
        )
    )


def holdout_pairs(
    panel: DataFrame, spec: PanelSpec, models: Sequence[SeriesModel], horizon: int
) -> DataFrame:
    """Hold out and forecast the panel's last ``horizon`` periods. Missing actuals stay null."""
    truncated = truncate_histories(
        build_series_histories(panel, spec), History().origin - horizon, horizon
    )
    return forecast_histories(truncated, spec, models, horizon)


def _truncate_histories_per_fold(
    histories: DataFrame, spec: PanelSpec, folds: Sequence[Fold], horizon: int
) -> DataFrame:
    per_fold = histories.select(_explode_folds(folds), "*").drop(
        "test_start", "test_end"
    )
    return truncate_histories(per_fold, spec.grain.index("train_end"), horizon)


def _forecast_folds(
    histories: DataFrame,
    spec: PanelSpec,
    models: Sequence[SeriesModel],
    folds: Sequence[Fold],
    horizon: int,
) -> DataFrame:
    truncated = _truncate_histories_per_fold(histories, spec, folds, horizon)
    pairs = forecast_histories(truncated, spec, models, horizon)
    return pairs.withColumn("actual", null_to_zero("actual"))


def backtest_series(
    panel: DataFrame,
    spec: PanelSpec,
    models: Sequence[SeriesModel],
    backtest: Backtest = Backtest(),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return one actual/prediction pair per fold, series, model and step.

    Missing actuals are treated as 0. All folds are sliced from each series' single history row, so
    the panel is neither gap-filled nor duplicated.
    """
    folds = backtest.over_calendar(panel, spec)
    histories = build_series_histories(panel, spec, attributes)
    pairs = _forecast_folds(histories, spec, models, folds, backtest.horizon)
    return pairs.withColumn(
        "actual", F.col("actual").cast(panel.schema[spec.target].dataType)
    )


def backtest_model(
    filled_panel: DataFrame,
    spec: PanelSpec,
    model: PanelModel,
    backtest: Backtest = Backtest(),
) -> DataFrame:
    """Backtest a model trained across all series of a gap-filled panel.

    Returns one actual/prediction pair per fold and test row, joined on series keys and date.
    Missing actuals are treated as 0, and test rows that the model omits get a null prediction.
    Folds run concurrently.
    """
    staged = stage(filled_panel)
    date = F.col(spec.date)

    def run_fold(fold: Fold) -> DataFrame:
        test = staged.where(date.between(fold.test_start, fold.test_end))
        predictions = stage(
            model(staged.where(date <= fold.train_end), test.drop(spec.target), spec)
            .groupBy(*spec.row_key)
            .agg(
                F.max(as_measure("prediction")).alias("prediction"),
                F.count("*").alias("_given"),
            )
        )
        if not predictions.where(F.col("_given") > 1).isEmpty():
            raise ValueError(
                f"fold {fold.fold} got several predictions for one series and date"
            )
        actuals = test.select(
            *spec.row_key, null_to_zero(nan_to_null(test, spec.target)).alias("actual")
        )
        return actuals.join(predictions.drop("_given"), spec.row_key, "left").select(
            F.lit(fold.fold).alias("fold"),
            F.lit(fold.train_end).alias("train_end"),
            "*",
        )

    return union_all(
        run_concurrently(
            staged.sparkSession, run_fold, backtest.over_calendar(staged, spec)
        )
    )


def summarize_folds(
    pairs: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return each fold's test row count, including unscored rows, and metrics pooled over series."""
    return pairs.groupBy(*by, "fold", "train_end").agg(
        F.count("*").alias("n_test"), *AccuracyMetrics().columns(*metrics)
    )


def summarize_reliability(pairs: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Return the mean and standard deviation of WAPE across folds, per segment and model.

    Only folds with positive sales volume are included.
    """
    per_fold = accuracy_by(pairs, [*segments, MODEL_COLUMN, "fold"], ["wape", "volume"])
    across_folds = (
        per_fold.where(F.col("volume") > 0)
        .groupBy(*segments, MODEL_COLUMN)
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("wape").alias("mean_wape"),
            F.stddev_samp("wape").alias("std_wape"),
        )
    )
    return mark_best_model(across_folds, segments, "mean_wape")


def forecast_with_best_model(
    panel: DataFrame,
    spec: PanelSpec,
    models: Sequence[SeriesModel],
    backtest: Backtest = Backtest(),
) -> DataFrame:
    """Forecast each series using the model with the lowest ``backtest_mae`` for that series.

    Series that could not be scored in any fold fall back to the first of ``models``.
    """
    histories = stage(build_series_histories(panel, spec))
    pairs = _forecast_folds(
        histories, spec, models, backtest.over_calendar(panel, spec), backtest.horizon
    )
    errors = pairs.groupBy(*spec.keys, MODEL_COLUMN).agg(
        AccuracyMetrics().mae().alias("backtest_mae")
    )
    is_fallback = (F.count("backtest_mae").over(spec.series) == 0) & (
        F.col(MODEL_COLUMN) == models[0].name
    )
    selected_models = (
        mark_best_model(errors, spec.keys, "backtest_mae")
        .withColumn("_chosen", F.col("is_best") | is_fallback)
        .where("_chosen")
    )
    return (
        forecast_histories(histories, spec, models, backtest.horizon)
        .join(selected_models, [*spec.keys, MODEL_COLUMN])
        .select(
            *spec.keys, "step", spec.date, MODEL_COLUMN, "backtest_mae", "prediction"
        )
    )


def forecast_with_intervals(
    panel: DataFrame,
    spec: PanelSpec,
    models: Sequence[SeriesModel],
    backtest: Backtest = Backtest(),
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast each series with empirical prediction intervals at the given ``coverage``.

    Backtest errors are scaled by their series' mean absolute value and pooled per model and step,
    so short series benefit from the errors of all others. Periods without an actual are excluded.
    """
    histories = stage(build_series_histories(panel, spec))
    pool_keys = [MODEL_COLUMN, "step"]
    scale = arrays.mean(F.transform(History().values, lambda value: F.abs(value)))

    def forecast_with_scale(df: DataFrame) -> DataFrame:
        return forecast_histories(
            df.withColumn("scale", scale), spec, models, backtest.horizon
        )

    folds = backtest.over_calendar(panel, spec)
    pairs = forecast_with_scale(
        _truncate_histories_per_fold(histories, spec, folds, backtest.horizon)
    )
    scaled_error = F.try_divide(F.col("actual") - F.col("prediction"), "scale").alias(
        "error"
    )
    errors = stage(pairs.select(*pool_keys, scaled_error))
    quantiles = {"lower_bound": (1 - coverage) / 2, "upper_bound": (1 + coverage) / 2}
    forecasts = join_lookups(
        forecast_with_scale(histories),
        group_statistics(errors, pool_keys, {"n_errors": F.count("error")}),
        Lookup(exact_quantiles(errors, "error", quantiles, pool_keys), pool_keys),
    )
    bounds = {
        name: F.col("prediction") + F.col("scale") * F.col(name) for name in quantiles
    }
    return forecasts.withColumns(bounds).drop("scale")
