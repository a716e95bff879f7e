"""Forecasting jobs that fit a separate model to each series."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero, all_not_null
from shelfcast.models.additive import TrendSeasonHoliday
from shelfcast.models.arima import Arima, forecast_auto_arima
from shelfcast.models.autoregression import forecast_with_coefficients
from shelfcast.models.baselines import (
    ExponentialSmoothing,
    MovingAverage,
    SeasonalNaive,
    baseline_models,
)
from shelfcast.models.custom import (
    DatedForecaster,
    DatedPythonModel,
    DriftForecaster,
    Forecaster,
    PythonModel,
    MonthlyMeanForecaster,
)
from shelfcast.models.fitted_smoothing import FittedSmoothing, forecast_with_weights
from shelfcast.models.series import SeriesModel, forecast_series
from shelfcast.models.smoothing import HoltWinters, tune_alpha
from shelfcast.operators.archive import RUN_DATE_COLUMN, ForecastArchive
from shelfcast.operators.panel import resample_complete_periods, resample
from shelfcast.operators.reconciliation import PATIENCE, SERIES, TOLERANCE, reconcile
from shelfcast.operators.reshape import explode_levels
from shelfcast.operators.scoring import MODEL_COLUMN, accuracy_by
from shelfcast.operators.splits import quantile_cutoff, split_at
from shelfcast.plans.inputs import (
    CATEGORY_DAYS,
    DEMAND,
    HORIZON,
    ITEM_WEEKS,
    category_sales,
    demand_panel,
    demand_reports,
    item_sales,
)
from shelfcast.sources.feeds import read_unified
from shelfcast.sources.scratch import stage
from shelfcast.sources.tables import HOLIDAY_CALENDAR
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import DAILY, MONTHLY, PanelSpec

ARCHIVE = "forecasts/archive"
RUN_DATES = ("2024-10-01", "2024-10-29", "2024-11-26", "2024-12-24")
# Maps each aggregation level, other than the total, to its grouping column.
LEVEL_COLUMNS = {
    "retailer": "retailer_id",
    "object": "object_id",
    "category": "category",
    "region": "sales_region",
    "brand": "brand",
    "channel": "channel",
}


def forecast_series_baselines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    season_length: int = SeasonalNaive.season_length,
    window: int = MovingAverage.window,
    alpha: float = ExponentialSmoothing.alpha,
) -> DataFrame:
    """Forecast every weekly series with the four baselines and write the forecasts."""
    models = baseline_models(season_length, window, alpha)
    forecasts = forecast_series(demand_panel(spark, data_dir), DEMAND, models, horizon)
    return Workspace(spark, output_dir).write(forecasts, "forecasts/series_baselines")


def feeds_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build and write baseline forecasts for every retailer and item from the raw feeds.

    An incomplete final week is dropped because it would look like a fall in sales. Both outputs
    are fully overwritten, so an interrupted run is safe to retry.
    """
    workspace = Workspace(spark, output_dir)
    complete_weeks = resample_complete_periods(
        item_sales(spark, data_dir), ITEM_WEEKS, ["net_sales"]
    )
    panel = workspace.write(complete_weeks, "processed/finished_item_weeks")
    forecasts = forecast_series(panel, ITEM_WEEKS, baseline_models(), horizon)
    return workspace.write(forecasts, "forecasts/item_baselines")


def forecast_daily_seasonal_naive(
    spark: SparkSession, data_dir: str, horizon: int = 28
) -> DataFrame:
    """Forecast daily sales per store and category by repeating the last seven observations."""
    daily_panel = resample(category_sales(spark, data_dir), CATEGORY_DAYS)
    models = [SeasonalNaive(DAILY.season_length)]
    return forecast_series(daily_panel, CATEGORY_DAYS, models, horizon).drop(
        "model_name"
    )


def forecast_store_net_sales(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast the monthly revenue of every store in the feeds with the four baselines."""
    spec = PanelSpec(("retailer", "store"), "net_sales", grain=MONTHLY)
    monthly_panel = resample(read_unified(spark, data_dir), spec)
    return forecast_series(
        monthly_panel, spec, baseline_models(MONTHLY.season_length), horizon
    )


def multi_level_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast the total, retailer, object, category and region aggregates independently."""
    levels = {
        "total": F.lit("all"),
        "retailer": F.col("retailer_id"),
        "object": F.col("object_id"),
        "category": F.col("category"),
        "region": F.col("sales_region"),
    }
    spec = PanelSpec(("level", "member"), DEMAND.target)
    exploded_df = explode_levels(
        demand_reports(spark, data_dir), levels, [spec.date, spec.target]
    )
    forecasts = forecast_series(
        resample(exploded_df, spec), spec, baseline_models(), horizon
    )
    return Workspace(spark, output_dir).write(forecasts, "forecasts/multi_level")


def reconciled_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    levels: Sequence[str] = ("total", "retailer", "object", "category", "region"),
    horizon: int = HORIZON,
    tolerance: float = TOLERANCE,
    patience: int = PATIENCE,
) -> DataFrame:
    """Write baseline forecasts for all series and groups, reconciled to add up at every level.

    Each group's base forecast comes from its own weekly totals. Reconciliation then adjusts all
    forecasts as little as possible, and the job fails if it doesn't converge to ``tolerance``
    within ``patience`` iterations. Each series is assigned its maximum category, region, brand and
    channel value, or ``(none)`` if the column is always null.
    """
    if not levels or not set(levels) <= {"total", *LEVEL_COLUMNS}:
        raise ValueError(
            f"levels must be among total, {', '.join(LEVEL_COLUMNS)}, got {levels}"
        )

    def build_group_key(level: str) -> Column:
        if level == "total":
            return F.lit("all")
        max_value = F.max(LEVEL_COLUMNS[level]).over(DEMAND.series)
        return F.coalesce(max_value.cast("string"), F.lit("(none)"))

    group_keys = {SERIES: F.concat_ws("/", *DEMAND.keys)} | {
        level: build_group_key(level) for level in levels
    }
    attribute_cols = {LEVEL_COLUMNS.get(level) for level in levels} - {
        None,
        *DEMAND.keys,
    }
    spec = PanelSpec(("level", "member"), DEMAND.target)
    panel = stage(
        demand_panel(spark, data_dir, *sorted(attribute_cols)).select(
            *(key.alias(level) for level, key in group_keys.items()),
            spec.date,
            spec.target,
        )
    )
    # Series-level rows are already weekly totals, so only the groups need resampling.
    series_df, groups_df = (
        explode_levels(
            panel,
            {level: F.col(level) for level in level_names},
            [spec.date, spec.target],
        )
        for level_names in ([SERIES], levels)
    )
    base_forecasts = forecast_series(
        series_df.unionByName(resample(groups_df, spec)),
        spec,
        baseline_models(),
        horizon,
    )
    reconciled_df = reconcile(
        base_forecasts.withColumnRenamed("prediction", "base_prediction"),
        panel.select(*group_keys).distinct(),
        [MODEL_COLUMN, "step"],
        tolerance,
        patience,
    )
    return Workspace(spark, output_dir).write(reconciled_df, "forecasts/reconciled")


def issue_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: datetime.date | str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Archive baseline forecasts built from the reports loaded on or before ``run_date``.

    Archived runs are never overwritten, so the job is idempotent and safe to retry.
    """
    as_of_date = datetime.date.fromisoformat(str(run_date))
    panel = resample(
        demand_reports(spark, data_dir).where(F.col("load_date") <= as_of_date), DEMAND
    )
    archive = ForecastArchive(spark, Workspace(spark, output_dir).path(ARCHIVE))
    return archive.issue(
        as_of_date, forecast_series(panel, DEMAND, baseline_models(), horizon)
    )


def score_issued_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Add revisions and actuals to the archived forecasts, and report accuracy per run."""
    workspace = Workspace(spark, output_dir)
    archive = ForecastArchive(spark, workspace.path(ARCHIVE))
    outcomes = archive.with_outcomes(demand_panel(spark, data_dir), DEMAND)
    pairs = workspace.write(outcomes, "diagnostics/archive_outcomes")
    workspace.write(
        accuracy_by(pairs, [RUN_DATE_COLUMN, MODEL_COLUMN]), "reports/archive_accuracy"
    )
    return pairs


def forecast_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[datetime.date | str] = RUN_DATES,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run ``issue_forecasts`` for each run date in order, then ``score_issued_forecasts``."""
    root = Workspace(spark, output_dir).root
    for run_date in run_dates:
        issue_forecasts(spark, data_dir, root, run_date, horizon)
    return score_issued_forecasts(spark, data_dir, root)


def total_demand_baselines(
    spark: SparkSession, data_dir: str, fraction: float = 0.8
) -> DataFrame:
    """Forecast total weekly demand as a benchmark, training on the earliest ``fraction`` of rows.

    ``step`` numbers the test dates present in the data, skipping any missing weeks.
    """
    spec = PanelSpec((), "actual")
    weekly_totals = stage(
        demand_panel(spark, data_dir)
        .groupBy(spec.date)
        .agg(
            null_to_zero(F.sum(DEMAND.target)).alias("actual"),
            F.count("*").alias("n_rows"),
        )
    )
    cutoff = quantile_cutoff(weekly_totals, spec, fraction, weight=F.col("n_rows"))
    train, test = split_at(weekly_totals, spec, cutoff)
    forecasts = forecast_series(
        train, spec, baseline_models(), max(test.count(), 1)
    ).drop(spec.date)
    actuals = test.withColumn("step", F.row_number().over(Window.orderBy(spec.date)))
    return forecasts.join(actuals, "step").select(
        "model_name", "step", spec.date, "actual", "prediction"
    )


def custom_series_forecaster(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    forecaster: Forecaster | None = None,
) -> DataFrame:
    """Apply a user-defined forecaster to each series, defaulting to the drift method."""
    models = [PythonModel(forecaster or DriftForecaster())]
    return forecast_series(demand_panel(spark, data_dir), DEMAND, models, horizon)


def dated_series_forecaster(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    forecaster: DatedForecaster | None = None,
) -> DataFrame:
    """Apply a user-defined date-aware forecaster to each series, defaulting to monthly means."""
    models = [DatedPythonModel(forecaster or MonthlyMeanForecaster(), DEMAND.grain)]
    return forecast_series(demand_panel(spark, data_dir), DEMAND, models, horizon)


def tune_ses_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each series' smoothing parameter alpha to minimize its one-week-ahead error."""
    return tune_alpha(demand_panel(spark, data_dir), DEMAND)


def forecast_holt_winters(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    alpha: float = HoltWinters.alpha,
    beta: float = HoltWinters.beta,
    gamma: float = HoltWinters.gamma,
    season_length: int = HoltWinters.season_length,
) -> DataFrame:
    """Forecast every series with additive Holt-Winters (level, trend and yearly seasonality)."""
    model = HoltWinters(alpha, beta, gamma, season_length)
    return _forecast_with_model(model, demand_panel(spark, data_dir), horizon)


def forecast_fitted_ets(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    season_length: int = FittedSmoothing.season_length,
) -> DataFrame:
    """Forecast every series with exponential smoothing (ETS), fitting parameters per series.

    AICc determines whether each model includes a damped trend and yearly seasonality.
    """
    panel = demand_panel(spark, data_dir)
    return forecast_with_weights(panel, DEMAND, horizon, FittedSmoothing(season_length))


def _forecast_with_model(
    model: SeriesModel, weeks: DataFrame, horizon: int
) -> DataFrame:
    return forecast_series(weeks, DEMAND, [model], horizon).drop("model_name")


def forecast_differenced_ar(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast every series with an AR(1) model on its first differences."""
    return forecast_with_coefficients(demand_panel(spark, data_dir), DEMAND, horizon)


def forecast_arima(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    max_p: int = Arima.max_p,
    max_q: int = Arima.max_q,
    max_harmonics: int = Arima.max_harmonics,
) -> DataFrame:
    """Forecast every series with ARIMA, selecting the orders and seasonality per series.

    Weeks without sales data are kept as missing values, so they don't shift the seasonality or
    the forecast.
    """
    model = Arima(max_p=max_p, max_q=max_q, max_harmonics=max_harmonics)
    return forecast_auto_arima(demand_panel(spark, data_dir), DEMAND, horizon, model)


def holiday_model(spark: SparkSession, data_dir: str) -> TrendSeasonHoliday:
    """Build the additive model, using the start weeks of all-region events as holidays."""
    events = HOLIDAY_CALENDAR.read(spark, data_dir)
    global_events = events.where(F.isnull("sales_region") & all_not_null("start_date"))
    holiday_weeks = global_events.select(DEMAND.grain.floor("start_date")).distinct()
    return TrendSeasonHoliday(
        holiday_periods=sorted(week for (week,) in holiday_weeks.collect())
    )


def forecast_trend_season_holiday(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series with an additive model of trend, yearly seasonality and holidays."""
    return _forecast_with_model(
        holiday_model(spark, data_dir), demand_panel(spark, data_dir), horizon
    )
