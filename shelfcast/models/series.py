"""Forecast each series in a panel independently with univariate models.

The panel is aggregated to one row per series, with its periods and values as arrays. Each model is
a column expression over that row, so any number of models and forecast origins share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.panel import last_date
from shelfcast.sources.series_table import repartition_if_large
from shelfcast.spec import Grain, PanelSpec


class History:
    """A model's inputs for one series, as columns produced by ``build_series_histories``.

    ``values`` holds the non-null values in date order, ``periods`` their period indices, and
    ``origin`` the index of the last period before the forecast starts.
    """

    def __init__(self) -> None:
        self.values = F.col("_values")
        self.periods = F.col("_periods")
        self.origin = F.col("_origin")

    def days(self, grain: Grain, horizon: int) -> Column:
        """Return the observed dates followed by the forecast dates, as days since the epoch."""
        future_periods = F.transform(
            horizon_steps(horizon), lambda step: self.origin + step
        )
        periods = F.concat(self.periods, future_periods)
        return F.transform(periods, lambda period: F.unix_date(grain.start(period)))

    def with_gaps(self) -> Column:
        """Return one value per period from the first observation to the origin, null in gaps."""
        lengths = arrays.differences(F.array_append(self.periods, self.origin + 1))
        null_value = F.lit(None).cast("double")
        return F.flatten(
            F.zip_with(
                self.values,
                lengths,
                lambda value, length: F.concat(
                    F.array(value), F.array_repeat(null_value, length - 1)
                ),
            )
        )


class SeriesModel(Protocol):
    """A model that forecasts each series using only its own history."""

    @property
    def name(self) -> str:
        """The model's identifier in the ``model_name`` column."""

    def forecast(self, history: History, horizon: int) -> Column:
        """Return an array of ``horizon`` predictions, or null if the series can't be forecast."""


def horizon_steps(horizon: int) -> Column:
    """Return the array ``1..horizon``."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    return F.sequence(F.lit(1), F.lit(horizon))


def build_series_histories(
    panel: DataFrame, spec: PanelSpec, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series with its ``History`` columns and the maximum of each attribute.

    The origin is the last period of the whole panel, even for series that end earlier.
    """
    point = F.struct(spec.period.alias("period"), spec.value.alias("value"))
    points = F.sort_array(F.collect_list(F.when(spec.value.isNotNull(), point)))
    # Partial aggregation doesn't reduce the data for collect_list, so shuffle the raw rows instead.
    partitioned = (
        repartition_if_large(panel.repartition(*spec.keys), spec.keys)
        if spec.keys
        else panel
    )
    return (
        partitioned.groupBy(*spec.keys)
        .agg(points.alias("_points"), *(F.max(name).alias(name) for name in attributes))
        .select(
            *spec.keys,
            *attributes,
            F.col("_points.value").alias("_values"),
            F.col("_points.period").alias("_periods"),
            spec.grain.index(last_date(panel, spec.date)).alias("_origin"),
        )
    )


def truncate_histories(histories: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Truncate histories at an earlier ``origin``, storing the held-out values in ``_actuals``."""
    history, n_train = History(), F.col("_known")

    def count_observations(cutoff: Column) -> Column:
        return F.size(F.filter(history.periods, lambda period: period <= cutoff))

    def lookup_actuals(values_by_period: Column) -> Column:
        return F.transform(
            horizon_steps(horizon),
            lambda step: F.try_element_at(values_by_period, history.origin + step),
        )

    holdout = (
        F.slice(array, n_train + 1, horizon)
        for array in (history.periods, history.values)
    )
    return (
        histories.withColumn("_origin", origin)
        .withColumn("_known", arrays.bind_once(history.origin, count_observations))
        .withColumns(
            {
                "_actuals": arrays.bind_once(
                    F.map_from_arrays(*holdout), lookup_actuals
                ),
                "_values": F.slice(history.values, 1, n_train),
                "_periods": F.slice(history.periods, 1, n_train),
            }
        )
        .drop("_known")
    )


def explode_forecast(
    df: DataFrame, spec: PanelSpec, forecast_col: str, horizon: int
) -> DataFrame:
    """Explode the array ``forecast_col`` into rows with ``step``, date and ``prediction``."""
    step = F.col("step")
    return df.withColumn("step", F.explode(horizon_steps(horizon))).withColumns(
        {
            spec.date: spec.grain.start(History().origin + step),
            "prediction": F.get(forecast_col, step - 1),
        }
    )


def forecast_histories(
    histories: DataFrame, spec: PanelSpec, models: Sequence[SeriesModel], horizon: int
) -> DataFrame:
    """Return one row per history, model and step, including ``actual`` for truncated histories."""
    names = [model.name for model in models]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"models must be given and have distinct names, got {names}")
    history = History()
    forecasts = [
        F.struct(
            F.lit(model.name).alias("model_name"),
            model.forecast(history, horizon).alias("_forecast"),
        )
        for model in models
    ]
    # With plain ``inline``, Spark would evaluate all models twice more to check for a non-empty array.
    by_model = histories.withColumn("_models", F.array(*forecasts))
    by_model = by_model.select("*", F.inline_outer("_models"))
    passthrough_cols = [name for name in histories.columns if not name.startswith("_")]
    actual = F.get("_actuals", F.col("step") - 1).alias("actual")
    actual_cols = [actual] if "_actuals" in histories.columns else []
    return explode_forecast(by_model, spec, "_forecast", horizon).select(
        *passthrough_cols, "model_name", "step", spec.date, *actual_cols, "prediction"
    )


def forecast_series(
    panel: DataFrame, spec: PanelSpec, models: Sequence[SeriesModel], horizon: int
) -> DataFrame:
    """Forecast ``horizon`` periods past the end of the panel, one row per series, model and step.

    A series that a model cannot forecast keeps its rows, with a null prediction.
    """
    return forecast_histories(
        build_series_histories(panel, spec), spec, models, horizon
    )
