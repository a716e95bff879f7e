"""Synthetic effects injected into a panel to test the robustness of forecasts and alerts.

Every effect returns the target as a double and is deterministic under any partitioning. Effects
are scaled by each series' ``base`` level, which defaults to the absolute value of its mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.draws import KeyedRandom
from shelfcast.spec import PanelSpec

SEED = 42

# Gaussian peaks per seasonal profile: (height relative to base level, day of year, width in days).
SEASON_PEAKS = {
    "holiday": ((0.16, 340, 30), (0.06, 175, 40)),
    "summer": ((0.12, 196, 40),),
}
# Standard deviation of the noise, as a fraction of the base level.
NOISE_LEVELS = {"low": 0.03, "medium": 0.08, "high": 0.18}
# Fraction of periods on promotion, and the range of the lift relative to the base level.
PROMOTION_RATES = {"low": 0.02, "medium": 0.06, "high": 0.12}
PROMOTION_LIFT = (0.5, 1.5)
# Fraction of periods with a shock, and the range of its size relative to the base level.
SHOCK_RATE = 0.01
SHOCK_SIZE = (0.4, 0.9)
# Fraction of values set to null.
MISSING_RATE = 0.02


def _base(spec: PanelSpec, base: Column | None) -> Column:
    return F.abs(F.avg(spec.value).over(spec.series)) if base is None else base


def _chosen(
    spec: PanelSpec, seed: int, salt: str, rate: float, at_least: int = 0
) -> Column:
    """Flag a random sample of exactly the fraction ``rate`` of each series' rows, rounded down."""
    random_order = spec.series.orderBy(
        KeyedRandom(seed, spec.row_key).uniform(salt), spec.date
    )
    sample_size = F.greatest(
        F.floor(F.count("*").over(spec.series) * rate), F.lit(at_least)
    )
    return F.row_number().over(random_order) <= sample_size


def add_trend(
    panel: DataFrame, spec: PanelSpec, slope: float, base: Column | None = None
) -> DataFrame:
    """Add a linear trend of ``slope`` times the base level per period since the series start."""
    elapsed = spec.period - F.min(spec.period).over(spec.series)
    return panel.withColumn(
        spec.target, spec.value + slope * _base(spec, base) * elapsed
    )


def add_seasonality(
    panel: DataFrame,
    spec: PanelSpec,
    strength: float,
    peak: str = "holiday",
    base: Column | None = None,
) -> DataFrame:
    """Add the yearly peaks in ``SEASON_PEAKS[peak]``, scaled by ``strength``."""
    day = F.dayofyear(spec.date)
    lift = sum(
        height * F.exp(-F.pow((day - centre) / width, 2) / 2)
        for height, centre, width in SEASON_PEAKS[peak]
    )
    return panel.withColumn(
        spec.target, spec.value + strength * _base(spec, base) * lift
    )


def add_noise(
    panel: DataFrame,
    spec: PanelSpec,
    level: str,
    base: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add Gaussian noise at one of the ``NOISE_LEVELS``."""
    noise = (
        NOISE_LEVELS[level]
        * _base(spec, base)
        * KeyedRandom(seed, spec.row_key).normal("noise")
    )
    return panel.withColumn(spec.target, spec.value + noise)


def add_promotions(
    panel: DataFrame,
    spec: PanelSpec,
    frequency: str,
    base: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a promotional lift to random periods of each series, flagged with ``is_promotion``."""
    lift = _base(spec, base) * KeyedRandom(seed, spec.row_key).uniform(
        "lift", *PROMOTION_LIFT
    )
    return panel.withColumn(
        "is_promotion", _chosen(spec, seed, "promotion", PROMOTION_RATES[frequency])
    ).withColumn(
        spec.target, spec.value + F.when(F.col("is_promotion"), lift).otherwise(0.0)
    )


def add_shocks(
    panel: DataFrame, spec: PanelSpec, base: Column | None = None, seed: int = SEED
) -> DataFrame:
    """Add a spike or dip to at least one period of each series, flagged with ``is_shock``."""
    rng = KeyedRandom(seed, spec.row_key)
    direction = F.when(rng.chance("direction", 0.5), 1).otherwise(-1)
    shock = direction * _base(spec, base) * rng.uniform("size", *SHOCK_SIZE)
    return panel.withColumn(
        "is_shock", _chosen(spec, seed, "shock", SHOCK_RATE, at_least=1)
    ).withColumn(
        spec.target, spec.value + F.when(F.col("is_shock"), shock).otherwise(0.0)
    )


def inject_missing_values(
    panel: DataFrame, spec: PanelSpec, rate: float = MISSING_RATE, seed: int = SEED
) -> DataFrame:
    """Set the fraction ``rate`` of each series' values to null, flagged with ``is_blanked``."""
    return panel.withColumn(
        "is_blanked", _chosen(spec, seed, "blank", rate)
    ).withColumn(spec.target, F.when(~F.col("is_blanked"), spec.value))


@dataclass(frozen=True)
class Scenario:
    """Configuration that combines all effects. Set ``promotions`` to None to disable promotions."""

    slope: float = 0.0016
    season_strength: float = 1.5
    peak: str = "holiday"
    noise: str = "low"
    promotions: str | None = "low"
    seed: int = SEED

    def apply(
        self, panel: DataFrame, spec: PanelSpec, base: Column | None = None
    ) -> DataFrame:
        """Apply the effects to the panel, adding their flags and clipping negative sales to 0."""
        df = panel.withColumn("_base", _base(spec, base))
        df = add_trend(df, spec, self.slope, F.col("_base"))
        df = add_seasonality(df, spec, self.season_strength, self.peak, F.col("_base"))
        df = add_noise(df, spec, self.noise, F.col("_base"), self.seed)
        if self.promotions is not None:
            df = add_promotions(df, spec, self.promotions, F.col("_base"), self.seed)
        df = add_shocks(df, spec, F.col("_base"), self.seed).drop("_base")
        df = df.withColumn(
            spec.target, F.when(spec.value < 0, 0.0).otherwise(spec.value)
        )
        return inject_missing_values(df, spec, seed=self.seed)
