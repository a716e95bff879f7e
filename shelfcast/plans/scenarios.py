"""Jobs that stress-test forecasts and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import safe_ratio
from shelfcast.models.baselines import baseline_models
from shelfcast.operators import scenarios
from shelfcast.operators.anomalies import add_rolling_zscore
from shelfcast.operators.backtest import holdout_pairs
from shelfcast.operators.reshape import union_with_label
from shelfcast.operators.scenarios import SEED, Scenario
from shelfcast.operators.scoring import MODEL_COLUMN, accuracy_by, mark_best_model
from shelfcast.plans.inputs import DEMAND, HORIZON, demand_panel
from shelfcast.sources.scratch import stage
from shelfcast.spec import PanelSpec


def scenario_panel(
    spark: SparkSession, data_dir: str, scenario: Scenario = Scenario()
) -> DataFrame:
    """Inject trend, seasonality, noise, promotions, shocks and nulls into the weekly panel.

    The result keeps the actual ``units_sold`` alongside ``scenario_units`` and flags affected rows.
    """
    spec = PanelSpec(DEMAND.keys, "scenario_units")
    return scenario.apply(
        demand_panel(spark, data_dir).withColumn(spec.target, DEMAND.value), spec
    )


def baseline_stress_test(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON, seed: int = SEED
) -> DataFrame:
    """Evaluate each baseline's holdout accuracy under each perturbation in isolation."""
    weekly_df = stage(
        demand_panel(spark, data_dir).withColumn(DEMAND.target, DEMAND.value)
    )
    perturbed_dfs = {
        "none": weekly_df,
        "trend": scenarios.add_trend(weekly_df, DEMAND, Scenario.slope),
        "seasonality": scenarios.add_seasonality(
            weekly_df, DEMAND, Scenario.season_strength
        ),
        "noise": scenarios.add_noise(weekly_df, DEMAND, "high", seed=seed),
        "promotions": scenarios.add_promotions(weekly_df, DEMAND, "high", seed=seed),
        "shocks": scenarios.add_shocks(weekly_df, DEMAND, seed=seed),
        "missing": scenarios.inject_missing_values(weekly_df, DEMAND, seed=seed),
    }
    panels = union_with_label(
        "disturbance",
        {name: df.select(*weekly_df.columns) for name, df in perturbed_dfs.items()},
    )
    spec = PanelSpec(("disturbance", *DEMAND.keys), DEMAND.target)
    scores = accuracy_by(
        holdout_pairs(panels, spec, baseline_models(), horizon),
        ["disturbance", MODEL_COLUMN],
    )
    return mark_best_model(scores, ["disturbance"], "mae")


def alert_threshold_calibration(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 4.0, 5.0),
    seed: int = SEED,
) -> DataFrame:
    """Inject shocks into the weekly panel and report, for each alert threshold, the recall and
    the alert rate on weeks without an injected shock.
    """
    shocked_df = scenarios.add_shocks(demand_panel(spark, data_dir), DEMAND, seed=seed)
    is_shock = F.col("is_shock")
    is_alert = F.abs("z") > F.col("threshold")
    n_detected = F.count_if(is_shock & is_alert)
    n_other_alerts = F.count_if(~is_shock & is_alert)
    return (
        add_rolling_zscore(shocked_df, DEMAND)
        .withColumn(
            "threshold", F.explode(F.lit([float(value) for value in thresholds]))
        )
        .groupBy("threshold")
        .agg(
            F.count_if(is_shock).alias("n_planted"),
            n_detected.alias("n_caught"),
            n_other_alerts.alias("n_other_alerts"),
            safe_ratio(n_detected, F.count_if(is_shock)).alias("recall"),
            safe_ratio(n_other_alerts, F.count_if(~is_shock)).alias("other_alert_rate"),
        )
    )
