"""Feature engineering jobs that add one feature group, or all of them, to the panels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import CALENDAR_PARTS
from shelfcast.models.boosting import filled
from shelfcast.operators import external, features
from shelfcast.operators.distribution import describe
from shelfcast.operators.encoding import apply_codes, fit_codes
from shelfcast.operators.features import HistoryFeatures
from shelfcast.operators.panel import fill_gaps, resample
from shelfcast.operators.splits import hold_out_periods, quantile_cutoff
from shelfcast.plans.inputs import (
    DEMAND,
    DEMAND_COVARIATES,
    demand_panel,
    demand_reports,
)
from shelfcast.plans.panels import weekly_panel
from shelfcast.sources.feeds import WG, to_unified_schema
from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import stage
from shelfcast.sources.series_table import repartition_if_large
from shelfcast.sources.tables import (
    ECONOMIC_SIGNALS,
    HOLIDAY_CALENDAR,
    PRODUCT_FEED,
    WEEKLY_DEMAND,
)
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import MONTHLY, PanelSpec

FEATURE_TABLE = "processed/features"
HIERARCHY = ("category", "brand")
SIGNALS = ("price_index", "jobless_rate")
LABEL_CODES = {
    "retailer_id": "retailer_code",
    "object_id": "object_code",
    "category": "category_code",
    "brand": "brand_code",
    "sales_region": "region_code",
}
_RECIPE_FILE = "_recipe.json"


@dataclass(frozen=True)
class FeatureTableConfig:
    """Settings used to build a feature table, stored with the table for use in training."""

    target: str = DEMAND.target
    history: HistoryFeatures = HistoryFeatures()

    @property
    def spec(self) -> PanelSpec:
        """The panel spec of the feature table."""
        return replace(DEMAND, target=self.target)

    @property
    def numeric_inputs(self) -> list[str]:
        """Numeric features known at prediction time. Sums, share and z-score leak the target."""
        covariates = [name for name in DEMAND_COVARIATES if name != self.target]
        hierarchy_cols = [f"{level}_avg_lag1" for level in HIERARCHY]
        return [*covariates, *CALENDAR_PARTS, *self.history.names, *hierarchy_cols]

    @staticmethod
    def of_table(spark: SparkSession, path: str) -> FeatureTableConfig:
        """Load the config stored with the feature table at ``path``."""
        folder = Folder(spark, path)
        if not folder.names(_RECIPE_FILE):
            raise ValueError(
                f"{path} has no recipe, so build_feature_table didn't store it"
            )
        config = folder.read_json(_RECIPE_FILE)
        return FeatureTableConfig(
            config["target"], HistoryFeatures(**config["history"])
        )


NUMERIC_INPUTS = tuple(FeatureTableConfig().numeric_inputs)
MODEL_INPUTS = (*LABEL_CODES.values(), *NUMERIC_INPUTS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, a sequential week index and season flags to daily sales rows."""
    sales = to_unified_schema(WG.table.read(spark, data_dir), WG)
    return features.add_calendar_features(
        sales.select("store", "category", "date", "qty_sold")
    )


def lag_features(
    spark: SparkSession,
    data_dir: str,
    target: str = DEMAND.target,
    lags: Sequence[int] = HistoryFeatures.lags,
    keys: Sequence[str] = DEMAND.keys,
) -> DataFrame:
    """Add lagged target values to each weekly series."""
    spec = PanelSpec(tuple(keys), target)
    panel = fill_gaps(resample(demand_reports(spark, data_dir), spec), spec)
    return features.add_lag_features(panel, spec, lags)


def monthly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly revenue panel per store and product, with lag features."""
    spec = PanelSpec(("store", "upc"), "net_sales", grain=MONTHLY)
    sales = PRODUCT_FEED.read(spark, data_dir).withColumnRenamed("sale_date", spec.date)
    return features.add_lag_features(
        fill_gaps(resample(sales, spec), spec), spec, keep_type=True
    )


def rolling_features(
    spark: SparkSession,
    data_dir: str,
    target: str = DEMAND.target,
    windows: Sequence[int] = HistoryFeatures.windows,
    keys: Sequence[str] = DEMAND.keys,
) -> DataFrame:
    """Add the rolling mean, standard deviation, min, max and growth to each weekly series."""
    spec = PanelSpec(tuple(keys), target)
    panel = fill_gaps(resample(demand_reports(spark, data_dir), spec), spec)
    return features.add_rolling_features(panel, spec, windows)


def comparative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each row's share of its retailer's weekly total and its z-score within its object."""
    comparisons = features.comparison_features(DEMAND, *DEMAND.keys)
    return features.add_group_features(demand_panel(spark, data_dir), comparisons)


def _with_previous_week_lag(panel: DataFrame) -> DataFrame:
    return features.add_lag_features(fill_gaps(panel, DEMAND), DEMAND, [1])


def past_only_comparative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share and z-score features from earlier weeks only, to avoid target leakage."""
    lagged_df = _with_previous_week_lag(demand_panel(spark, data_dir))
    return features.add_lagged_comparisons(lagged_df, DEMAND, *DEMAND.keys).drop(
        DEMAND.target
    )


def hierarchy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous week's mean sales for each object's category and brand."""
    lagged_df = _with_previous_week_lag(demand_panel(spark, data_dir, *HIERARCHY)).drop(
        DEMAND.target
    )
    return features.add_group_features(
        lagged_df, features.hierarchy_mean_features(DEMAND, HIERARCHY)
    )


def _regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = demand_panel(spark, data_dir, "sales_region")
    return panel.select(*DEMAND.row_key, "sales_region", DEMAND.target)


def holiday_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add holiday and local event features for each row's week and region."""
    events = HOLIDAY_CALENDAR.read(spark, data_dir)
    return external.add_event_features(_regional_panel(spark, data_dir), DEMAND, events)


def economic_signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest regional economic indicators published before the start of each week."""
    signals = ECONOMIC_SIGNALS.read(spark, data_dir)
    return external.add_published_signals(
        _regional_panel(spark, data_dir), DEMAND, signals, SIGNALS
    )


def _build_all_features(
    weeks: DataFrame,
    spec: PanelSpec = DEMAND,
    history: HistoryFeatures = HistoryFeatures(),
) -> DataFrame:
    return features.build_features(
        weeks.drop("n_rows"), spec, history, compare=DEMAND.keys, hierarchy=HIERARCHY
    )


def model_features(reports: DataFrame) -> DataFrame:
    """Build feature rows with only the target, categorical columns and ``NUMERIC_INPUTS``."""
    reports = repartition_if_large(reports, DEMAND.keys)
    panel = resample(
        reports, DEMAND, greatest=(*HIERARCHY, "sales_region", *DEMAND_COVARIATES)
    )
    return features.build_features(panel, DEMAND, hierarchy=HIERARCHY)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEMAND.target,
    lags: Sequence[int] = HistoryFeatures.lags,
    windows: Sequence[int] = HistoryFeatures.windows,
) -> DataFrame:
    """Fill calendar gaps, add all feature groups and write the feature table."""
    config = FeatureTableConfig(target, HistoryFeatures(lags, windows))
    workspace = Workspace(spark, output_dir)
    panel = weekly_panel(spark, data_dir)
    features_df = workspace.write(
        _build_all_features(panel, config.spec, config.history), FEATURE_TABLE
    )
    Folder(spark, workspace.path(FEATURE_TABLE)).publish_json(
        _RECIPE_FILE, asdict(config)
    )
    return features_df


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with no null lags. Dropped rows still count as history."""
    return features.drop_rows_with_null_lags(
        _build_all_features(weekly_panel(spark, data_dir))
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of every engineered feature in the training data."""
    panel = demand_panel(spark, data_dir, *HIERARCHY)
    features_df = features.drop_rows_with_null_lags(_build_all_features(panel))
    return describe(
        features_df, [name for name in features_df.columns if name not in panel.columns]
    )


def holdout_features_with_history(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Compute lag and rolling features for holdout weeks from a separate history DataFrame."""
    history_df, holdout_df = hold_out_periods(
        stage(demand_panel(spark, data_dir)), DEMAND, horizon
    )
    return features.drop_rows_with_null_lags(
        features.features_for_new_rows(history_df, holdout_df, DEMAND, horizon)
    )


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode retailer, object, category, brand and region, and return the mapping table.

    Writes the mapping table, for later scoring, and the encoded demand reports.
    """
    workspace = Workspace(spark, output_dir)
    reports = WEEKLY_DEMAND.read(spark, data_dir)
    codes = workspace.write(fit_codes(reports, LABEL_CODES), "models/label_codes")
    workspace.write(
        apply_codes(reports, codes, LABEL_CODES), "processed/encoded_demand"
    )
    return codes


def design_matrix(
    spark: SparkSession, data_dir: str, fraction: float = 0.8
) -> DataFrame:
    """Build the pooled model's features and label, split by date at ``fraction`` of the rows."""
    # The cutoff and label codes don't depend on any feature, so the wide rows are computed only
    # once and don't need staging.
    features_df = model_features(demand_reports(spark, data_dir))
    is_training = F.col(DEMAND.date) <= quantile_cutoff(features_df, DEMAND, fraction)
    codes = stage(fit_codes(features_df, LABEL_CODES))
    return apply_codes(features_df, codes, LABEL_CODES).select(
        *DEMAND.row_key,
        F.when(is_training, "train").otherwise("test").alias("split"),
        filled(DEMAND.target).alias("label"),
        *LABEL_CODES.values(),
        *(
            name if name in CALENDAR_PARTS else filled(name).alias(name)
            for name in NUMERIC_INPUTS
        ),
    )
