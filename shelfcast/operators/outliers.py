"""Outlier detection over a series' full history, using the generalized ESD test (Rosner, 1983).

Two nearby spikes inflate the mean and standard deviation used to score them, and so mask each
other. This test iteratively removes the most extreme value, scored by the median and the median
absolute deviation (Hochenbaum et al., 2017), and only afterwards decides how many were outliers.
All rounds run as one expression over the series' array, so they need one shuffle and no Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.sources.scratch import stage
from shelfcast.spec import PanelSpec

# Converts the median absolute deviation (MAD) of normal data to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826
_QUADRATURE_POINTS = 64
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class EsdTest:
    """Parameters of the generalized ESD test.

    The expected value is the centered rolling median, with ``window`` periods on each side.
    At most ``most_share`` of a series' values are tested, at the two-sided level ``significance``.
    The scaled MAD is floored at ``least_spread``, so a flat series doesn't alert on a unit change.
    """

    window: int = 6
    significance: float = 0.05
    most_share: float = 0.1
    least_spread: float = 1.0

    def __post_init__(self) -> None:
        if self.window < 1 or self.least_spread <= 0:
            raise ValueError(
                f"the window and the least spread must be positive, got {self}"
            )
        if not (0 < self.significance < 1 and 0 < self.most_share < 0.5):
            raise ValueError(
                f"significance must lie in (0, 1) and the share in (0, 0.5): {self}"
            )

    def critical_values(self, sample_sizes: np.ndarray) -> np.ndarray:
        """Return the test's critical value for each sample size, which must be at least 3."""
        t = student_t_quantile(self.significance / 2 / sample_sizes, sample_sizes - 2)
        return (
            (sample_sizes - 1) * t / np.sqrt(sample_sizes * (sample_sizes - 2 + t**2))
        )


def student_t_quantile(upper_tail: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return Student's t quantiles for upper-tail probabilities of at most 0.5.

    With ``dof`` degrees of freedom, the angle ``atan(t / sqrt(dof))`` has a density proportional
    to a power of its cosine. Its integral is concave, so Newton's method converges monotonically
    from 0.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    log_ratios = np.array([math.lgamma(n / 2) - math.lgamma((n + 1) / 2) for n in dof])
    target_area = (0.5 - upper_tail) * math.sqrt(math.pi) * np.exp(log_ratios)
    angle = np.zeros(len(dof))
    for _ in range(_NEWTON_STEPS):
        area = (
            angle / 2 * (weights @ np.cos(np.outer(nodes + 1, angle / 2)) ** (dof - 1))
        )
        angle += (target_area - area) / np.cos(angle) ** (dof - 1)
    return np.sqrt(dof) * np.tan(angle)


def find_outliers(
    panel: DataFrame, spec: PanelSpec, test: EsdTest = EsdTest()
) -> DataFrame:
    """Return the values removed up to each series' last significant round, as spikes or drops.

    Each row has the actual and ``expected`` values, and the ``round_no``, ``z`` and ``critical``
    value of the round that removed it. Ties are broken by removing the earlier value first.
    """
    centered_window = spec.series.orderBy("_period").rangeBetween(
        -test.window, test.window
    )
    point = F.struct(
        (spec.value - F.col("expected")).alias("residual"), F.col("_period")
    )
    detail_entry = F.struct("_period", F.struct(spec.date, spec.target, "expected"))
    series_df = stage(
        panel.where(spec.value.isNotNull())
        .withColumn("_period", spec.period)
        .withColumn(
            "_around", F.sort_array(F.collect_list(spec.value).over(centered_window))
        )
        .withColumn("expected", arrays.median_of_sorted(F.col("_around")))
        .groupBy(*spec.keys)
        .agg(
            F.count("*").cast("int").alias("_n"),
            F.sort_array(F.collect_list(point)).alias("_points"),
            F.map_from_entries(F.collect_list(detail_entry)).alias("_details"),
        )
    )
    # The date range bounds a series' length, and therefore the size of this array literal.
    max_length = series_df.agg(F.max("_n")).first()[0] or 0
    critical_values = F.lit(test.critical_values(np.arange(3, max(max_length, 3) + 1)))

    def annotate_round(candidate: Column, index: Column) -> Column:
        critical = F.get(critical_values, F.col("_n") - index - 3)
        return candidate.withField("round_no", index + 1).withField(
            "critical", critical
        )

    def truncate_after_last_significant(rounds: Column) -> Column:
        significant = F.filter(
            rounds, lambda candidate: F.abs(candidate["z"]) > candidate["critical"]
        )
        return F.slice(rounds, 1, F.array_max(significant["round_no"]))

    num_rounds = F.floor(F.col("_n") * Decimal(str(test.most_share))).cast("int")
    rounds = F.transform(
        _run_esd_rounds(F.col("_points"), num_rounds, test.least_spread), annotate_round
    )
    outliers = F.inline_outer(arrays.bind_once(rounds, truncate_after_last_significant))
    return (
        series_df.select(*spec.keys, "_details", outliers)
        .where(F.isnotnull("round_no"))
        .withColumn("_detail", F.element_at("_details", F.col("_period")))
        .withColumn("kind", F.when(F.col("z") > 0, "spike").otherwise("drop"))
        .select(*spec.keys, "_detail.*", "round_no", "z", "critical", "kind")
    )


def _run_esd_rounds(points: Column, num_rounds: Column, min_scale: float) -> Column:
    """Return the ``_period`` and ``z`` of the value removed in each of ``num_rounds`` rounds.

    ``points`` must be sorted by residual; each round preserves that order.
    """

    def run_round(state: Column, _: Column) -> Column:
        remaining = state["rest"]
        median = arrays.median_of_sorted(remaining["residual"])

        def compute_deviation(point: Column, center: Column) -> Column:
            deviation = point["residual"] - center
            return F.struct(
                -F.abs(deviation),
                point["_period"].alias("_period"),
                deviation.alias("away"),
            )

        def remove_most_extreme(ranked: Column) -> Column:
            most_extreme = F.get(ranked, 0)
            mad = -arrays.median_of_sorted(ranked["col1"])
            z = most_extreme["away"] / F.greatest(
                _MAD_SCALE_FACTOR * mad, F.lit(min_scale)
            )
            candidate = F.struct(most_extreme["_period"].alias("_period"), z.alias("z"))
            return F.struct(
                F.filter(
                    remaining, lambda point: point["_period"] != most_extreme["_period"]
                ).alias("rest"),
                F.array_append(state["taken"], candidate).alias("taken"),
            )

        deviations = F.zip_with(
            remaining, F.array_repeat(median, F.size(remaining)), compute_deviation
        )
        return arrays.bind_once(F.sort_array(deviations), remove_most_extreme)

    empty_candidates = F.array().cast("array<struct<_period: int, z: double>>")
    initial_state = F.struct(points.alias("rest"), empty_candidates.alias("taken"))
    return F.aggregate(
        F.array_repeat(num_rounds, num_rounds), initial_state, run_round
    )["taken"]
