"""Test column expressions for dates, time grains, safe division, metrics and random sampling."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    calendar_parts,
    format_int_date,
    parse_int_date,
    parse_iso_date,
)
from shelfcast.functions.draws import KeyedRandom
from shelfcast.functions.metrics import METRICS, AccuracyMetrics
from shelfcast.functions.numeric import safe_ratio
from shelfcast.spec import DAILY, MONTHLY, SUNDAY, WEEKLY, Weekly
from tests.support import create_df, settings


def evaluate(spark, ddl_type, inputs, expression):
    df = create_df(spark, f"place int, x {ddl_type}", list(enumerate(inputs)))
    return [row[0] for row in df.orderBy("place").select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_date_accepts_only_valid_yyyymmdd(spark, ansi):
    invalid = [
        20230229,
        240229,
        0,
        None,
        -20240101,
        99999999,
        20241308,
        26112023,
        20240100,
        2**62,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, "bigint", [20240229, 99991231, *invalid], parse_int_date("x")
        )
    assert parsed == [date(2024, 2, 29), date(9999, 12, 31), *[None] * len(invalid)]


def test_int_dates_round_trip_over_four_centuries(spark):
    dates_df = spark.range(-73_000, 73_000).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("d")
    )
    assert dates_df.where(
        ~parse_int_date(format_int_date("d")).eqNullSafe(F.col("d"))
    ).isEmpty()


def test_parse_iso_date_requires_strict_format(spark):
    invalid = [
        "2024-2-29",
        "2023-02-29",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "2024-02-29T",
        None,
    ]
    parsed = evaluate(spark, "string", ["2024-02-29", *invalid], parse_iso_date("x"))
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("grain", "starts"),
    [
        (DAILY, [date(2021, 1, 3), date(1969, 12, 31)]),
        (WEEKLY, [date(2020, 12, 28), date(1969, 12, 29)]),
        (Weekly(SUNDAY), [date(2021, 1, 3), date(1969, 12, 28)]),
        (MONTHLY, [date(2021, 1, 1), date(1969, 12, 1)]),
    ],
)
def test_grain_truncates_dates_to_period_start(spark, grain, starts):
    dates = [date(2021, 1, 3), date(1969, 12, 31), None]
    assert evaluate(spark, "date", dates, grain.floor("x")) == [*starts, None]
    assert evaluate(spark, "date", dates, grain.shift("x", 0)) == [*starts, None]


def test_periods_between_counts_period_starts(spark):
    end_dates = [
        date(2024, 1, 15),
        date(2024, 1, 7),
        date(2024, 1, 5),
        date(2023, 1, 1),
    ]
    periods_expr = Weekly(SUNDAY).periods_between(F.lit(date(2024, 1, 1)), "x")
    assert evaluate(spark, "date", end_dates, periods_expr) == [1, 0, -1, -1]


def test_weekly_rejects_invalid_first_weekday():
    with pytest.raises(ValueError, match="first_weekday"):
        Weekly(7)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    parts = calendar_parts("x", F.lit(date(2020, 12, 28)))
    expr = F.array(
        parts["year"], parts["week"], parts["week_index"], parts["is_holiday_season"]
    )
    dates = [date(2021, 1, 3), date(2024, 12, 30), None]
    assert evaluate(spark, "date", dates, expr) == [
        [2021, 53, 0, 0],
        [2024, 1, 209, 1],
        [None] * 4,
    ]


def test_safe_ratio_defaults_only_for_zero_denominator(spark):
    ratio = safe_ratio(F.lit(6), F.col("x"), default=-1.0)
    assert evaluate(spark, "double", [3.0, 0.0, 1e-12, None], ratio) == [
        2.0,
        -1.0,
        -1.0,
        None,
    ]


def test_metrics_skip_rows_with_missing_actual_or_prediction(spark):
    pairs = [
        (100, 110),
        (50, 40),
        (0, 5),
        (0, 0),
        (None, 7),
        (20, None),
        (30, float("nan")),
    ]
    scored_df = create_df(spark, "actual double, prediction double", pairs)
    assert list(
        scored_df.agg(*AccuracyMetrics().columns("n", *METRICS)).first()
    ) == pytest.approx([4, 6.25, 7.5, 15, 57.936488, 16.666667, 1.25])


def test_metrics_except_wape_are_null_without_valid_pairs(spark):
    scored_df = create_df(spark, "actual double, prediction double", [(1.0, None)])
    assert tuple(scored_df.agg(*AccuracyMetrics().columns(*METRICS)).first()) == (
        None,
        None,
        None,
        None,
        0,
        None,
    )


def test_keyed_random_samples_match_distributions_and_are_uncorrelated(spark):
    rng = KeyedRandom(1, ["id"])
    columns = rng.uniform("a", 2, 4), rng.normal("b"), rng.chance("c", 0.25).cast("int")
    sample = np.array(spark.range(40_000).select(*columns).collect())
    assert sample.mean(axis=0) == pytest.approx([3, 0, 0.25], abs=0.02)
    assert sample.var(axis=0) == pytest.approx([1 / 3, 1, 3 / 16], rel=0.04)
    assert np.corrcoef(sample.T) == pytest.approx(np.eye(3), abs=0.02)
