"""Tests for fold placement, model backtesting and scoring."""

import pytest
from pyspark.sql import functions as F

from shelfcast.models.baselines import MovingAverage, Naive
from shelfcast.operators import backtest, scoring
from shelfcast.operators.backtest import Backtest, InsufficientHistoryError
from tests.support import (
    SPEC,
    column,
    create_df,
    monday,
    collect_sorted,
    create_weekly_panel,
)

TWO_FOLDS = Backtest(horizon=2, folds=2, min_train=1)


@pytest.mark.parametrize("dates", [69, 72])
def test_folds_are_evenly_spaced_and_leave_remainder_untested(dates):
    folds = Backtest().place([monday(week) for week in range(dates)])
    assert [fold.train_end for fold in folds] == [
        monday(week) for week in (52, 53, 54, 55)
    ]
    assert folds[-1][2:] == (monday(56), monday(68))


def test_insufficient_history_raises_clear_error(spark):
    with pytest.raises(
        InsufficientHistoryError, match="need 69 dates, but there are 68"
    ):
        backtest.backtest_series(
            create_weekly_panel(spark, {"a": [1] * 68}), SPEC, [Naive()]
        )
    with pytest.raises(InsufficientHistoryError, match="there are 0"):
        backtest.backtest_series(
            create_weekly_panel(spark, {"a": [1]}).limit(0), SPEC, [Naive()]
        )


def test_folds_train_on_past_data_only_and_treat_missing_actuals_as_zero(spark):
    df = create_weekly_panel(
        spark, {"a": [1, 2, ..., 4, None], "late": [..., ..., 7, 8, 9]}
    )
    predictions = backtest.backtest_series(df, SPEC, [Naive()], TWO_FOLDS)
    order_by = "series", "fold", "step"
    assert column(predictions, "actual", *order_by) == [0, 4, 4, 0, 7, 8, 8, 9]
    assert column(predictions, "prediction", *order_by) == [
        2,
        2,
        2,
        2,
        None,
        None,
        7,
        7,
    ]


def test_panel_model_has_no_target_leakage_and_is_aligned_by_key(spark):
    def predict_train_total(train, test, spec):
        assert spec.target not in test.columns
        total = train.agg(F.sum(spec.target)).first()[0]
        reordered = test.where("series = 'a'").orderBy(F.desc("date"))
        return reordered.withColumn("prediction", F.lit(total))

    df = create_weekly_panel(spark, {"a": [1, 2, 3, 4, None], "b": [0] * 5})
    predictions = backtest.backtest_model(df, SPEC, predict_train_total, TWO_FOLDS)
    assert collect_sorted(
        backtest.summarize_folds(predictions).select("fold", "n_test", "bias")
    ) == [
        (1, 4, -0.5),
        (2, 4, 4.0),
    ]


def test_duplicate_predictions_raise_error(spark):
    def predict_twice(train, test, spec):
        return test.withColumn("prediction", F.explode(F.lit([1.0, 2.0])))

    with pytest.raises(ValueError, match="several predictions"):
        backtest.backtest_model(
            create_weekly_panel(spark, {"a": [1] * 5}), SPEC, predict_twice, TWO_FOLDS
        ).collect()


def test_ties_break_by_name_and_unscored_series_fall_back_to_first_model(spark):
    df = create_weekly_panel(
        spark,
        {"flat": [3] * 5, "new": [..., ..., ..., 2, 6], "rising": [1, 2, 3, 4, 5]},
    )
    forecasts = backtest.forecast_with_best_model(
        df, SPEC, [Naive(), MovingAverage()], TWO_FOLDS
    )
    assert collect_sorted(forecasts.where("step = 1").drop("step", "date")) == [
        ("flat", "moving_average", 0, 3),
        ("new", "naive", None, 6),
        ("rising", "naive", 1.5, 5),
    ]


def test_leaderboard_ranks_unscored_models_last(spark):
    rows = [("a", 1.0, None), ("c", 1.0, 2.0), ("b", 1.0, 2.0000001), (None, 1.0, 1.0)]
    predictions = create_df(
        spark, "model_name string, actual double, prediction double", rows
    )
    assert column(scoring.leaderboard(predictions), "model_name", "rank") == [
        "b",
        "c",
        "a",
    ]
