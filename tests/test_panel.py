"""Test resampling, gap filling and time-based train/test splits."""

from datetime import date

import pytest

from shelfcast.operators import panel, splits
from shelfcast.spec import MONTHLY, PanelSpec
from tests.support import (
    SPEC,
    column,
    final_plan,
    create_df,
    monday,
    collect_sorted,
    create_weekly_panel,
)

PANEL_SCHEMA = "series string, date date, y double"


def test_resample_sums_non_missing_values_and_drops_null_keys(spark):
    rows = [
        ("a", date(2024, 1, 1), 1.0),
        ("a", date(2024, 1, 7), 2.0),
        ("a", date(2024, 1, 7), 2.0),
        ("a", date(2024, 1, 3), float("nan")),
        ("a", date(2024, 1, 8), None),
        (None, date(2024, 1, 1), 9.0),
        ("a", None, 9.0),
    ]
    resampled_df = panel.resample(create_df(spark, PANEL_SCHEMA, rows), SPEC)
    assert collect_sorted(resampled_df) == [
        ("a", monday(0), 5.0),
        ("a", monday(1), None),
    ]


def test_fill_gaps_covers_full_panel_date_range(spark):
    filled_df = panel.fill_gaps(
        create_weekly_panel(spark, {"a": [1, ..., ..., 4], "b": [..., 2]}), SPEC
    )
    assert column(filled_df, "y", "series", "date") == [
        1,
        None,
        None,
        4,
        None,
        2,
        None,
        None,
    ]
    assert collect_sorted(panel.fill_gaps(filled_df, SPEC)) == collect_sorted(filled_df)


def test_fill_gaps_propagates_attributes_to_added_rows_only(spark):
    rows = [
        ("a", date(2023, 11, 1), 1.0, "tea", "x"),
        ("a", date(2024, 1, 1), 2.0, None, "x"),
    ]
    monthly_df = create_df(spark, f"{PANEL_SCHEMA}, category string, note string", rows)
    filled_df = panel.fill_gaps(
        monthly_df, PanelSpec(("series",), "y", grain=MONTHLY), carry=["category"]
    )
    assert collect_sorted(filled_df) == [
        rows[0],
        ("a", date(2023, 12, 1), None, "tea", None),
        rows[1],
    ]


def test_add_missing_periods_keeps_duplicates_and_drops_unaligned_dates(spark):
    rows = [("a", monday(0), 1.0), ("a", monday(0), 1.0), ("a", monday(2), 3.0)]
    filled_df = panel.add_missing_periods(
        create_df(spark, PANEL_SCHEMA, [*rows, (None, date(2024, 1, 9), 5.0)]), SPEC
    )
    assert collect_sorted(filled_df) == [
        *[(None, monday(week), None, True) for week in range(3)],
        (*rows[0], False),
        (*rows[1], False),
        ("a", monday(1), None, True),
        (*rows[2], False),
    ]
    assert (
        panel.add_missing_periods(filled_df.drop("is_added"), SPEC)
        .where("is_added")
        .isEmpty()
    )


def test_add_missing_periods_is_empty_when_range_has_no_week_start(spark):
    df = create_df(
        spark,
        PANEL_SCHEMA,
        [("a", date(2024, 1, 2), 1.0), ("a", date(2024, 1, 5), 1.0)],
    )
    assert panel.add_missing_periods(df, SPEC).isEmpty()


@pytest.mark.parametrize("fill", [panel.fill_gaps, panel.add_missing_periods])
def test_gap_filling_plan_has_no_joins(spark, fill):
    plan = final_plan(fill(create_weekly_panel(spark, {"a": [1, ..., 3]}), SPEC))
    assert "Join" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(("last_day", "kept"), [(13, 1), (14, 2)])
def test_last_week_is_included_only_when_complete(spark, last_day, kept):
    df = create_df(
        spark,
        PANEL_SCHEMA,
        [("a", monday(0), 1.0), ("b", date(2024, 1, last_day), 1.0)],
    )
    assert panel.resample_complete_periods(df, SPEC).count() == kept


def test_split_by_quantile_weights_dates_by_row_count(spark):
    uniform_df = create_weekly_panel(spark, {"a": [1] * 5})
    assert [df.count() for df in splits.split_by_quantile(uniform_df, SPEC)] == [4, 1]
    skewed_df = create_weekly_panel(
        spark, {"a": [1] * 5, **{f"b{n}": [1] for n in range(20)}}
    )
    assert set(column(splits.split_by_quantile(skewed_df, SPEC).train, "date")) == {
        monday(0)
    }


def test_date_and_period_holdouts_differ_across_gaps(spark):
    df = create_weekly_panel(spark, {"a": [1, 2, ..., 4]})
    assert column(splits.hold_out_dates(df, SPEC, 2).test, "y") == [2, 4]
    assert column(splits.hold_out_periods(df, SPEC, 2).test, "y") == [4]


def test_split_overview_includes_empty_train_set(spark):
    split = splits.hold_out_dates(create_weekly_panel(spark, {"a": [1, 2]}), SPEC, 12)
    assert collect_sorted(
        splits.split_overview(split, SPEC, {"n_series": ["series"]})
    ) == [
        ("all", 2, monday(0), monday(1), 1, 100.0),
        ("test", 2, monday(0), monday(1), 1, 100.0),
        ("train", 0, None, None, 0, 0.0),
    ]
