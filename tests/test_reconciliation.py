"""Test reconciled forecasts against a dense least-squares solution."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.plans.forecasts import reconciled_forecast
from shelfcast.plans.inputs_sql import BASELINE_FORECASTS, DEMAND_PANEL, UNITS_IN_ORDER
from shelfcast.sources.workspace import Workspace
from tests.support import connect_duckdb, create_df, settings, collect_sorted

BASE_FORECAST_SCHEMA = "level string, member string, step int, base_prediction double"
MEMBERSHIPS = f"""{DEMAND_PANEL},
labels AS (
    SELECT retailer_id, object_id, retailer_id || '/' || object_id AS series,
           coalesce(max(category), '(none)') AS category,
           coalesce(max(sales_region), '(none)') AS region
    FROM panel GROUP BY 1, 2
),
memberships AS (
    SELECT retailer_id, object_id, series,
           unnest(['total', 'retailer', 'object', 'series', 'category', 'region']) AS level,
           unnest(['all', retailer_id::TEXT, object_id::TEXT, series, category, region]) AS member
    FROM labels
)"""
BASE_FORECASTS = f"""
WITH {MEMBERSHIPS},
sums AS (
    SELECT level, member, date, sum(units_sold) AS units_sold
    FROM panel JOIN memberships USING (retailer_id, object_id) GROUP BY ALL
),
histories AS (
    SELECT level, member, {UNITS_IN_ORDER} AS ys, 52 AS season, 13 AS horizon
    FROM sums GROUP BY 1, 2
), {BASELINE_FORECASTS}
SELECT level, member, model_name, step, coalesce(prediction, 0) AS stated FROM forecasts"""


def test_reconciled_forecast_matches_least_squares_and_is_coherent(
    spark, dirty_dir, tmp_path
):
    actual = reconciled_forecast(spark, dirty_dir, str(tmp_path)).toPandas()
    assert Workspace(spark, str(tmp_path)).read("forecasts/reconciled").count() == len(
        actual
    )
    conn = connect_duckdb(dirty_dir)
    merged = actual.merge(conn.sql(BASE_FORECASTS).df(), how="outer")
    np.testing.assert_allclose(merged.base_prediction, merged.stated, equal_nan=False)

    memberships = conn.sql(f"WITH {MEMBERSHIPS} FROM memberships").df()
    summing_matrix = pd.crosstab(
        [memberships.level, memberships.member], memberships.series
    )
    for _, group in actual.groupby(["model_name", "step"]):
        group = group.set_index(["level", "member"]).loc[summing_matrix.index]
        scale = 1 / np.sqrt(group.base_prediction.abs().clip(lower=1))
        bottom_level = np.linalg.lstsq(
            summing_matrix.mul(scale, axis=0), scale * group.base_prediction
        )[0]
        np.testing.assert_allclose(
            group.prediction, summing_matrix @ bottom_level, rtol=0, atol=1e-3
        )
        np.testing.assert_allclose(
            group.prediction, summing_matrix @ group.prediction["series"], atol=1e-8
        )
        assert (group.n_series == summing_matrix.sum(axis=1)).all()


@pytest.fixture
def two_shops(spark):
    memberships = [("a", "north", "all"), ("b", "north", "all"), ("c", "south", "all")]
    members = [
        *(("series", name) for name in "abc"),
        ("shop", "north"),
        ("shop", "south"),
    ]
    predictions_by_step = {1: [1, 3, 4, 4, 4, 8], 2: [None, 0, 0, 1, 1, 0]}
    base_rows = [
        (*member, step, value and float(value))
        for step, values in predictions_by_step.items()
        for member, value in zip([*members, ("total", "all")], values)
    ]
    schema = "series string, shop string, total string"
    return create_df(spark, BASE_FORECAST_SCHEMA, base_rows), create_df(
        spark, schema, memberships
    )


def test_reconciled_forecast_rejects_unknown_levels(spark, small_dir):
    with pytest.raises(ValueError, match="levels must be among"):
        reconciled_forecast(spark, small_dir, levels=["planet"])
