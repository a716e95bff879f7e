"""Shared test helpers."""

from __future__ import annotations

import datetime
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.plans.inputs_sql import FILLED_PANEL
from shelfcast.sources.files import Folder
from shelfcast.spec import PanelSpec

TABLES = (
    "product_feed",
    "transaction_feed",
    "category_feed",
    "product_csv_lines",
    "weekly_demand",
    "planner_forecasts",
    "holiday_calendar",
    "economic_signals",
)
SPEC = PanelSpec(("series",), "y")
FIRST_MONDAY = datetime.date(2024, 1, 1)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def monday(week: int) -> datetime.date:
    return FIRST_MONDAY + datetime.timedelta(weeks=week)


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_weekly_panel(
    spark: SparkSession, series: Mapping[str, Sequence]
) -> DataFrame:
    """Create a panel for ``SPEC`` from lists of weekly values; ``...`` omits that week's row."""
    rows = [
        (name, monday(week), None if value is None else float(value))
        for name, values in series.items()
        for week, value in enumerate(values)
        if value is not ...
    ]
    return create_df(spark, "series string, date date, y double", rows)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: the column itself)."""
    return [row[name] for row in df.orderBy(*order_by or (name,)).collect()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by every column with nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its physical plan, including any changes made by AQE."""
    df.collect()
    return physical_plan(df)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by calling ``action``."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(table: str):
    """Inject and expect a failure after ``table``'s rows are written but before the commit."""
    original_publish = Folder.publish_json

    def publish_or_fail(folder, name, content):
        if folder.uri.endswith(table):
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, content)

    with mock.patch.object(Folder, "publish_json", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def load_weekly_values(data_dir: str) -> dict[tuple[int, int], np.ndarray]:
    """Load each series' units from its first value to the panel's last week, with NaN for gaps."""
    relation = connect_duckdb(data_dir).sql(
        f"WITH {FILLED_PANEL} SELECT retailer_id, object_id, list(units_sold ORDER BY date) "
        "FROM filled GROUP BY ALL"
    )
    series = {
        tuple(key): np.array(values, float)
        for *key, values in sorted(relation.fetchall())
    }
    return {
        key: units[np.isfinite(units).cumsum() > 0] for key, units in series.items()
    }


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-8,
            atol=1e-8,
            err_msg=name,
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())
