"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.session import build_session
from tests.hostile_data import write_edge_case_tables
from tests.support import TABLES, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, small_dir) -> str:
    """The smallest sample dataset with synthetic duplicate rows and random nulls injected."""
    output_dir = tmp_path_factory.mktemp("dirty")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        if name != "product_csv_lines":
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
            columns_with_nulls = [
                pc.if_else(rng.random(len(table)) < 0.02, None, c)
                for c in table.columns
            ]
            table = pa.table(columns_with_nulls, table.column_names).take(
                rng.permutation(len(table))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def recent_dir(tmp_path_factory, dirty_dir) -> str:
    """The last nine months of the dirty sample plus its null-date rows, for multi-run tests."""
    output_dir = tmp_path_factory.mktemp("recent")
    start_date = date(2024, 4, 1)
    cutoffs = {
        "sale_date": start_date,
        "week_date": start_date,
        "transactiondate": 20240401,
    }
    for name in TABLES:
        table = pq.read_table(Path(dirty_dir, f"{name}.parquet"))
        for column in cutoffs.keys() & table.column_names:
            table = table.filter(
                pc.field(column).is_null() | (pc.field(column) >= cutoffs[column])
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, small_dir) -> str:
    output_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(small_dir, output_dir, seed=1)
    return str(output_dir)
