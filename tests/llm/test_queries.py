"""Tests for every corpus job on empty and all-null tables, and for the CLI."""

import pytest

from shelfcast import cli
from shelfcast.llm import queries
from shelfcast.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from tests.support import create_df


def write_null_rows(spark, data_dir, row_count):
    for table in (BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES):
        df = create_df(spark, table.ddl, [(None,) * len(table.columns)] * row_count)
        df.write.parquet(str(data_dir / f"{table.name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "only nulls"])
def bare_tables(request, spark, tmp_path_factory):
    return (
        write_null_rows(spark, tmp_path_factory.mktemp("bare"), request.param),
        request.param,
    )


@pytest.mark.parametrize("job", cli.discover_jobs([queries]).values())
def test_job_returns_one_row_per_input_row(spark, bare_tables, job):
    data_dir, row_count = bare_tables
    # Null vectors are excluded from search, and turns with a null ID form one conversation.
    expected = {
        queries.nearest_embeddings: 0,
        queries.conversation_repairs: min(row_count, 1),
    }
    assert len(job(spark, data_dir).collect()) == expected.get(job, row_count)


def test_cli_writes_job_result(spark, small_dir, tmp_path):
    dir_args = ["--data-dir", small_dir, "--output-dir", str(tmp_path)]
    cli.main(["nearest_embeddings", *dir_args, "--k", "1"], [queries])
    result = spark.read.parquet(str(tmp_path / "results" / "nearest_embeddings"))
    assert {row["rank"] for row in result.collect()} == {1}
