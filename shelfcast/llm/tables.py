"""Input table schemas for the corpus jobs. All columns are nullable."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import Table, require_columns

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id string, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's declared columns to their schema types and drop all other columns."""
    require_columns(df, table.columns, table.name)
    return df.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema)
    )


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and cast it to its declared schema."""
    return cast_to_schema(
        spark.read.parquet(posixpath.join(data_dir, f"{table.name}.parquet")), table
    )
