"""The output directory of a job.

Tables are named ``<area>/<table>``. The areas are ``processed``, ``forecasts``, ``diagnostics``,
``reports``, ``quarantine``, ``models``, ``exports`` and ``streams``.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.session import run_concurrently
from shelfcast.sources.key_rule import MergeRule
from shelfcast.sources.scratch import get_shared_dir
from shelfcast.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# RFC 4180 quoting without whitespace trimming, so that text round-trips exactly.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV isn't splittable, so each file must be small enough for a single task to read.
CSV_ROWS_PER_FILE = 1_000_000


class Workspace:
    """A job's output location. ``root`` defaults to a new directory under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or posixpath.join(
            get_shared_dir(spark), "shelfcast-runs", uuid.uuid4().hex
        )

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return posixpath.join(self.root, name)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table written by an earlier step."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, overwriting any existing data, and read it back."""
        path = self.path(name)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        log.info("wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write independent tables concurrently, given a mapping of table name to DataFrame."""
        return run_concurrently(
            self.spark, lambda name: self.write(tables[name], name), tables
        )

    def table(
        self, name: str, date: Column | str | None = None, rule: MergeRule | None = None
    ) -> StoredTable:
        """Open the incremental table ``name``, partitioned by the month of ``date`` or by key."""
        return StoredTable(self.spark, self.path(name), date, rule)

    def write_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` like ``write``, but as CSV with a header. Nulls become empty fields."""
        path = self.path(name)
        writer = df.write.mode("overwrite").option(
            "maxRecordsPerFile", CSV_ROWS_PER_FILE
        )
        writer.options(**CSV_DIALECT).csv(path)
        log.info("wrote %s", path)
        return self.spark.read.schema(df.schema).options(**CSV_DIALECT).csv(path)
