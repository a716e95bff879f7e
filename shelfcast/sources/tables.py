"""The input tables and their declared schemas. All columns are nullable."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``, compared case-insensitively."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in actual_columns]
    if missing:
        raise SchemaMismatchError(
            f"{source} lacks the declared columns {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet``, with its schema as a DDL string."""

    name: str
    ddl: str

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self.schema.names

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, validating their names and types."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        require_columns(df, expected_types, self.name)
        df = df.select(*expected_types)
        mismatches = [
            f"{name} is {actual_type} instead of {expected_types[name]}"
            for name, actual_type in df.dtypes
            if actual_type != expected_types[name]
        ]
        if mismatches:
            raise SchemaMismatchError(f"in {self.name}, {'; '.join(mismatches)}")
        return df

    def path(self, data_dir: str) -> str:
        """Return the path of the table's file or directory in ``data_dir``."""
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` and validate it against the declared schema."""
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream. Its directory must exist, but may be empty."""
        try:
            self.read(spark, data_dir)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory; a glob pattern also accepts a single file.
        return reader.parquet(posixpath.join(data_dir, f"{{{self.name}.parquet}}"))


PRODUCT_FEED = Table(
    "product_feed",
    """sale_date date, store bigint, city string, state string, open_closed_code string,
    upc string, sku string, p_sku string, description string, class_nbr bigint, class_desc string,
    department_nbr bigint, department_desc string, trans_ct bigint, qty_sold decimal(38,0),
    net_sales decimal(38,2)""",
)
TRANSACTION_FEED = Table(
    "transaction_feed",
    """transactiondate bigint, transactionkey string, poscardnumber string, storenumber bigint,
    upcnumber bigint, itemnumber string, itemtotalsalespriceamount decimal(38,5),
    itemquantity decimal(38,0), totalnetpriceamount decimal(38,5), filename string,
    filedate bigint, rownumber bigint""",
)
CATEGORY_FEED = Table(
    "category_feed",
    """sale_date date, store bigint, category string, cat_qty_sold decimal(38,0),
    cat_net_sales decimal(38,5)""",
)
PRODUCT_CSV_LINES = Table(
    "product_csv_lines", "file_name string, line_no bigint, line_text string"
)
WEEKLY_DEMAND = Table(
    "weekly_demand",
    """retailer_id bigint, object_id bigint, week_date date, category string, brand string,
    sales_region string, channel string, units_sold bigint, revenue decimal(18,2),
    margin decimal(18,2), price decimal(18,2), promo_flag int, inventory bigint, load_date date""",
)
PLANNER_FORECASTS = Table(
    "planner_forecasts",
    """retailer_id bigint, object_id bigint, week_date date, model_name string, origin_date date,
    prediction double""",
)
HOLIDAY_CALENDAR = Table(
    "holiday_calendar",
    "event_name string, sales_region string, start_date date, end_date date",
)
ECONOMIC_SIGNALS = Table(
    "economic_signals",
    """sales_region string, signal_name string, month_date date, published_date date,
    reading decimal(12,2)""",
)
