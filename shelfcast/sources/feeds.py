"""Retailer feed definitions, their column mappings, and their union into one sales table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_int_date
from shelfcast.operators.reshape import union_all
from shelfcast.sources.tables import (
    CATEGORY_FEED,
    PRODUCT_FEED,
    TRANSACTION_FEED,
    Table,
    require_columns,
)

# The unified schema. Feeds are cast to these types before the union, because implicit type
# coercion would turn product codes into numbers and lose decimal places in monetary amounts.
UNIFIED_COLUMNS = {
    "date": "date",
    "retailer": "string",
    "store": "bigint",
    "product": "string",
    "qty_sold": "double",
    "net_sales": "decimal(38,5)",
    "category": "string",
    "department": "string",
    "city": "string",
    "state": "string",
}


@dataclass(frozen=True)
class Feed:
    """A retailer's source table and its mapping to the unified schema.

    ``roles`` maps unified column names to source column names. ``key`` lists the source columns
    expected to uniquely identify a row. ``other_product_keys`` are alternate product identifiers.
    """

    retailer: str
    table: Table
    roles: Mapping[str, str]
    key: tuple[str, ...]
    other_product_keys: tuple[str, ...] = ()
    date_is_number: bool = False

    @property
    def columns(self) -> list[str]:
        """The source column names: mapped columns, alternate product keys, then the rest."""
        ordered_columns = (
            *self.roles.values(),
            *self.other_product_keys,
            *self.table.columns,
        )
        return list(dict.fromkeys(ordered_columns))

    def column(self, role: str) -> Column:
        """Return the expression for the unified column ``role``, or null if it is unmapped."""
        if role == "retailer":
            value = F.lit(self.retailer)
        elif role not in self.roles:
            value = F.lit(None)
        elif role == "date" and self.date_is_number:
            value = parse_int_date(self.roles[role])
        else:
            value = F.col(self.roles[role])
        return value.cast(UNIFIED_COLUMNS[role])

    @property
    def item(self) -> Column:
        """The product column, or the category column if the feed has no products."""
        return self.column("product" if "product" in self.roles else "category")


DG = Feed(
    retailer="DG",
    table=PRODUCT_FEED,
    roles={
        "date": "sale_date",
        "store": "store",
        "product": "upc",
        "qty_sold": "qty_sold",
        "net_sales": "net_sales",
        "department": "department_desc",
        "city": "city",
        "state": "state",
    },
    key=("sale_date", "store", "upc"),
    other_product_keys=("sku", "p_sku"),
)
SF = Feed(
    retailer="SF",
    table=TRANSACTION_FEED,
    roles={
        "date": "transactiondate",
        "store": "storenumber",
        "product": "upcnumber",
        "qty_sold": "itemquantity",
        "net_sales": "totalnetpriceamount",
    },
    key=("transactionkey",),
    other_product_keys=("itemnumber",),
    date_is_number=True,
)
WG = Feed(
    retailer="WG",
    table=CATEGORY_FEED,
    roles={
        "date": "sale_date",
        "store": "store",
        "category": "category",
        "qty_sold": "cat_qty_sold",
        "net_sales": "cat_net_sales",
    },
    key=("sale_date", "store", "category"),
)
FEEDS = (DG, SF, WG)


def standardize_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename and cast a feed's mapped columns to the unified schema, passing the others through."""
    declared_columns = feed.columns
    require_columns(df, declared_columns, feed.table.name)
    mapped_roles = [
        role for role in UNIFIED_COLUMNS if role == "retailer" or role in feed.roles
    ]
    known_columns = {name.lower() for name in (*mapped_roles, *declared_columns)}
    extra_columns = [
        name for name in declared_columns if name not in feed.roles.values()
    ]
    extra_columns += [name for name in df.columns if name.lower() not in known_columns]
    return df.select(
        *(feed.column(role).alias(role) for role in mapped_roles), *extra_columns
    )


def to_unified_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Project a feed's batch or streaming DataFrame onto the unified schema."""
    require_columns(df, feed.roles.values(), feed.table.name)
    return df.select(*(feed.column(role).alias(role) for role in UNIFIED_COLUMNS))


def read_unified(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Read ``feeds`` and union them into one sales table with the unified schema."""
    return union_all(
        to_unified_schema(feed.table.read(spark, data_dir), feed) for feed in feeds
    )
