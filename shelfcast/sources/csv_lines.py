"""Strict parsing and type validation of raw CSV lines.

Spark's CSV reader is lenient: it closes unterminated quotes, rounds excess decimal places and
drops thousands separators. For sales data, malformed lines must be quarantined instead, so the
format of each line and field is validated with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from shelfcast.functions.dates import parse_iso_date
from shelfcast.functions.numeric import all_of

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. Possessive
# quantifiers prevent backtracking, keeping match time linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _strict_cast(raw_value: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null unless it matches that type's exact format."""
    if isinstance(data_type, StringType):
        return raw_value
    if isinstance(data_type, DateType):
        return parse_iso_date(raw_value)
    if isinstance(data_type, (IntegralType, DecimalType)):
        scale = getattr(data_type, "scale", 0)
        fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
        return F.when(
            raw_value.rlike(rf"\A-?[0-9]++{fraction_pattern}\z"),
            raw_value.try_cast(data_type),
        )
    raise TypeError(f"CSV fields of type {data_type.simpleString()} are not supported")


def parse_csv_lines(
    lines: DataFrame, schema: StructType, text_col: str = "line_text"
) -> DataFrame:
    """Parse CSV lines into the columns of ``schema`` and add an ``is_valid`` flag.

    A line is valid if it has one well-formed field per column and every non-empty field casts to
    its column's type. All parsed columns are null on an invalid line. Whitespace is not trimmed,
    and empty fields become null.
    """
    line, fields = F.col(text_col), F.col("_fields")
    # Extract fields from the start of the line, stopping at the first malformed one.
    leading_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    is_well_formed = (F.size(fields) == len(schema)) & (
        F.array_join(fields, ",") == line
    )
    raw_values = {name: fields[index] for index, name in enumerate(schema.names)}
    all_casts_valid = all_of(
        raw_values[name].isNull() | F.isnotnull(name) for name in schema.names
    )
    return (
        lines.withColumn("_fields", leading_fields)
        .withColumn("_fields", F.when(is_well_formed, F.transform(fields, _unquote)))
        .withColumns(
            {
                field.name: _strict_cast(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("is_valid", F.isnotnull("_fields") & all_casts_valid)
        .select(
            *lines.columns,
            "is_valid",
            *(
                F.when(F.col("is_valid"), F.col(name)).alias(name)
                for name in schema.names
            ),
        )
    )
