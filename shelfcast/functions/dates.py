"""Calendar features and date parsers that return null for invalid input instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_column

HOLIDAY_MONTHS = (11, 12)
CALENDAR_PARTS = (
    "year",
    "quarter",
    "month",
    "week",
    "day_of_year",
    "week_index",
    "is_q4",
    "is_holiday_season",
)


def parse_int_date(column: Column | str) -> Column:
    """Parse a yyyyMMdd integer, returning null unless it is a valid eight-digit date."""
    number = as_column(column)
    parts = (
        part.cast("int")
        for part in (number / 10_000, number % 10_000 / 100, number % 100)
    )
    timestamp = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0))
    return F.when(number.between(10_000_000, 99_999_999), timestamp.cast("date"))


def parse_iso_date(column: Column | str) -> Column:
    """Parse a string in strict yyyy-MM-dd format, returning null unless it is a valid date."""
    text = as_column(column)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def format_int_date(date: Column | str) -> Column:
    """Format a date as a yyyyMMdd integer."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def calendar_parts(date: Column | str, origin: Column) -> dict[str, Column]:
    """Return an expression for each column in ``CALENDAR_PARTS``.

    ``week`` is the ISO week while ``year`` is the calendar year, and ``week_index`` counts whole
    weeks since ``origin``.
    """
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "week": F.weekofyear(date),
        "day_of_year": F.dayofyear(date),
        "week_index": F.floor(F.datediff(date, origin) / 7).cast("int"),
        "is_q4": (F.quarter(date) == 4).cast("int"),
        "is_holiday_season": F.month(date).isin(*HOLIDAY_MONTHS).cast("int"),
    }
