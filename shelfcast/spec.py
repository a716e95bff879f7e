"""Panel specification: series keys, date and target columns, and time grain.

A panel has at most one row per series and period, so the size of a series is bounded by its date
range regardless of the raw row count. This makes per-series windows and arrays safe to use.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_measure

MONDAY, SUNDAY = 0, 6
_FIRST_UNIX_MONDAY = 4


class Grain(ABC):
    """A time grain that maps dates to consecutively indexed periods, labelled by start date."""

    season_length: ClassVar[int]
    lags: ClassVar[tuple[int, ...]]

    @abstractmethod
    def index(self, date: Column | str) -> Column:
        """Return the index of the period containing ``date``."""

    @abstractmethod
    def start(self, index: Column) -> Column:
        """Return the first day of the period at ``index``."""

    def floor(self, date: Column | str) -> Column:
        """Truncate ``date`` to the first day of its period."""
        return self.start(self.index(date))

    def shift(self, date: Column | str, periods: Column | int) -> Column:
        """Return the first day of the period ``periods`` after the one containing ``date``."""
        return self.start(self.index(date) + periods)

    def last_day(self, date: Column | str) -> Column:
        """Return the last day of the period containing ``date``."""
        return F.date_sub(self.shift(date, 1), 1)

    def next_index(self, date: Column | str) -> Column:
        """Return the index of the first period that starts on or after ``date``."""
        return self.index(F.date_sub(date, 1)) + 1

    def periods_between(
        self, start_date: Column | str, end_date: Column | str
    ) -> Column:
        """Return the number of period starts in the inclusive range minus one, or -1 if none."""
        return F.when(F.datediff(end_date, start_date) < 0, -1).otherwise(
            self.index(end_date) - self.next_index(start_date)
        )


@dataclass(frozen=True)
class Daily(Grain):
    """Daily periods with weekly seasonality."""

    season_length = 7
    lags = (1, 2, 7, 14, 28)

    def index(self, date: Column | str) -> Column:
        return F.unix_date(date)

    def start(self, index: Column) -> Column:
        return F.date_from_unix_date(index)


@dataclass(frozen=True)
class Weekly(Grain):
    """Weeks that start on ``first_weekday``, from 0 for Monday to 6 for Sunday."""

    first_weekday: int = MONDAY
    season_length = 52
    lags = (1, 2, 4, 8, 12, 26, 52)

    def __post_init__(self) -> None:
        if not MONDAY <= self.first_weekday <= SUNDAY:
            raise ValueError(
                f"first_weekday must be from 0 to 6, got {self.first_weekday}"
            )

    def index(self, date: Column | str) -> Column:
        days = F.unix_date(date) - (_FIRST_UNIX_MONDAY + self.first_weekday)
        return F.floor(days / 7).cast("int")

    def start(self, index: Column) -> Column:
        return F.date_from_unix_date(
            index * 7 + (_FIRST_UNIX_MONDAY + self.first_weekday)
        )


@dataclass(frozen=True)
class Monthly(Grain):
    """Calendar months."""

    season_length = 12
    lags = (1, 2, 3, 6, 12)

    def index(self, date: Column | str) -> Column:
        return (F.year(date) - 1970) * 12 + F.month(date) - 1

    def start(self, index: Column) -> Column:
        return F.add_months(F.date_from_unix_date(F.lit(0)), index)

    def floor(self, date: Column | str) -> Column:
        return F.trunc(date, "month")


DAILY = Daily()
WEEKLY = Weekly()
MONTHLY = Monthly()


@dataclass(frozen=True)
class PanelSpec:
    """The column roles of a panel. With no ``keys``, the panel is a single series."""

    keys: tuple[str, ...]
    target: str
    date: str = "date"
    grain: Grain = WEEKLY

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a panel row."""
        return [*self.keys, self.date]

    @property
    def value(self) -> Column:
        """The target as a double, null where it is missing."""
        return as_measure(self.target)

    @property
    def period(self) -> Column:
        """The period index of each row."""
        return self.grain.index(self.date)

    @property
    def series(self) -> WindowSpec:
        """A window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def timeline(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by date."""
        return self.series.orderBy(self.date)
