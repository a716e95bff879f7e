"""Archive forecasts as issued so they can be evaluated once actual sales arrive.

Backtests use history that includes late corrections. Only an archive gives a point-in-time view.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.scoring import MODEL_COLUMN
from shelfcast.sources.stored_table import StoredTable
from shelfcast.spec import PanelSpec

RUN_DATE_COLUMN = "run_date"


class ForecastArchive(StoredTable):
    """Forecasts partitioned by run date. Each run is written atomically and is immutable."""

    @property
    def part(self) -> Column:
        return F.col(RUN_DATE_COLUMN).cast("string")

    @property
    def runs(self) -> list[datetime.date]:
        """The sorted dates of all runs with at least one archived forecast."""
        return [datetime.date.fromisoformat(partition) for partition in self.parts]

    def issue(self, run_date: datetime.date, forecasts: DataFrame) -> DataFrame:
        """Append a run's forecasts unless it is already archived, and return its stored rows."""
        if run_date not in self.runs:
            self.append(forecasts.select(F.lit(run_date).alias(RUN_DATE_COLUMN), "*"))
        return self.read([run_date.isoformat()])

    def with_outcomes(self, panel: DataFrame, spec: PanelSpec) -> DataFrame:
        """Return all forecasts with their ``revision`` and the panel's ``actual``, null if unknown.

        The revision is the change from the immediately preceding run's prediction for that period.
        """
        forecasts = self.read()
        run_dates = F.lit(self.runs).cast("array<date>")
        min_date, max_date = forecasts.agg(F.min(spec.date), F.max(spec.date)).first()
        actuals = panel.where(
            F.col(spec.date).between(F.lit(min_date), F.lit(max_date))
        )
        actuals = actuals.select(*spec.row_key, F.col(spec.target).alias("actual"))
        revision_window = Window.partitionBy(*spec.row_key, MODEL_COLUMN).orderBy(
            RUN_DATE_COLUMN
        )
        run_number = F.array_position(run_dates, F.col(RUN_DATE_COLUMN))
        is_consecutive = F.lag(run_number).over(revision_window) == run_number - 1
        revision = F.when(
            is_consecutive,
            F.col("prediction") - F.lag("prediction").over(revision_window),
        )
        return forecasts.join(actuals, spec.row_key, "left").select(
            *forecasts.columns, revision.alias("revision"), "actual"
        )
