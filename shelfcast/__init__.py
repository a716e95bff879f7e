"""Retail demand analytics and forecasting on Apache Spark."""

from shelfcast.spec import DAILY, MONTHLY, WEEKLY, Grain, PanelSpec, Weekly

__all__ = ["DAILY", "MONTHLY", "WEEKLY", "Grain", "PanelSpec", "Weekly"]
