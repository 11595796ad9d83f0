"""Airline baggage tracking on Spark: streaming jobs, serving tables, dashboards and analytics."""

__version__ = "0.1.0"
