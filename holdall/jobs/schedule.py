"""Build the flight schedule used by downstream jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.operators import departures
from holdall.sources.folders import materialize
from holdall.sources.schemas import SCHEDULE_SCHEMA
from holdall.sources.tables import Table

_SCHEMA = f"""
    {SCHEDULE_SCHEMA}, airline string, terminal string, gate string, aircraft_code string,
    route_class string, capacity int
"""


class NoFlightsError(ValueError):
    """Raised when the departure feed contains no valid flights."""


def prepare_schedule(
    pages: DataFrame,
    destinations: DataFrame,
    aircraft_types: DataFrame,
    output: str,
    start_date: date,
    days: int = departures.SCHEDULE_DAYS,
) -> DataFrame:
    """Build a schedule for `days` days from the departure feed and overwrite the existing one.

    No bags are assigned yet, so `expected_bags` is 0 until an `ExpectedBagsWriter` counts them.
    An unreadable feed raises `NoFlightsError` and leaves the existing schedule unchanged.
    """
    flights = departures.flatten_feed(pages).filter(F.isnull("reject_reason"))
    flights = materialize(
        flights.drop("page_id", "item_no", "reject_reason"), "departures"
    )
    if flights.isEmpty():
        raise NoFlightsError(
            "No flight could be read from the departure feed: every page is broken or empty, "
            "or its items lack a number, a destination or a departure time."
        )
    flights = departures.impute_arrival(
        departures.classify_routes(flights, destinations)
    )
    flights = departures.with_capacity(flights, aircraft_types)
    schedule = departures.with_bag_cutoff(
        departures.build_rolling_schedule(flights, start_date, days)
    )
    table = get_schedule_table(pages.sparkSession, output)
    table.replace(schedule.withColumn("expected_bags", F.lit(0)))
    return table.read()


def get_schedule_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/schedule", _SCHEMA, sort_by=["dep_time"])
