"""Loading and delivery progress per flight, based on each bag's latest scan.

The pre-departure, in-flight and arrived lists are intentionally not mutually exclusive.
An offloaded bag counts toward neither `bags_on_plane` nor `bags_on_tray`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import timestamp_lit
from holdall.functions.values import safe_ratio, percent
from holdall.operators.keyed import top_n_rows
from holdall.vocabulary import CAROUSEL_ARRIVED, LOADED

LOOKBACK = timedelta(days=7)
TARGET_SHARE = 0.9


def flight_coverage(bag_latest: DataFrame) -> DataFrame:
    return bag_latest.groupBy("flight_id").agg(
        F.count("*").alias("bags_total"),
        F.count_if(has_event_type(LOADED)).alias("bags_on_plane"),
        F.count_if(has_event_type(CAROUSEL_ARRIVED)).alias("bags_on_tray"),
        F.max("event_time").alias("last_event_time"),
    )


def is_active(as_of: datetime, lookback: timedelta = LOOKBACK) -> Column:
    return F.col("last_event_time") >= timestamp_lit(as_of - lookback)


def active_coverage(
    bag_latest: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    return flight_coverage(bag_latest).filter(is_active(as_of, lookback))


def coverage_summary(
    coverage: DataFrame, target_share: float = TARGET_SHARE
) -> DataFrame:
    """Count all flights and those whose loaded or delivered share is below `target_share`."""
    under_loaded = _is_in_flight() & (
        safe_ratio("bags_on_plane", "bags_total") < target_share
    )
    under_delivered = _has_arrived() & (
        safe_ratio("bags_on_tray", "bags_total") < target_share
    )
    return coverage.agg(
        F.count("*").alias("active_flights"),
        F.count_if(under_loaded).alias("under_loaded"),
        F.count_if(under_delivered).alias("under_delivered"),
    )


def pre_departure_flights(coverage: DataFrame, limit: int = 100) -> DataFrame:
    """Return flights that still have bags to load, lowest loaded percentage first."""
    pending = coverage.filter(
        ~_has_arrived() & (F.col("bags_on_plane") < F.col("bags_total"))
    )
    return _lowest_coverage_flights(
        pending, "bags_on_plane", "pct_on_plane", limit, "bags_on_tray"
    )


def in_flight_coverage(coverage: DataFrame, limit: int = 100) -> DataFrame:
    """Return flights with bags loaded and none delivered, lowest loaded percentage first."""
    return _lowest_coverage_flights(
        coverage.filter(_is_in_flight()), "bags_on_plane", "pct_on_plane", limit
    )


def arrived(coverage: DataFrame, limit: int = 100) -> DataFrame:
    """Return flights that have begun bag delivery, lowest delivered percentage first."""
    return _lowest_coverage_flights(
        coverage.filter(_has_arrived()),
        "bags_on_tray",
        "pct_on_tray",
        limit,
        "bags_on_plane",
    )


def _has_arrived() -> Column:
    return F.col("bags_on_tray") > 0


def _is_in_flight() -> Column:
    return ~_has_arrived() & (F.col("bags_on_plane") > 0)


def _lowest_coverage_flights(
    flights: DataFrame, count_col: str, pct_col: str, limit: int, *extra_cols: str
) -> DataFrame:
    report = flights.select(
        "flight_id",
        "bags_total",
        count_col,
        percent(count_col, "bags_total").alias(pct_col),
        *extra_cols
    )
    return top_n_rows(report, [pct_col, "flight_id"], limit)
