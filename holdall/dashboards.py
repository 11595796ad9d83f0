"""Dashboard queries over the serving tables, filterable by bag, flight or passenger.

Filter values are passed as column literals, never interpolated into SQL, and the predicates are
pushed down to the Parquet scan.
"""

from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import timestamp_lit
from holdall.operators import fleet, panels, serving
from holdall.operators.kpis import MONITOR_LOOKBACK
from holdall.vocabulary import CRITICAL, WARN


@dataclass(frozen=True)
class Selection:
    """Flight and passenger dashboard panels, computed over the selected bags."""

    bags: DataFrame
    events: DataFrame
    itinerary_status: DataFrame

    def total_bags(self) -> DataFrame:
        """Return the total number of bags."""
        return panels.bag_summary(self.bags).select("total_bags")

    def on_plane_pct(self) -> DataFrame:
        """Return the percentage of bags on the plane, or null if there are no bags."""
        return panels.bag_summary(self.bags).select("pct_on_plane")

    def carousel_pct(self) -> DataFrame:
        """Return the percentage of bags on the carousel, or null if there are no bags."""
        return panels.bag_summary(self.bags).select("pct_on_carousel")

    def stage_mix(self) -> DataFrame:
        """Return a single row with the bag count for each stage, including zeros."""
        return panels.bag_summary(self.bags).drop(
            "total_bags", "pct_on_plane", "pct_on_carousel"
        )

    def stage_totals(self) -> DataFrame:
        """Return the bag count for each non-empty stage, highest first."""
        return _order_by_row_no(panels.stage_totals(self.bags))

    def flights(self) -> DataFrame:
        """Return the flight IDs from the bags' latest scans."""
        return panels.flight_ids(self.bags).orderBy("flight_id")

    def latest_bags(self, limit: int = 300) -> DataFrame:
        """Return the most recently scanned bags."""
        recent_bags = _order_by_row_no(panels.most_recent_bags(self.bags, limit=limit))
        return recent_bags.select(
            "bag_id", "flight_id", "stage", "airport", "event_type", "event_time"
        )

    def itineraries(self, limit: int = 50) -> DataFrame:
        """Return the most recent disrupted itineraries for the selected bags."""
        return _order_by_row_no(
            panels.disrupted_itineraries(self.bags, self.itinerary_status, limit=limit)
        )

    def scans_per_minute(self, start: datetime, end: datetime) -> DataFrame:
        """Count scans per minute within a time range."""
        return panels.scans_per_minute(self.events, start, end).orderBy("minute_start")


@dataclass(frozen=True)
class Dashboards:
    """Queries over the five serving tables. Use `open_dashboards` to read them from storage."""

    bag_events: DataFrame
    bag_latest: DataFrame
    flight_kpis: DataFrame
    alerts: DataFrame
    itinerary_status: DataFrame

    @classmethod
    def from_scans(cls, scans: DataFrame) -> Self:
        """Build dashboards directly from decoded scans, without running a streaming job."""
        return cls(
            serving.build_bag_events(scans),
            serving.build_bag_latest(scans),
            serving.build_flight_kpis(scans),
            serving.build_alerts(scans),
            serving.build_itinerary_status(scans),
        )

    def create_views(self) -> None:
        """Register each serving table as a temporary view of the same name."""
        for table in fields(self):
            getattr(self, table.name).createOrReplaceTempView(table.name)

    def bag_ids(self) -> DataFrame:
        """Return the first bag IDs for the bag selector."""
        return panels.bag_ids(self.bag_latest)

    def flight_ids(self) -> DataFrame:
        """Return the flight IDs for the flight selector."""
        return self._select().flights()

    def passenger_ids(self) -> DataFrame:
        """Return the first passenger IDs for the passenger selector."""
        return panels.passenger_ids(self.bag_latest)

    def flight(self, flight_id: str) -> Selection:
        """Return panels for the bags whose latest scan is for the given flight."""
        return self._select(flight_id=flight_id)

    def passenger(self, customer_id: str, flight_id: str | None = None) -> Selection:
        """Return panels for a passenger's bags, optionally filtered to one flight."""
        flight_filter = {} if flight_id is None else {"flight_id": flight_id}
        return self._select(customer_id=customer_id, **flight_filter)

    def bag_state(self, bag_id: str) -> DataFrame:
        """Return the latest scan for a bag."""
        return self._select(bag_id=bag_id).bags.drop(
            "customer_id", "leg_index", "updated_at"
        )

    def bag_itinerary(self, bag_id: str) -> DataFrame:
        """Return the status of a bag's itinerary if it is disrupted."""
        return self._select(bag_id=bag_id).itineraries()

    def bag_history(self, bag_id: str, limit: int = 200) -> DataFrame:
        """Return a bag's earliest scans in event-time order."""
        order_cols = ["event_time", "ingest_time", "event_type", "scan_point_id"]
        history = panels.bag_history(
            self._select(bag_id=bag_id).events, order_cols, limit
        )
        return _order_by_row_no(history).drop("bag_id")

    def fleet_headline(self, as_of: datetime) -> DataFrame:
        """Count the active, under-loaded and under-delivered flights."""
        return fleet.coverage_summary(fleet.active_coverage(self.bag_latest, as_of))

    def fleet_pre_departure(self, as_of: datetime) -> DataFrame:
        """Return flights that still have bags to load, worst first."""
        return _order_by_row_no(
            fleet.pre_departure_flights(fleet.active_coverage(self.bag_latest, as_of))
        )

    def fleet_in_flight(self, as_of: datetime) -> DataFrame:
        """Return flights with bags on board and none delivered, least loaded first."""
        return _order_by_row_no(
            fleet.in_flight_coverage(fleet.active_coverage(self.bag_latest, as_of))
        )

    def fleet_arrived(self, as_of: datetime) -> DataFrame:
        """Return flights that have started bag delivery, least delivered first."""
        return _order_by_row_no(
            fleet.arrived(fleet.active_coverage(self.bag_latest, as_of))
        )

    def windows_by_missing(self) -> DataFrame:
        """Return the flight KPI windows with the most non-load scans."""
        return _order_by_row_no(panels.windows_by_missing(self.flight_kpis))

    def latest_bags(self, limit: int = 50) -> DataFrame:
        """Return the most recently scanned bags across all flights."""
        return self._select().latest_bags(limit).drop("stage")

    def itineraries_at_risk(self) -> DataFrame:
        """Return the itineraries most recently in an at-risk, delayed or exception state."""
        return _order_by_row_no(panels.itineraries_at_risk(self.itinerary_status))

    def alert_log(self) -> DataFrame:
        """Return the latest alerts with their payloads."""
        return _order_by_row_no(panels.alert_log(self.alerts))

    def monitor_critical(self, as_of: datetime) -> DataFrame:
        """Count the critical alerts raised in the last two minutes."""
        return self._recent_alerts(CRITICAL, as_of)

    def monitor_warn(self, as_of: datetime) -> DataFrame:
        """Count the warning alerts raised in the last two minutes."""
        return self._recent_alerts(WARN, as_of)

    def monitor_freshness(self, as_of: datetime) -> DataFrame:
        """Return the maximum freshness lag of recently updated windows, or 0 if there are none."""
        recent = _filter_recent(self.flight_kpis, "updated_at", as_of)
        return recent.agg(
            F.zeroifnull(F.max("freshness_sec")).alias("max_freshness_sec")
        )

    def _recent_alerts(self, severity: str, as_of: datetime) -> DataFrame:
        recent = _filter_recent(self.alerts, "created_at", as_of)
        return recent.filter(F.col("severity") == severity).agg(
            F.count("*").alias("alerts")
        )

    def _select(self, **ids: str) -> Selection:
        bags, events = self.bag_latest, self.bag_events
        for name, value in ids.items():
            bags = bags.filter(F.col(name) == value)
            events = events.filter(F.col(name) == value)
        return Selection(bags, events, self.itinerary_status)


def _order_by_row_no(df: DataFrame) -> DataFrame:
    return df.orderBy("row_no").drop("row_no")


def _filter_recent(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    lookback: timedelta = MONITOR_LOOKBACK,
) -> DataFrame:
    return df.filter(
        (F.col(time_col) > timestamp_lit(as_of - lookback))
        & (F.col(time_col) <= timestamp_lit(as_of))
    )
