"""Loading and itinerary dashboard queries over the stage, funnel and journey job outputs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import is_problem_state, stage_scan_type
from holdall.functions.times import timestamp_lit
from holdall.operators import progress
from holdall.operators.funnel import UPCOMING
from holdall.operators.keyed import latest_per_key


@dataclass(frozen=True)
class JourneyBoards:
    """Dashboard queries over funnel history (`snapshots`) and deduplicated `scans` (first delivery).

    The other DataFrames contain the current row for each bag, flight or itinerary.
    """

    bags: DataFrame
    funnels: DataFrame
    journeys: DataFrame
    assignments: DataFrame
    snapshots: DataFrame
    scans: DataFrame

    def upcoming_flights(
        self, as_of: datetime, lookahead: timedelta = UPCOMING
    ) -> DataFrame:
        """Return flights departing within `lookahead`, ordered by missing bags descending."""
        is_upcoming = F.col("dep_time").between(
            timestamp_lit(as_of), timestamp_lit(as_of + lookahead)
        )
        columns = [
            "flight_id",
            "dep_time",
            "expected_bags",
            "loaded",
            "loaded_pct",
            "missing",
        ]
        sort_order = [
            F.desc_nulls_last("missing"),
            F.asc_nulls_last("loaded_pct"),
            "flight_id",
        ]
        return self.funnels.filter(is_upcoming).select(*columns).orderBy(*sort_order)

    def load_curve(self, flight_id: str) -> DataFrame:
        """Return a flight's loading progress at each snapshot time."""
        flight_snapshots = self.snapshots.filter(F.col("flight_id") == flight_id)
        latest = latest_per_key(flight_snapshots, ["snapshot_time"], ["snapshot_no"])
        return latest.select("snapshot_time", "loaded", "loaded_pct").orderBy(
            "snapshot_time"
        )

    def funnel(self, flight_id: str) -> DataFrame:
        """Return a flight's latest count of bags at or past each stage."""
        latest = self.funnels.filter(F.col("flight_id") == flight_id)
        return latest.drop("snapshot_no", "snapshot_date")

    def missing_bags(self, flight_id: str) -> DataFrame:
        """Return a flight's assigned bags that are not yet loaded, with their progress so far."""
        missing = progress.missing_bags(self.scans, self.assignments)
        return (
            missing.filter(F.col("flight_id") == flight_id)
            .drop("flight_id")
            .orderBy("bag_id")
        )

    def troubled_itineraries(self, limit: int = 100) -> DataFrame:
        """Return itineraries that are at risk, delayed or in exception, latest update first."""
        flagged = self.journeys.filter(is_problem_state() & (F.col("bags_total") > 0))
        columns = [
            "itinerary_id",
            "customer_id",
            "journey_state",
            "bags_total",
            "evaluated_at",
        ]
        return (
            flagged.select(*columns)
            .orderBy(F.desc("evaluated_at"), "itinerary_id")
            .limit(limit)
        )

    def itinerary_bags(self, itinerary_id: str) -> DataFrame:
        """Return an itinerary's bags and their stages, flagging any that lag behind the others."""
        furthest_scans = self.bags.withColumns(
            {
                "event_type": stage_scan_type("stage_rank"),
                "event_time": F.col("last_event_time"),
            }
        )
        assigned = self.assignments.filter(F.col("itinerary_id") == itinerary_id)
        bags = progress.itinerary_bags(
            furthest_scans.join(assigned, "bag_id", "left_semi"), assigned
        )
        return bags.drop("itinerary_id").orderBy("bag_id")
