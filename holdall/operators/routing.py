"""Routing data: flight schedules and the legs each bag is booked on.

Both arrive as versioned change logs. Legs stay in their array for as long as possible, because
array operations on one bag's few legs need no shuffle.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.times import timestamp_lit, whole_units_between
from holdall.functions.values import is_non_empty, integer_divide
from holdall.operators.keyed import skew_safe_join, latest_per_key, top_n_per_key
from holdall.operators.ordered import with_preceding_aggregates
from holdall.sources.folders import materialize

ACTIVE_BEHIND = timedelta(minutes=60)
ACTIVE_AHEAD = timedelta(minutes=180)

# Version IDs are unique, so a slice of the log holds at most this many rows per flight.
_VERSIONS_PER_SLICE = 16_384


def current_versions(changelog: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each key. A table without `version_id` is treated as current."""
    changelog = changelog.filter(is_non_empty(key))
    if "version_id" not in changelog.columns:
        return changelog
    return latest_per_key(changelog, [key], ["version_id"], keep_layout=True)


def first_versions(changelog: DataFrame, key: str) -> DataFrame:
    """Return the first published version of each key."""
    earliest = top_n_per_key(
        changelog.filter(is_non_empty(key)), [key], ["version_id"], 1, keep_layout=True
    )
    return earliest.drop("row_no")


def current_schedules(schedule_log: DataFrame) -> DataFrame:
    return current_versions(schedule_log, "flight_id")


def current_assignments(assignment_log: DataFrame) -> DataFrame:
    return current_versions(assignment_log, "bag_id")


def first_matching_leg(predicate: Callable[[Column], Column]) -> Column:
    """Return the leg with the lowest `leg_index` matching `predicate`, breaking ties by array order."""
    min_leg_index = F.array_min(F.filter("legs.leg_index", predicate))
    return F.get(
        "legs", (F.array_position("legs.leg_index", min_leg_index) - 1).cast("int")
    )


def assigned_flights(assignments: DataFrame) -> DataFrame:
    """Explode each assignment into one row per distinct `flight_id` in its legs."""
    flights = F.explode(F.array_distinct("legs.flight_id"))
    return assignments.withColumn("flight_id", flights).filter(
        is_non_empty("flight_id")
    )


def booked_connections(assignments: DataFrame) -> DataFrame:
    """Explode each assignment into one row per distinct connection between adjacent listed flights."""
    flights = F.col("legs.flight_id")

    def build_connection(flight: Column, index: Column) -> Column:
        next_flight = F.get(flights, index + 1)
        return F.struct(
            flight.alias("inbound_flight_id"), next_flight.alias("outbound_flight_id")
        )

    inbound = F.col("inbound_flight_id")
    outbound = F.col("outbound_flight_id")
    connections = assignments.select(
        "*", F.inline(F.array_distinct(F.transform(flights, build_connection)))
    )
    return connections.filter(
        is_non_empty(inbound) & is_non_empty(outbound) & (inbound != outbound)
    )


def with_assigned_bags(schedules: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each flight's count of booked legs (`assigned_bags`) and how many of them are transfers."""
    counts = (
        assignments.select(F.inline("legs"))
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("assigned_bags"),
            F.count_if(F.col("leg_index") > 0).alias("transfer_bags"),
        )
    )
    return schedules.join(counts, "flight_id", "left").fillna(
        0, ["assigned_bags", "transfer_bags"]
    )


def active_flights(
    schedules: DataFrame,
    as_of: datetime,
    lookback: timedelta = ACTIVE_BEHIND,
    lookahead: timedelta = ACTIVE_AHEAD,
    limit: int = 60,
) -> DataFrame:
    """Return each airport's earliest departures around `as_of`, falling back to its next ones.

    Both lists are prefixes of the airport's departures from the window start onward, so one pass
    covers both: the fallback applies exactly when the first departure is after the window end.
    """
    departure = F.col("dep_time")
    window_end = timestamp_lit(as_of + lookahead)
    candidates = schedules.filter(
        is_non_empty("airport_origin") & (departure >= timestamp_lit(as_of - lookback))
    )
    order_by = ["dep_time", "flight_id"]
    earliest = top_n_per_key(
        candidates, ["airport_origin"], order_by, limit, keep_layout=True
    )
    is_fallback = (
        F.min(departure).over(Window.partitionBy("airport_origin")) > window_end
    )
    return earliest.select(
        "airport_origin",
        "row_no",
        "flight_id",
        "dep_time",
        is_fallback.alias("is_fallback"),
    ).filter(F.col("is_fallback") | (departure <= window_end))


def schedule_periods(schedule_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per change to a flight's times or expected bags.

    Carriers republish unchanged schedules; those only increment a period's `publications`.
    """
    tracked_cols = ["dep_time", "arr_time", "bag_cutoff_time", "expected_bags"]
    versions = schedule_log.filter(is_non_empty("flight_id")).select(
        "flight_id",
        "version_id",
        "published_at",
        F.struct(*tracked_cols).alias("terms"),
    )
    window_args = (
        ["flight_id"],
        ["version_id"],
        integer_divide("version_id", _VERSIONS_PER_SLICE),
    )
    lag_aggs = {
        "before": (F.max, F.struct("version_id", "terms")),
        "place": (F.sum, F.lit(1)),
    }
    period_starts = with_preceding_aggregates(versions, *window_args, lag_aggs)
    is_change = ~F.col("terms").eqNullSafe(F.col("before.terms"))
    period_starts = materialize(period_starts.filter(is_change), "periods")

    lead_aggs = {"next": (F.min, F.struct("place", "published_at"))}
    periods = with_preceding_aggregates(
        period_starts, *window_args, lead_aggs, descending=True
    )
    return skew_safe_join(
        periods, versions.groupBy("flight_id").count(), "flight_id"
    ).select(
        "flight_id",
        "version_id",
        "terms.*",
        F.col("published_at").alias("valid_from"),
        F.col("next.published_at").alias("valid_to"),
        (F.coalesce("next.place", "count") - F.col("place")).alias("publications"),
        whole_units_between("before.terms.dep_time", "terms.dep_time").alias(
            "dep_shift_sec"
        ),
    )
