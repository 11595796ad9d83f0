"""Latest scan per bag and per itinerary. Works on batches and on streams in update mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import is_problem_state, state_after_scan
from holdall.operators.keyed import latest_per_key
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans


def scan_order_columns(scans: DataFrame) -> list[str]:
    """Return the scan sort columns.

    Decoded messages may have missing or duplicate event ids, so log position breaks remaining ties.
    """
    return [name for name in (*SCAN_ORDER, "message_id") if name in scans.columns]


def bag_latest(scans: DataFrame) -> DataFrame:
    """Return each bag's latest scan. Ordering is by time, so a bag can move back a stage."""
    return latest_per_key(
        filter_valid_scans(scans, "bag_id"), ["bag_id"], scan_order_columns(scans)
    )


def itinerary_latest(scans: DataFrame) -> DataFrame:
    """Return each itinerary's latest scan across all of its bags."""
    return latest_per_key(
        filter_valid_scans(scans, "itinerary_id"),
        ["itinerary_id"],
        scan_order_columns(scans),
    )


def itinerary_state(latest: DataFrame) -> DataFrame:
    """Derive each itinerary's journey state from its latest scan."""
    return latest.select(
        "itinerary_id",
        state_after_scan().alias("journey_state"),
        F.col("event_type").alias("last_event_type"),
        F.col("airport").alias("last_airport"),
        F.col("event_time").alias("last_event_time"),
        F.col("ingest_time").alias("updated_at"),
    )


def itinerary_notifications(states: DataFrame) -> DataFrame:
    """Return the itineraries in a problem state.

    This filter runs after the latest scan is selected, so recovered itineraries are excluded.
    """
    return states.filter(is_problem_state())
