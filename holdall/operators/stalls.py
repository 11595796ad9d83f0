"""Detect bags that stall (stop being scanned) in the sorting system.

Time is bucketed into slots as long as the inactivity threshold. A stall cannot fit within a slot,
so only each slot's first timestamp and last scan are needed. This caps even the busiest tag at 48
rows per day, and late scans can update the aggregate in any order.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import floor_time, timestamp_lit, shift_time
from holdall.operators.handling import SORTING_TYPES
from holdall.operators.keyed import key_hash
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans

INACTIVITY_THRESHOLD = timedelta(minutes=30)


def activity_slots(
    scans: DataFrame, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Return each bag's first timestamp and last scan per slot. Also supports streaming in update mode."""
    slot = floor_time("event_time", threshold)
    last_scan = F.max(F.struct(*SCAN_ORDER, "event_type", "scan_point_id")).alias(
        "last"
    )
    keys = [key_hash(["bag_id", slot]), "bag_id", slot.alias("slot")]
    grouped = filter_valid_scans(scans, "bag_id").groupBy(*keys)
    return grouped.agg(F.min("event_time").alias("first_time"), last_scan).select(
        "bag_id",
        "slot",
        "first_time",
        F.col("last.event_time").alias("last_time"),
        "last.event_type",
        "last.scan_point_id",
    )


def detect_stalls(
    slots: DataFrame, as_of: datetime, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Find sorting scans followed by a gap over `threshold`; `resumed_at` is null for ongoing stalls."""
    next_scan_time = F.lead("first_time").over(
        Window.partitionBy("bag_id").orderBy("slot")
    )
    exceeds_threshold = F.coalesce("resumed_at", timestamp_lit(as_of)) > shift_time(
        "stalled_at", threshold
    )
    return slots.select(
        "bag_id",
        F.col("last_time").alias("stalled_at"),
        "event_type",
        "scan_point_id",
        next_scan_time.alias("resumed_at"),
    ).filter(has_event_type(*SORTING_TYPES) & exceeds_threshold)
