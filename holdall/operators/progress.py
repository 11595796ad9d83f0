"""Forward-only state machine for bag stages: a bag may skip stages, but no scan moves it back.

Only the maximum matters, so the logic is expressed as aggregations. Map-side partial aggregation
reduces a hot key, such as a recirculating test tag, to a few rows per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.stages import position, stage_name, stage_rank, stage_scan_type
from holdall.functions.values import is_non_empty, integer_divide
from holdall.operators.keyed import KEY_HASH, skew_safe_join, key_hash
from holdall.operators.routing import assigned_flights
from holdall.operators.scans import (
    SCAN_ORDER,
    first_scan_per_stage,
    filter_positioned_scans,
    filter_stage_scans,
    filter_valid_scans,
)
from holdall.vocabulary import LOADED, STAGE_RANKS


def scanned_position() -> Column:
    """Return a scan's position, or null if it has no stage or no valid leg."""
    rank = stage_rank()
    return F.when(
        rank.isNotNull() & (F.col("leg_index") >= 0), position("leg_index", rank)
    )


def max_position() -> Column:
    """Aggregate to the maximum scanned position, encoding it as a long to avoid a sort aggregate."""
    leg_stride = len(STAGE_RANKS) + 1
    leg_index = F.when(F.col("leg_index") >= 0, F.col("leg_index").cast("long"))
    encoded = F.max(leg_index * leg_stride + stage_rank())
    decoded = position(
        integer_divide(encoded, leg_stride).cast("int"),
        (encoded % leg_stride).cast("int"),
    )
    return F.when(encoded.isNotNull(), decoded).alias("position")


def stage_bitmask() -> Column:
    """Aggregate to a bitmask in which bit k is set if any scan has stage rank k."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("stage_rank")))


def bag_positions(scans: DataFrame) -> DataFrame:
    """Return each bag's furthest `position` across all legs."""
    return filter_positioned_scans(scans).groupBy("bag_id").agg(max_position())


def stage_progress(scans: DataFrame) -> DataFrame:
    """Return the furthest stage and the number of skipped stages for each bag and leg."""
    furthest_scan = F.max(
        F.struct("stage_rank", *SCAN_ORDER, "flight_id", "scan_point_id")
    )
    leg_keys = ["bag_id", "leg_index"]
    grouped = filter_positioned_scans(scans).groupBy(key_hash(leg_keys), *leg_keys)
    return grouped.agg(
        furthest_scan.alias("scan"), stage_bitmask().alias("seen")
    ).select(
        *leg_keys,
        "scan.stage_rank",
        stage_name("scan.stage_rank").alias("stage"),
        "scan.flight_id",
        F.col("scan.scan_point_id").alias("last_scan_point"),
        F.col("scan.event_time").alias("last_event_time"),
        (F.col("scan.stage_rank") - F.bit_count("seen")).alias("stages_skipped"),
    )


def stage_changes(scans: DataFrame) -> DataFrame:
    """Return every forward stage transition for each bag and leg, based on event time.

    Only a stage's first scan can be a transition, so each window partition has at most seven rows.
    """
    leg_keys = ["bag_id", "leg_index"]
    legs = first_scan_per_stage(
        filter_positioned_scans(scans), leg_keys, "flight_id", "scan_point_id"
    )
    first_scans = legs.select(KEY_HASH, *leg_keys, F.inline("stages")).filter(
        F.isnotnull("stage_rank")
    )
    leg_window = Window.partitionBy(KEY_HASH, *leg_keys).orderBy(*SCAN_ORDER)
    prev_max_rank = F.max("stage_rank").over(
        leg_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = first_scans.withColumn("reached", prev_max_rank)
    return candidates.filter(F.col("stage_rank") > F.zeroifnull("reached")).select(
        *leg_keys,
        stage_name("stage_rank").alias("to_stage"),
        stage_name("reached").alias("from_stage"),
        F.col("event_time").alias("changed_at"),
        "event_id",
        "flight_id",
        "scan_point_id",
    )


def latest_behind_stage(scans: DataFrame) -> DataFrame:
    """Find bags whose latest scan, which dashboards display, is behind their furthest position."""
    with_position = filter_valid_scans(scans, "bag_id").withColumn(
        "position", scanned_position()
    )
    negated_time = (-F.unix_micros("event_time")).alias("earliness")
    bags = with_position.groupBy(key_hash(["bag_id"]), "bag_id").agg(
        F.max(F.struct(*SCAN_ORDER, "position")).alias("latest"),
        F.max(F.struct("position", negated_time)).alias("furthest"),
    )
    return bags.filter(F.col("latest.position") < F.col("furthest.position")).select(
        "bag_id",
        F.col("latest.position.leg_index").alias("latest_leg_index"),
        stage_scan_type("latest.position.stage_rank").alias("latest_event_type"),
        F.col("latest.event_time").alias("latest_event_time"),
        F.col("furthest.position.leg_index").alias("furthest_leg_index"),
        stage_scan_type("furthest.position.stage_rank").alias("furthest_event_type"),
        F.timestamp_micros(-F.col("furthest.earliness")).alias("reached_at"),
    )


def missing_bags(scans: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each flight's assigned bags with no load or later scan, and their furthest stage.

    A filter on `flight_id` is pushed down to both inputs, to support single-flight drill-downs.
    """
    furthest_scans = (
        filter_stage_scans(filter_valid_scans(scans, "bag_id", "flight_id"))
        .groupBy("flight_id", "bag_id")
        .agg(F.max(F.struct("stage_rank", *SCAN_ORDER, "scan_point_id")).alias("scan"))
    )
    expected_bags = assigned_flights(assignments).join(
        furthest_scans, ["flight_id", "bag_id"], "left"
    )
    return expected_bags.filter(
        F.zeroifnull("scan.stage_rank") < STAGE_RANKS[LOADED]
    ).select(
        "flight_id",
        "bag_id",
        "itinerary_id",
        "customer_id",
        stage_name("scan.stage_rank").alias("stage"),
        F.col("scan.scan_point_id").alias("last_scan_point"),
        F.col("scan.event_time").alias("last_event_time"),
    )


def itinerary_bags(scans: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each itinerary's bags and their stages, flagging those behind its furthest bag."""
    bags = assignments.filter(is_non_empty("itinerary_id")).select(
        "itinerary_id", "bag_id"
    )
    bags = bags.join(bag_positions(scans), "bag_id", "left")
    itineraries = bags.groupBy("itinerary_id").agg(
        F.count("*").alias("bags_total"), F.max("position").alias("lead")
    )
    return skew_safe_join(bags, itineraries, "itinerary_id").select(
        "itinerary_id",
        "bag_id",
        "position.leg_index",
        stage_name("position.stage_rank").alias("stage"),
        "bags_total",
        (~F.col("position").eqNullSafe(F.col("lead"))).alias("is_behind"),
    )
