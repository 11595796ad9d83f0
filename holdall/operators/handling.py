"""Airport baggage handling metrics: step durations, scan sequences and backlog."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall import vocabulary as V
from holdall.functions.stages import has_event_type
from holdall.functions.times import seconds_between, utc_date, whole_units_between
from holdall.functions.values import get_attribute, is_non_empty, empty_if_null
from holdall.operators.journeys import TRANSFER_TIME
from holdall.operators.keyed import key_hash
from holdall.operators.ordered import time_slice, with_preceding_aggregates
from holdall.operators.quantiles import exact_percentiles
from holdall.operators.scans import (
    SCAN_ORDER,
    first_scan,
    first_scan_per_stage,
    filter_stage_scans,
    filter_valid_scans,
)
from holdall.sources.folders import materialize

# Scans made inside the sorting system, where a bag should keep moving.
SORTING_TYPES = (
    V.CHECKED_IN,
    V.TRANSFER_IN,
    V.REASSOCIATED,
    V.INDUCTED,
    V.SCREENED_ALARM,
    V.SCREENED_CLEARED,
)
OUTBOUND_TYPES = (*SORTING_TYPES, V.MAKEUP_ARRIVED, V.LOADED)

_DURATION_PERCENTILES = {"p50_sec": 50, "p90_sec": 90}


def dwells(scans: DataFrame) -> DataFrame:
    """Return the dwell time in `seconds` from each stage (`from_rank`) to the next, per bag and flight.

    Each dwell is attributed to the `airport` where it ended. Transitions that skip a stage or are
    out of order are excluded.
    """
    bag_flight_keys = ["bag_id", "flight_id"]
    bags = first_scan_per_stage(
        filter_stage_scans(filter_valid_scans(scans, *bag_flight_keys)),
        bag_flight_keys,
        "airport",
    )
    transitions = [
        F.struct(
            empty_if_null(end["airport"]).alias("airport"),
            start["stage_rank"].alias("from_rank"),
            seconds_between(start["event_time"], end["event_time"]).alias("seconds"),
        )
        for start, end in pairwise(
            F.get("stages", index) for index in range(len(V.STAGES))
        )
    ]
    return bags.select(F.inline(F.array(*transitions))).filter(F.col("seconds") > 0)


def dwell_times(scans: DataFrame) -> DataFrame:
    """Compute the mean, exact p50 and p90, and maximum dwell time per airport and stage."""
    group_keys = ["airport", "from_rank"]
    durations = materialize(dwells(scans), "dwells")
    stats = durations.groupBy(*group_keys).agg(
        F.count("*").alias("dwells"),
        F.avg("seconds").alias("mean_sec"),
        F.max("seconds").alias("max_sec"),
    )
    report = stats.join(
        exact_percentiles(durations, group_keys, "seconds", _DURATION_PERCENTILES),
        group_keys,
    )
    return report.select(
        *group_keys, "dwells", "mean_sec", *_DURATION_PERCENTILES, "max_sec"
    )


def transfers(scans: DataFrame) -> DataFrame:
    """Return the `seconds` from each offload at a `hub` to the make-up scan for the bag's next leg.

    Both scans are keyed by the inbound leg, so one aggregation pairs them without a join.
    """
    inbound_leg = F.col("leg_index").cast("long") - has_event_type(
        V.MAKEUP_ARRIVED
    ).cast("long")
    transfer_scans = filter_valid_scans(scans, "bag_id").filter(
        has_event_type(V.OFFLOADED, V.MAKEUP_ARRIVED)
    )
    paired = (
        transfer_scans.filter(F.isnotnull("leg_index"))
        .groupBy("bag_id", inbound_leg)
        .agg(
            first_scan(has_event_type(V.OFFLOADED), "airport").alias("offload"),
            F.min(F.when(has_event_type(V.MAKEUP_ARRIVED), F.col("event_time"))).alias(
                "packed_at"
            ),
        )
    )
    return paired.select(
        empty_if_null("offload.airport").alias("hub"),
        seconds_between("offload.event_time", "packed_at").alias("seconds"),
    ).filter(F.col("seconds") > 0)


def transfer_times(scans: DataFrame) -> DataFrame:
    """Summarize transfer times per hub and check whether p90 is within the assumed 35 minutes."""
    assumed_seconds = TRANSFER_TIME.total_seconds()
    durations = materialize(transfers(scans), "transfers")
    stats = durations.groupBy("hub").agg(
        F.count("*").alias("transfers"),
        F.count_if(F.col("seconds") > assumed_seconds).alias("over_35_min"),
    )
    report = stats.join(
        exact_percentiles(durations, ["hub"], "seconds", _DURATION_PERCENTILES), "hub"
    )
    return report.withColumn("assumption_holds", F.col("p90_sec") <= assumed_seconds)


def carousel_deliveries(scans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each flight's first-bag and last-bag carousel times and their lag from scheduled arrival."""
    flights = (
        filter_valid_scans(scans, "bag_id", "flight_id")
        .filter(has_event_type(V.CAROUSEL_ARRIVED))
        .groupBy("flight_id", "bag_id")
        .agg(F.min("event_time").alias("delivered_at"))
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("bags"),
            F.min("delivered_at").alias("first_bag_at"),
            F.max("delivered_at").alias("last_bag_at"),
        )
    )
    with_arrival = flights.join(
        schedules.select("flight_id", "arr_time"), "flight_id", "left"
    )
    return with_arrival.withColumns(
        {
            f"{prefix}_bag_sec": whole_units_between("arr_time", f"{prefix}_bag_at")
            for prefix in ("first", "last")
        }
    )


def container_manifest(scans: DataFrame) -> DataFrame:
    """Count total bags and bags never scanned as flown, per flight and container.

    Each bag is attributed to the container it was last packed into.
    """
    manifest_scans = filter_valid_scans(scans, "bag_id", "flight_id").filter(
        has_event_type(V.MAKEUP_ARRIVED, *V.FLOWN_TYPES)
    )
    is_packing_scan = has_event_type(V.MAKEUP_ARRIVED) & is_non_empty("container_id")
    bags = (
        manifest_scans.withColumn("container_id", get_attribute("container_id"))
        .groupBy(key_hash(["bag_id"]), "flight_id", "bag_id")
        .agg(
            F.max(F.when(is_packing_scan, F.struct(*SCAN_ORDER, "container_id"))).alias(
                "packing"
            ),
            F.bool_or(has_event_type(*V.FLOWN_TYPES)).alias("flew"),
        )
        .filter(F.isnotnull("packing"))
    )
    return bags.groupBy("flight_id", "packing.container_id").agg(
        F.count("*").alias("bags"),
        F.count_if(~F.col("flew")).alias("unloaded_bags"),
        F.min("packing.event_time").alias("first_packed_at"),
        F.max("packing.event_time").alias("last_packed_at"),
    )


def path_variants(scans: DataFrame) -> DataFrame:
    """Count bag legs by scan path: the sequence of event types, ordered by first occurrence."""
    leg_keys = ["bag_id", "leg_index"]
    steps = (
        filter_valid_scans(scans, "bag_id", "event_type")
        .filter(F.isnotnull("leg_index"))
        .groupBy(*leg_keys, "event_type")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    # The collected list has one entry per distinct event type, regardless of the number of scans.
    ordered_types = F.sort_array(F.collect_list(F.struct("first", "event_type")))[
        "event_type"
    ]
    paths = steps.groupBy(*leg_keys).agg(
        F.array_join(ordered_types, ">").alias("scan_path"),
        seconds_between(F.min("first"), F.max("last")).alias("seconds"),
    )
    variants = paths.groupBy("scan_path").agg(
        F.count("*").alias("bag_legs"), F.avg("seconds").alias("mean_duration_sec")
    )
    variants = materialize(variants, "path-variants")
    share = F.col("bag_legs") / variants.agg(F.sum("bag_legs")).scalar()
    return variants.select(
        "scan_path", "bag_legs", share.alias("leg_share"), "mean_duration_sec"
    )


def backlog_peaks(scans: DataFrame) -> DataFrame:
    """Return each airport's daily peak number of concurrent bags in outbound handling.

    Each handling interval contributes +1 at its first scan and -1 at its last. The backlog is the
    running sum of these deltas.
    """
    intervals = (
        filter_valid_scans(scans, "bag_id", "flight_id", "airport")
        .filter(has_event_type(*OUTBOUND_TYPES))
        .groupBy("airport", "bag_id", "flight_id")
        .agg(F.min("event_time").alias("entered"), F.max("event_time").alias("left"))
        .filter(F.col("entered") < F.col("left"))
    )
    deltas = (
        intervals.select(
            "airport", F.posexplode(F.array("left", "entered")).alias("starts", "at")
        )
        .groupBy("airport", "at")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum(2 * F.col("starts") - 1).alias("change"),
        )
    )
    aggregates = {"inside": (F.sum, "change")}
    running_totals = with_preceding_aggregates(
        deltas, ["airport"], ["at"], time_slice("at"), aggregates
    )
    negated_backlog = (-(F.col("inside") + F.col("change"))).alias("negated")
    daily_peaks = (
        running_totals.filter(F.col("starts") > 0)
        .groupBy("airport", utc_date("at").alias("stay_date"))
        .agg(
            F.sum("starts").alias("stays_started"),
            F.min(F.struct(negated_backlog, "at")).alias("peak"),
        )
    )
    return daily_peaks.select(
        "airport",
        "stay_date",
        "stays_started",
        (-F.col("peak.negated")).alias("peak_bags"),
        F.col("peak.at").alias("peak_at"),
    )
