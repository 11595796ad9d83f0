"""Cross-feed consistency checks and data quality checks for tag readers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import (
    MILLISECOND,
    is_after_epoch,
    shift_time,
    whole_units_between,
)
from holdall.functions.values import entry_count, is_non_empty, empty_if_null
from holdall.operators.connections import CONNECTION_KEYS, with_connection_schedules
from holdall.operators.journeys import CONNECTION_TIME
from holdall.operators.keyed import skew_safe_join
from holdall.operators.ordered import as_of_values
from holdall.operators.progress import stage_bitmask
from holdall.operators.routing import booked_connections, with_assigned_bags
from holdall.operators.scans import filter_stage_scans, filter_valid_scans
from holdall.sources.folders import materialize
from holdall.vocabulary import LOADED, STAGE_RANKS, SCREENED_ALARM, SCREENED_CLEARED

SLOW_DELIVERY_THRESHOLD = timedelta(seconds=120)


def scan_completeness(scans: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return assigned bag legs that lack any of the seven stage scans, with the missing stages."""
    leg_keys = ["bag_id", "leg_index"]
    leg_index = F.explode(F.array_distinct("legs.leg_index")).alias("leg_index")
    assigned = assignments.select("bag_id", leg_index).filter(F.isnotnull("leg_index"))
    scanned = (
        filter_stage_scans(scans).groupBy(*leg_keys).agg(stage_bitmask().alias("seen"))
    )
    seen_mask = F.zeroifnull("seen")
    missing_stages = [
        F.when(seen_mask.bitwiseAND(1 << rank) == 0, stage)
        for stage, rank in STAGE_RANKS.items()
    ]
    legs = assigned.join(scanned, leg_keys, "left").select(
        *leg_keys,
        F.concat_ws(",", *missing_stages).alias("absent_types"),
        (len(STAGE_RANKS) - F.bit_count(seen_mask)).alias("absent_count"),
    )
    return legs.filter(F.col("absent_count") > 0)


def audit_feeds(
    scans: DataFrame, assignments: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Find scans ingested before their event time, bags without legs, and bag count mismatches."""

    def finding_cols(
        name: str, subject_col: str, observed: Column, declared: Column
    ) -> list[Column]:
        return [
            F.lit(name).alias("finding"),
            F.col(subject_col).alias("subject_id"),
            observed.cast("long").alias("observed"),
            declared.cast("long").alias("declared"),
        ]

    ingested_early = (
        scans.filter(F.col("ingest_time") < F.col("event_time"))
        .groupBy("event_id")
        .agg(
            F.max(whole_units_between("ingest_time", "event_time", MILLISECOND)).alias(
                "lead_ms"
            )
        )
        .select(
            finding_cols("ingested_early", "event_id", F.col("lead_ms"), F.lit(None))
        )
    )
    unrouted = assignments.filter(entry_count("legs") == 0).select(
        finding_cols("no_legs", "bag_id", F.lit(0), F.lit(None))
    )
    assigned = F.col("assigned_bags")
    expected = F.col("expected_bags")
    count_mismatches = (
        with_assigned_bags(schedules, assignments)
        .filter(~expected.eqNullSafe(assigned))
        .select(finding_cols("expected_bags_mismatch", "flight_id", assigned, expected))
    )
    return ingested_early.unionByName(unrouted).unionByName(count_mismatches)


def get_first_loads(scans: DataFrame) -> DataFrame:
    """Return the earliest load scan time for each bag and flight."""
    loads = filter_valid_scans(scans, "bag_id", "flight_id").filter(
        has_event_type(LOADED)
    )
    return loads.groupBy("bag_id", "flight_id").agg(
        F.min("event_time").alias("loaded_at")
    )


def find_misloaded_bags(scans: DataFrame, assignment_log: DataFrame) -> DataFrame:
    """Find loads that do not match the bag's routing as of load time, ignoring later reroutes."""
    versions = assignment_log.filter(is_non_empty("bag_id"))
    published = versions.withColumnRenamed("published_at", "loaded_at")
    loads = materialize(get_first_loads(scans), "loads")
    as_of_versions = as_of_values(
        loads, published, ["bag_id"], "loaded_at", "version_id"
    )
    routings = versions.select("version_id", F.col("legs.flight_id").alias("flights"))
    routed = skew_safe_join(loads, as_of_versions, ["bag_id", "loaded_at"]).join(
        routings, "version_id", "left"
    )
    reason = (
        F.when(F.isnull("version_id"), "no_assignment")
        .when(entry_count("flights") == 0, "no_legs")
        .when(F.array_position("flights", F.col("flight_id")) == 0, "wrong_flight")
    )
    findings = routed.select(
        "bag_id", "flight_id", "loaded_at", reason.alias("reason"), "version_id"
    )
    return findings.filter(F.isnotnull("reason"))


def loads_after_known_cutoff(scans: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """Count bags loaded after the cutoff per flight, using the schedule as of load time."""
    load_keys = ["flight_id", "loaded_at"]
    loads = materialize(get_first_loads(scans).groupBy(*load_keys).count(), "loads")
    published = schedule_log.select(
        "flight_id",
        F.col("published_at").alias("loaded_at"),
        F.struct("version_id", "bag_cutoff_time").alias("known"),
    )
    as_of_schedules = as_of_values(
        loads, published, ["flight_id"], "loaded_at", "known"
    )
    cutoff = F.col("known.bag_cutoff_time")
    is_late = F.col("loaded_at") > cutoff

    def count_bags_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        loads.join(as_of_schedules, load_keys)
        .groupBy("flight_id")
        .agg(
            F.sum("count").alias("loaded_bags"),
            count_bags_if(cutoff.isNull()).alias("unknown_bags"),
            count_bags_if(is_late).alias("late_bags"),
            F.max(F.when(is_late, whole_units_between(cutoff, "loaded_at"))).alias(
                "max_late_sec"
            ),
        )
    )


def unscreened_loads(scans: DataFrame) -> DataFrame:
    """Find loads whose latest prior screening for that flight is missing or was an alarm."""
    join_keys = ["bag_id", "flight_id"]
    loads = get_first_loads(scans)
    screenings = filter_valid_scans(scans, *join_keys).filter(
        has_event_type(SCREENED_CLEARED, SCREENED_ALARM)
    )
    outcome = F.struct(
        "event_time", has_event_type(SCREENED_ALARM).alias("alarmed")
    ).alias("last")
    outcomes = screenings.select(
        *join_keys, F.col("event_time").alias("loaded_at"), outcome
    )
    with_screening = as_of_values(loads, outcomes, join_keys, "loaded_at", "last")
    return with_screening.filter(F.isnull("last") | F.col("last.alarmed")).select(
        *loads.columns,
        F.when(F.isnull("last"), "not_screened")
        .otherwise("open_alarm")
        .alias("reason"),
        F.col("last.event_time").alias("alarm_at"),
    )


def audit_routing(assignments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Find booked connections that are infeasible as scheduled, with the bag count for each."""
    booked = (
        booked_connections(assignments)
        .groupBy(*CONNECTION_KEYS)
        .agg(F.count("*").alias("bags"))
    )
    flights = schedules.select(
        "flight_id", "airport_origin", "airport_dest", "arr_time", "bag_cutoff_time"
    )
    arrival = F.col("inbound.arr_time")
    cutoff = F.col("outbound.bag_cutoff_time")
    finding = (
        F.when(F.isnull("inbound") | F.isnull("outbound"), "unscheduled_flight")
        .when(
            F.col("inbound.airport_dest") != F.col("outbound.airport_origin"),
            "airports_differ",
        )
        .when(arrival > cutoff, "lands_after_cutoff")
        .when(shift_time(arrival, CONNECTION_TIME) > cutoff, "too_tight")
    )
    slack = whole_units_between(arrival, cutoff).alias("seconds_to_cutoff")
    scheduled = with_connection_schedules(booked, flights)
    return scheduled.select(*booked.columns, finding.alias("finding"), slack).dropna(
        subset="finding"
    )


def has_valid_event_time() -> Column:
    """Return true if the event time is set and is no later than the ingest time."""
    is_valid = is_after_epoch("event_time") & (
        F.col("event_time") <= F.col("ingest_time")
    )
    return F.coalesce(is_valid, F.lit(False))


def is_delayed(delay_threshold: timedelta = SLOW_DELIVERY_THRESHOLD) -> Column:
    return has_valid_event_time() & (
        F.col("ingest_time") > shift_time("event_time", delay_threshold)
    )


def valid_confidence() -> Column:
    return F.when(F.col("confidence").between(0, 1), F.col("confidence"))


def scan_point_quality(
    scans: DataFrame, delay_threshold: timedelta = SLOW_DELIVERY_THRESHOLD
) -> DataFrame:
    """Report unread tags, invalid timestamps, duplicates, delays and mean confidence per reader."""
    reader_keys = [
        empty_if_null(name).alias(name) for name in ("scan_point_id", "reader_type")
    ]
    return scans.groupBy(*reader_keys).agg(
        F.count("*").alias("deliveries"),
        (F.count("*") - F.count_distinct("event_id")).alias("repeats"),
        F.count_if(empty_if_null("bag_id") == "").alias("no_tag"),
        F.count_if(~has_valid_event_time()).alias("bad_clock"),
        F.count_if(is_delayed(delay_threshold)).alias("delayed"),
        F.avg(valid_confidence()).alias("mean_confidence"),
    )
