"""Connection and delivery outcomes for bags booked on departed flights."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import (
    timestamp_lit,
    shift_time,
    utc_date,
    whole_units_between,
)
from holdall.functions.values import entry_count, safe_ratio, map_value, empty_if_null
from holdall.operators.journeys import CONNECTION_TIME
from holdall.operators.keyed import skew_safe_join
from holdall.operators.routing import (
    assigned_flights,
    booked_connections,
    current_assignments,
    first_versions,
)
from holdall.operators.scans import (
    flown_bag_flights,
    filter_stage_scans,
    filter_valid_scans,
)
from holdall.vocabulary import ALL, MAKEUP_ARRIVED, STAGE_RANKS

CONNECTION_KEYS = ("inbound_flight_id", "outbound_flight_id")


def get_attempted_connections(scans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return booked connections where the bag flew inbound, flagging a `missed` outbound flight."""
    flown = flown_bag_flights(scans)

    def rename_flight_id(name: str) -> DataFrame:
        return flown.withColumnRenamed("flight_id", name)

    inbound_key, outbound_key = CONNECTION_KEYS
    return (
        booked_connections(bookings)
        .join(rename_flight_id(inbound_key), ["bag_id", inbound_key], "left_semi")
        .join(rename_flight_id(outbound_key), ["bag_id", outbound_key], "left")
        .withColumn("missed", F.isnull("flew"))
        .drop("flew")
    )


def with_connection_schedules(
    connections: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Add both flights' schedules as `inbound` and `outbound` structs, null if unmatched."""
    schedule_struct = F.struct(
        *(name for name in schedules.columns if name != "flight_id")
    )
    for direction, key in zip(("inbound", "outbound"), CONNECTION_KEYS):
        flights = schedules.select(
            F.col("flight_id").alias(key), schedule_struct.alias(direction)
        )
        connections = skew_safe_join(connections, flights, key)
    return connections


def get_departed_connections(
    connections: DataFrame, schedules: DataFrame, as_of: datetime
) -> DataFrame:
    """Return connections whose outbound flight departed before `as_of`, with both schedules."""
    scheduled = with_connection_schedules(connections, schedules)
    return scheduled.filter(F.col("outbound.dep_time") < timestamp_lit(as_of))


def missed_connections(
    scans: DataFrame, assignment_log: DataFrame, schedules: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the bags that missed their originally booked connection, per flight pair.

    The first booking is used because a missed bag is usually rerouted afterwards.
    """
    bookings = first_versions(assignment_log, "bag_id").join(
        current_assignments(assignment_log).select(
            "bag_id", F.col("legs").alias("now")
        ),
        "bag_id",
    )
    outbound_removed = (
        F.array_position("now.flight_id", F.col("outbound_flight_id")) == 0
    )
    counts = (
        get_attempted_connections(scans, bookings)
        .groupBy(*CONNECTION_KEYS)
        .agg(
            F.count("*").alias("transfer_bags"),
            F.count_if("missed").alias("missed_bags"),
            F.count_if(
                F.col("missed") & (entry_count("now") > 0) & outbound_removed
            ).alias("rerouted_bags"),
        )
    )
    flight_times = schedules.select("flight_id", "dep_time", "arr_time")
    gap = whole_units_between("inbound.arr_time", "outbound.dep_time").alias("gap_sec")
    return get_departed_connections(counts, flight_times, as_of).select(
        *counts.columns, gap
    )


def backtest_connection_rule(
    scans: DataFrame,
    assignment_log: DataFrame,
    schedules: DataFrame,
    as_of: datetime,
    min_lead_time: timedelta = CONNECTION_TIME,
) -> DataFrame:
    """Backtest the at-risk rule against actual missed connections, per hub.

    A bag is `flagged` if no scan showing it packed for the outbound flight was ingested at least
    `min_lead_time` before that flight's cutoff. `precision` is the fraction of flagged bags that
    missed, and `recall` is the fraction of missed bags that were flagged.
    """
    packed = (
        filter_stage_scans(filter_valid_scans(scans, "bag_id", "flight_id"))
        .filter(F.col("stage_rank") >= STAGE_RANKS[MAKEUP_ARRIVED])
        .groupBy("bag_id", F.col("flight_id").alias("outbound_flight_id"))
        .agg(F.min("ingest_time").alias("known_packed_at"))
    )
    attempts = get_attempted_connections(
        scans, first_versions(assignment_log, "bag_id")
    )
    attempts = attempts.join(packed, ["bag_id", "outbound_flight_id"], "left")
    flights = schedules.select(
        "flight_id", "airport_origin", "dep_time", "bag_cutoff_time"
    )
    departed = get_departed_connections(
        attempts, flights.dropna(subset="bag_cutoff_time"), as_of
    )
    packed_in_time = F.col("known_packed_at") <= shift_time(
        "outbound.bag_cutoff_time", -min_lead_time
    )
    is_flagged = ~packed_in_time.eqNullSafe(True)
    hub_counts = departed.groupBy(
        empty_if_null("outbound.airport_origin").alias("hub")
    ).agg(
        F.count("*").alias("connections"),
        F.count_if(is_flagged).alias("flagged"),
        F.count_if("missed").alias("missed"),
        F.count_if(is_flagged & F.col("missed")).alias("caught"),
    )
    return hub_counts.withColumns(
        {
            "precision": safe_ratio("caught", "flagged"),
            "recall": safe_ratio("caught", "missed"),
        }
    )


def route_delivery_rollup(
    scans: DataFrame, assignments: DataFrame, schedules: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate assigned, flown and left-behind bags per day and route, with rollup subtotals."""
    flight_counts = (
        assigned_flights(assignments)
        .join(flown_bag_flights(scans), ["bag_id", "flight_id"], "left")
        .groupBy("flight_id")
        .agg(F.count("*").alias("assigned"), F.count("flew").alias("flown"))
    )
    rollup_cols = ["dep_date", "airport_origin", "airport_dest"]
    departed = schedules.filter(F.col("dep_time") < timestamp_lit(as_of)).select(
        "flight_id",
        utc_date("dep_time").cast("string").alias("dep_date"),
        empty_if_null("airport_origin").alias("airport_origin"),
        empty_if_null("airport_dest").alias("airport_dest"),
    )
    grain = map_value(
        F.grouping_id(), {0b000: "route", 0b001: "origin", 0b011: "day", 0b111: "total"}
    )
    assigned = F.sum("assigned")
    flown = F.sum("flown")
    totals = (
        flight_counts.join(departed, "flight_id")
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("flights"),
            assigned.alias("assigned_bags"),
            flown.alias("flown_bags"),
            (1000.0 * (assigned - flown) / assigned).alias("left_per_thousand"),
        )
    )
    return totals.fillna(ALL, rollup_cols).select(
        "grain",
        *rollup_cols,
        "flights",
        "assigned_bags",
        "flown_bags",
        "left_per_thousand"
    )
