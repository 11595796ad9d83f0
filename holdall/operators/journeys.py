"""Transfer-aware journey states: each bag's progress along its legs and its connection risk."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall import vocabulary as V
from holdall.functions.stages import has_event_type, position
from holdall.functions.times import timestamp_lit, shift_time
from holdall.functions.values import entry_count, is_non_empty
from holdall.operators.keyed import skew_safe_join
from holdall.operators.progress import max_position
from holdall.operators.routing import first_matching_leg
from holdall.operators.scans import filter_valid_scans

# 90th percentile transfer time; the buffer covers the remaining time to reach the aircraft hold.
TRANSFER_TIME = timedelta(minutes=35)
TRANSFER_BUFFER = timedelta(minutes=10)
CONNECTION_TIME = TRANSFER_TIME + TRANSFER_BUFFER


def bag_facts(scans: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate each bag's scans into journey state inputs. Supports streams in update mode."""
    bags = filter_valid_scans(scans, "bag_id").groupBy("bag_id", *extra_keys)
    return bags.agg(
        max_position(),
        F.bool_or(F.col("event_type").eqNullSafe(V.SCREENED_ALARM)).alias("had_alarm"),
        F.max(F.when(has_event_type(V.TRANSFER_IN), F.col("leg_index"))).alias(
            "transfer_in_leg"
        ),
    )


def enrich_bag_legs(
    positions: DataFrame, assignments: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Add the itinerary, current and next leg, and next cutoff to each bag with a position."""
    leg = F.col("position.leg_index")
    bags = _join_assignments(positions, assignments).withColumn(
        "next", first_matching_leg(lambda i: i > leg)
    )
    bags = bags.select(
        "bag_id",
        "itinerary_id",
        "customer_id",
        leg.alias("current_leg_index"),
        "position.stage_rank",
        entry_count(F.array_distinct(F.array_compact("legs.leg_index"))).alias(
            "legs_total"
        ),
        first_matching_leg(lambda i: i == leg)["flight_id"].alias("current_flight_id"),
        F.col("next.leg_index").alias("next_leg_index"),
        F.col("next.flight_id").alias("next_flight_id"),
    )
    cutoffs = schedules.select(
        F.col("flight_id").alias("next_flight_id"),
        F.col("bag_cutoff_time").alias("next_cutoff_time"),
    )
    return skew_safe_join(bags, cutoffs, "next_flight_id").select(
        *bags.columns, "next_cutoff_time"
    )


def connection_risk(
    positions: DataFrame,
    assignments: DataFrame,
    schedules: DataFrame,
    as_of: datetime,
    connection_time: timedelta = CONNECTION_TIME,
) -> DataFrame:
    """Classify the risk of each transfer bag that is not yet loaded on its next connection."""
    waiting = with_next_connection(_join_assignments(positions, assignments)).filter(
        F.isnotnull("leg_index")
    )
    return _with_risk(waiting, schedules, as_of, connection_time).select(
        "bag_id", "itinerary_id", "leg_index", "flight_id", "bag_cutoff_time", "risk"
    )


def journey_states(
    facts: DataFrame,
    assignments: DataFrame,
    schedules: DataFrame,
    as_of: datetime,
    connection_time: timedelta = CONNECTION_TIME,
) -> DataFrame:
    """Classify each itinerary into one of eleven journey states.

    A disruption to any bag takes precedence: a screening alarm, which is terminal, then a missed
    connection, then one at risk. Otherwise the least advanced bag determines the state.
    `at_risk_after` and `delayed_after` are the times at which those states begin if no bag moves.
    """
    bags = _join_assignments(facts, assignments.filter(is_non_empty("itinerary_id")))
    bags = _with_risk(with_next_connection(bags), schedules, as_of, connection_time)
    itineraries = bags.groupBy("itinerary_id").agg(
        F.count("*").alias("bags_total"),
        F.min(bag_progress()).alias("slowest"),
        F.bool_or("had_alarm").alias("had_alarm"),
        F.bool_or(F.col("risk") == V.DELAYED).alias("is_delayed"),
        F.bool_or(F.col("risk") == V.AT_RISK).alias("risk_flag"),
        F.min("at_risk_after").alias("at_risk_after"),
        F.min("bag_cutoff_time").alias("delayed_after"),
    )
    return itineraries.select(
        "itinerary_id",
        "slowest.customer_id",
        "bags_total",
        journey_state(),
        F.col("slowest.position.leg_index").alias("current_leg_index"),
        "risk_flag",
        "at_risk_after",
        "delayed_after",
    )


def plan_digest(
    assignments: DataFrame,
    schedules: DataFrame,
    as_of: datetime,
    connection_time: timedelta = CONNECTION_TIME,
) -> int:
    """Return a hash that changes when the plan changes or `as_of` passes one of its deadlines.

    While the hash is unchanged, only scans can change a journey state. A version log is identified
    by its version ids alone, and no input rows are shuffled.
    """

    def get_id_cols(plan: DataFrame) -> list[str]:
        return ["version_id"] if "version_id" in plan.columns else plan.columns

    deadline_flags = [
        F.col("bag_cutoff_time") < timestamp_lit(time)
        for time in (as_of, as_of + connection_time)
    ]
    flights = schedules.select(
        F.xxhash64(*get_id_cols(schedules), *deadline_flags).alias("hash")
    )
    bags = assignments.select(F.xxhash64(F.lit("bag"), *get_id_cols(assignments)))
    return (
        flights.union(bags).agg(F.xxhash64(F.count("*"), F.bit_xor("hash"))).first()[0]
    )


def journey_changes(states: DataFrame, recorded: DataFrame) -> DataFrame:
    """Return the `states` that differ from each itinerary's `recorded` state.

    `version_no` numbers an itinerary's journey states from 1. A row whose `journey_state` equals
    its `previous_state` changed only in other columns, keeps its version, and needs no message.
    Such a row, with a `bags_total` of 0, also closes a recorded itinerary missing from `states`.
    `by_clock` marks a state caused only by an already known deadline passing.
    """
    details = F.struct(*(name for name in states.columns if name != "itinerary_id"))
    previous = recorded.select("itinerary_id", "version_no", details.alias("before"))
    tombstone = F.col("before").withField("bags_total", F.lit(0).cast("long"))
    compared = (
        states.select("itinerary_id", details.alias("now"))
        .join(previous, "itinerary_id", "full")
        .withColumn("now", F.coalesce("now", tombstone))
        .select("itinerary_id", "version_no", "before", "now.*")
    )
    changed = compared.filter(~details.eqNullSafe(F.col("before")))
    is_new_state = ~F.col("journey_state").eqNullSafe(F.col("before.journey_state"))
    by_clock = F.lit(False)
    for state, deadline_col in {
        V.AT_RISK: "at_risk_after",
        V.DELAYED: "delayed_after",
    }.items():
        same_deadline = F.col(deadline_col).eqNullSafe(F.col(f"before.{deadline_col}"))
        by_clock |= (F.col("journey_state") == state) & same_deadline
    return changed.select(
        *states.columns,
        F.col("before.journey_state").alias("previous_state"),
        (F.zeroifnull("version_no") + is_new_state.cast("int")).alias("version_no"),
        (is_new_state & by_clock).alias("by_clock"),
    )


def journey_state() -> Column:
    """Derive an itinerary's state from its disruption flags, falling back to its `slowest` bag."""
    return (
        F.when(F.col("had_alarm"), V.EXCEPTION)
        .when(F.col("is_delayed"), V.DELAYED)
        .when(F.col("risk_flag"), V.AT_RISK)
        .otherwise(F.col("slowest.state"))
        .alias("journey_state")
    )


def bag_progress() -> Column:
    """Build a struct of a bag's position and state. An itinerary's minimum is its slowest bag."""
    return F.struct(
        "position", "bag_id", _progress_state().alias("state"), "customer_id"
    )


def with_next_connection(bags: DataFrame) -> DataFrame:
    """Add `leg_index` and `flight_id` of the first onward leg that the bag is not yet loaded on.

    `is_packed` indicates whether the bag has reached that leg's make-up stage.
    """
    connection = first_matching_leg(lambda i: (i > 0) & _is_before_stage(i, V.LOADED))
    is_packed = ~_is_before_stage(F.col("connection.leg_index"), V.MAKEUP_ARRIVED)
    return bags.withColumn("connection", connection).select(
        *bags.columns,
        "connection.leg_index",
        "connection.flight_id",
        is_packed.alias("is_packed"),
    )


def at_risk_after(connection_time: timedelta = CONNECTION_TIME) -> Column:
    """Return the latest time at which an unpacked bag still has `connection_time` until cutoff."""
    return F.when(~F.col("is_packed"), shift_time("bag_cutoff_time", -connection_time))


def connection_risk_state(
    as_of: Column, connection_time: timedelta = CONNECTION_TIME
) -> Column:
    """Classify a waiting bag as delayed or at risk at `as_of`; null if it is neither."""
    delayed = F.when(F.col("bag_cutoff_time") < as_of, V.DELAYED)
    return delayed.when(at_risk_after(connection_time) < as_of, V.AT_RISK)


def _join_assignments(positions: DataFrame, assignments: DataFrame) -> DataFrame:
    routings = assignments.select("bag_id", "itinerary_id", "customer_id", "legs")
    return positions.filter(F.isnotnull("position")).join(routings, "bag_id")


def _is_before_stage(leg: Column, scan_type: str) -> Column:
    return F.col("position") < position(leg, F.lit(V.STAGE_RANKS[scan_type]))


def _with_risk(
    bags: DataFrame, schedules: DataFrame, as_of: datetime, connection_time: timedelta
) -> DataFrame:
    cutoff = F.col("bag_cutoff_time")
    default_risk = F.when(cutoff.isNull(), "UNKNOWN").otherwise("ON_TRACK")
    return skew_safe_join(
        bags, schedules.select("flight_id", cutoff), "flight_id"
    ).withColumns(
        {
            "at_risk_after": at_risk_after(connection_time),
            "risk": F.coalesce(
                connection_risk_state(timestamp_lit(as_of), connection_time),
                default_risk,
            ),
        }
    )


def _progress_state() -> Column:
    """Derive a bag's journey state from its progress, ignoring disruptions."""
    leg = F.col("position.leg_index")
    rank = F.col("position.stage_rank")
    is_loaded = rank == V.STAGE_RANKS[V.LOADED]
    has_landed = rank >= V.STAGE_RANKS[V.OFFLOADED]
    return (
        F.when(
            has_landed & (F.array_max("legs.leg_index") > leg), "IN_TRANSFER_PROCESSING"
        )
        .when(rank == V.STAGE_RANKS[V.CAROUSEL_ARRIVED], "ON_CAROUSEL")
        .when(has_landed, "ARRIVED_AT_DESTINATION")
        .when(is_loaded & (F.col("transfer_in_leg") > leg), "ARRIVED_AT_HUB")
        .when(is_loaded & (leg > 0), "LOADED_ON_NEXT_FLIGHT")
        .when(is_loaded, "ON_FLIGHT")
        .when(leg > 0, "IN_TRANSFER_PROCESSING")
        .when(rank == V.STAGE_RANKS[V.CHECKED_IN], "CHECKED_IN")
        .otherwise("IN_ORIGIN_PROCESSING")
    )
