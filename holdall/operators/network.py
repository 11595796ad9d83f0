"""Graph analysis of flights linked by bag transfers: components, delay propagation, rerouting."""

from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import timestamp_lit, shift_time
from holdall.operators.connections import CONNECTION_KEYS
from holdall.operators.graphs import connected_components, heaviest_paths, with_depth
from holdall.operators.journeys import CONNECTION_TIME
from holdall.operators.keyed import skew_safe_join
from holdall.operators.ordered import (
    as_of_values,
    time_slice,
    with_preceding_aggregates,
)
from holdall.operators.routing import (
    assigned_flights,
    booked_connections,
    first_matching_leg,
)
from holdall.sources.folders import frees_scratch, materialize
from holdall.vocabulary import FLOWN_TYPES


def flight_groups(assignments: DataFrame) -> DataFrame:
    """Find connected components of flights linked by transfers, which bound disruption spread."""
    routings = materialize(assignments.select("legs").distinct(), "routings")
    both_directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (CONNECTION_KEYS, CONNECTION_KEYS[::-1])
    ]
    edges = (
        booked_connections(routings)
        .select(F.inline(F.array(*both_directions)))
        .distinct()
    )
    edges = materialize(edges, "links")
    flights = (
        assigned_flights(routings)
        .select(F.col("flight_id").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(edges.groupBy("node").count(), "node", "left")
        .select(
            F.col("node").alias("flight_id"),
            F.coalesce("component", "node").alias("group_id"),
            F.zeroifnull("count").alias("direct_links"),
        )
    )
    sizes = flights.groupBy("group_id").agg(F.count("*").alias("group_flights"))
    with_sizes = skew_safe_join(flights, sizes, "group_id")
    return with_sizes.select("flight_id", "group_id", "group_flights", "direct_links")


def connection_holds(
    assignments: DataFrame,
    schedules: DataFrame,
    connection_time: timedelta = CONNECTION_TIME,
) -> DataFrame:
    """Compute each flight's hold time and the feeder causing it, if all wait for transfer bags."""
    time_cols = ["dep_time", "arr_time", "bag_cutoff_time"]
    flights = schedules.select(
        "flight_id", *(F.unix_seconds(name).alias(name) for name in time_cols)
    )
    flights = materialize(flights.dropna(), "flights")
    bags_ready_at = F.col("feeder.arr_time") + int(connection_time.total_seconds())
    shortfall = bags_ready_at - F.col("fed.bag_cutoff_time")
    edges = (
        booked_connections(assignments)
        .select(
            F.col(CONNECTION_KEYS[0]).alias("source"),
            F.col(CONNECTION_KEYS[1]).alias("node"),
        )
        .distinct()
        .join(flights.alias("feeder"), F.col("source") == F.col("feeder.flight_id"))
        .join(flights.alias("fed"), F.col("node") == F.col("fed.flight_id"))
        .filter(F.col("feeder.dep_time") < F.col("fed.dep_time"))
        .select("source", "node", shortfall.alias("weight"))
    )
    edges = materialize(edges, "feeds")
    holds = heaviest_paths(edges).withColumnRenamed("node", "source")
    slack = (-(F.col("weight") + F.zeroifnull("total"))).alias("spare")
    held_flights = (
        edges.join(holds, "source", "left")
        .filter(slack < 0)
        .groupBy("node")
        .agg(F.min(F.struct(slack, F.col("source").alias("parent"))).alias("tightest"))
        .select("node", "tightest.*")
    )
    return flights.join(
        with_depth(held_flights), F.col("flight_id") == F.col("node"), "left"
    ).select(
        "flight_id",
        (-F.zeroifnull("spare")).alias("hold_sec"),
        F.col("parent").alias("held_for"),
        F.zeroifnull("depth").alias("chain_length"),
    )


def stranded_bags(
    scans: DataFrame, assignments: DataFrame, schedules: DataFrame, as_of: datetime
) -> DataFrame:
    """Find bags that missed a booked flight, with their airport, ready time and destination."""
    last_leg = first_matching_leg(lambda index: index == F.array_max("legs.leg_index"))
    legs = (
        assignments.withColumn("final_dest", last_leg["dest"])
        .select("bag_id", "final_dest", F.posexplode("legs").alias("place", "leg"))
        .select(
            "bag_id",
            "final_dest",
            "place",
            "leg.leg_index",
            "leg.flight_id",
            "leg.origin",
        )
        .filter(F.isnotnull("leg_index"))
    )
    flown = (
        scans.filter(has_event_type(*FLOWN_TYPES))
        .select("bag_id", "flight_id")
        .distinct()
    )
    departed = schedules.filter(F.col("dep_time") < timestamp_lit(as_of)).select(
        "flight_id", "dep_time"
    )
    not_flown = legs.join(flown, ["bag_id", "flight_id"], "left_anti")
    first_missed = F.min(
        F.struct("leg_index", "place", "flight_id", "origin", "dep_time")
    )
    bags = skew_safe_join(not_flown, departed, "flight_id", "inner").groupBy(
        "bag_id", "final_dest"
    )
    return bags.agg(first_missed.alias("missed")).select(
        "bag_id",
        F.col("missed.flight_id").alias("missed_flight_id"),
        F.col("missed.origin").alias("stranded_at"),
        "final_dest",
        F.col("missed.dep_time").alias("ready"),
    )


def earliest_arrivals(
    stranded: DataFrame,
    schedules: DataFrame,
    connection_time: timedelta = CONNECTION_TIME,
) -> DataFrame:
    """Find each stranded bag's earliest arrival at its destination, with fewest flights on ties.

    The search is shared by all bags: it builds one table of non-dominated journeys to the required
    destinations, whose size is independent of the bag count, then does an as-of lookup per bag.
    """
    bags = materialize(stranded.withColumn("airport", F.col("stranded_at")), "stranded")
    flights = schedules.filter(F.col("bag_cutoff_time") < F.col("arr_time")).select(
        F.col("airport_origin").alias("origin"),
        F.col("airport_dest").alias("dest"),
        shift_time("bag_cutoff_time", -connection_time).alias("board_by"),
        "arr_time",
    )
    journeys = _journeys_to(
        bags.select("final_dest"), materialize(flights.dropna(), "flights")
    )
    route_keys = ["airport", "final_dest"]
    best_journeys = as_of_values(
        bags, journeys, route_keys, "ready", "result", ahead=True
    )
    return skew_safe_join(bags, best_journeys, [*route_keys, "ready"]).select(
        "bag_id",
        "missed_flight_id",
        "stranded_at",
        "final_dest",
        F.col("result.arrival").alias("earliest_arrival"),
        F.col("result.flights").alias("flights_needed"),
    )


@frees_scratch
def _journeys_to(destinations: DataFrame, flights: DataFrame) -> DataFrame:
    """Find journeys to each `final_dest`, with the `result` for a bag at `airport` by `ready`.

    Each iteration extends the journeys backwards by one flight. On each route into a journey's
    airport only the last flight that still connects is added, so a journey has one extension per
    route rather than one per flight.
    """

    def build_result(arrival_col: str, num_flights: int):
        result = F.struct(
            F.col(arrival_col).alias("arrival"), F.lit(num_flights).alias("flights")
        )
        return result.alias("result")

    start_cols = [F.col("origin").alias("airport"), F.col("board_by").alias("ready")]
    arrivals = flights.withColumnsRenamed({"dest": "airport", "arr_time": "ready"})
    inbound_routes = arrivals.select("origin", "airport").distinct()
    departures = skew_safe_join(
        flights.select(*start_cols).distinct(), inbound_routes, "airport", "inner"
    )
    feeders = as_of_values(
        departures, arrivals, ["origin", "airport"], "ready", "board_by"
    )
    feeders = materialize(feeders.dropna(), "feeders")

    direct = flights.select(
        *start_cols, F.col("dest").alias("final_dest"), build_result("arr_time", 1)
    )
    journeys = _drop_dominated_journeys(
        direct.join(destinations.distinct(), "final_dest", "left_semi")
    )
    for length in count(1):
        frontier = journeys.filter(F.col("result.flights") == length)
        if frontier.isEmpty():
            return journeys
        extended = frontier.join(feeders, ["airport", "ready"]).select(
            *start_cols, "final_dest", build_result("result.arrival", length + 1)
        )
        journeys = _drop_dominated_journeys(journeys.unionByName(extended))


def _drop_dominated_journeys(journeys: DataFrame) -> DataFrame:
    """Drop a journey if another that starts no earlier has an equal or better result."""
    route_keys = ["airport", "final_dest"]
    candidates = journeys.groupBy(*route_keys, "ready").agg(
        F.min("result").alias("result")
    )
    aggs = {"rival": (F.min, "result")}
    compared = with_preceding_aggregates(
        candidates, route_keys, ["ready"], time_slice("ready"), aggs, descending=True
    )
    non_dominated = compared.filter(
        F.isnull("rival") | (F.col("result") < F.col("rival"))
    )
    return materialize(non_dominated.drop("rival"), "journeys")
