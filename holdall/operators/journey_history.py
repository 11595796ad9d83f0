"""Reconstruct the journey state history of each itinerary from the stored logs.

The result is equivalent to evaluating the journey rules at every clock tick, using only the scans
and plan versions that had arrived by then. Ticks are never enumerated: bags, flights and
itineraries each get a sparse timeline with a row only where something changes.

A timeline has at most one row per tick (8,640 a day), however many rows its key has in the logs.
Ticks are stored as microseconds since the epoch.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdall.functions.times import ceil_time, timestamp_lit, shift_time
from holdall.functions.values import ColumnLike, is_non_empty, integer_divide
from holdall.operators import journeys
from holdall.operators.funnel import TICK
from holdall.operators.keyed import KEY_HASH, skew_safe_join, key_hash, union_by_name
from holdall.operators.ordered import with_preceding_aggregates
from holdall.sources.folders import materialize
from holdall.vocabulary import AT_RISK, DELAYED

# Maximum number of timelines merged in one step. Larger itineraries take several steps.
FAN_IN = 8

_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62
# Number of hash buckets used to number the bags of one itinerary in parallel.
_NUM_BUCKETS = 4_096
_DISRUPTION_COLUMNS = ("had_alarm", "is_delayed", "risk_flag")
_CONTRIBUTION_COLUMNS = ("bags_total", "slowest", *_DISRUPTION_COLUMNS)

# Maps a timestamp to the first tick at which it is visible.
TickFunction = Callable[[ColumnLike], Column]


def journey_history(
    scans: DataFrame,
    assignment_log: DataFrame,
    schedule_log: DataFrame,
    as_of: datetime,
    tick: timedelta = TICK,
    connection_time: timedelta = journeys.CONNECTION_TIME,
) -> DataFrame:
    """Return one row per change of an itinerary's journey state, numbered from 1 in `version_no`.

    `evaluated_at` is the tick at which the change was detected. The last tick is `as_of`, which
    includes all stored data, like a live evaluation. `by_clock` marks a state caused by a bag's
    connection deadline passing, with no update to that bag or to its flight's cutoff.
    """

    def to_tick(time: ColumnLike) -> Column:
        return F.unix_micros(F.least(ceil_time(time, tick), timestamp_lit(as_of)))

    bags = materialize(_bag_timelines(scans, assignment_log, to_tick), "bag-timelines")
    risks = materialize(
        _risk_timelines(schedule_log, to_tick, connection_time), "risk-timelines"
    )
    itineraries = _itinerary_timelines(
        _assign_merge_groups(_bag_contributions(bags, risks), bags)
    )
    states = itineraries.filter(F.col("bags_total") > 0).select(
        "*", journeys.journey_state()
    )
    window = _tick_window("itinerary_id")
    return _change_intervals(states, ["itinerary_id"], ["journey_state"]).select(
        "itinerary_id",
        "slowest.customer_id",
        "bags_total",
        "journey_state",
        F.col("slowest.position.leg_index").alias("current_leg_index"),
        "risk_flag",
        F.lag("journey_state").over(window).alias("previous_state"),
        F.timestamp_micros(F.lag("tick").over(window)).alias("previous_since"),
        F.row_number().over(window).alias("version_no"),
        _timeout_event("journey_state").eqNullSafe(F.col("timeout")).alias("by_clock"),
        F.timestamp_micros("tick").alias("evaluated_at"),
    )


def _tick_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("tick")


def _timeout_event(state_col: str) -> Column:
    """Build a (tick, state) struct recording a transition caused only by elapsed time."""
    return F.struct("tick", F.col(state_col).alias("state"))


def _change_intervals(
    timeline: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows where a key's `value_cols` change, adding the exclusive end tick `until`."""
    window = _tick_window(*keys)
    value = F.struct(*value_cols)
    is_change = ~value.eqNullSafe(F.lag(value).over(window))
    changes = (
        timeline.withColumn("_is_change", is_change)
        .filter("_is_change")
        .drop("_is_change")
    )
    return changes.withColumn("until", F.lead("tick", 1, _AFTER_ALL).over(window))


def _running_aggregates_by_tick(
    events: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return one row per key and tick, with running aggregates up to and including that tick."""
    window = _tick_window(*keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggregated = events.select(
        *keys,
        "tick",
        *(agg.over(running_window).alias(name) for name, agg in aggs.items()),
        F.lead("tick").over(window).eqNullSafe(F.col("tick")).alias("_tick_goes_on"),
    )
    return aggregated.filter(~F.col("_tick_goes_on")).drop("_tick_goes_on")


def _latest_version_per_tick(
    log: DataFrame, key: str, to_tick: TickFunction, *fields: str
) -> DataFrame:
    """Return each key's highest `version` among those that first become visible at each tick."""
    visible_tick = to_tick("published_at").alias("tick")
    grouped = log.filter(is_non_empty(key)).groupBy(key_hash([key]), key, visible_tick)
    return grouped.agg(F.max(F.struct("version_id", *fields)).alias("version")).drop(
        KEY_HASH
    )


def _bag_timelines(
    scans: DataFrame, assignment_log: DataFrame, to_tick: TickFunction
) -> DataFrame:
    """Return each bag's progress and next connecting flight per interval on an itinerary."""
    facts = journeys.bag_facts(scans, to_tick("ingest_time").alias("tick"))
    booking_cols = ["itinerary_id", "customer_id", "legs"]
    events = union_by_name(
        facts,
        _latest_version_per_tick(assignment_log, "bag_id", to_tick, *booking_cols),
    )
    max_aggs = {
        name: F.max(name) for name in events.columns if name not in ("bag_id", "tick")
    }
    bag_keys = [KEY_HASH, "bag_id"]
    snapshots = _running_aggregates_by_tick(
        events.select("*", key_hash(["bag_id"])), bag_keys, **max_aggs
    )
    bags = journeys.with_next_connection(
        snapshots.filter(F.isnotnull("position")).select("*", "version.*")
    )
    state_cols = ["itinerary_id", "slowest", "had_alarm", "flight_id", "is_packed"]
    bags = bags.withColumn("slowest", journeys.bag_progress()).select(
        *bag_keys, "tick", *state_cols
    )
    same_itinerary = (
        F.lead("itinerary_id")
        .over(_tick_window(*bag_keys))
        .eqNullSafe(F.col("itinerary_id"))
    )
    return (
        _change_intervals(bags, bag_keys, state_cols)
        .withColumn("then_leaves", (F.col("until") < _AFTER_ALL) & ~same_itinerary)
        .filter(is_non_empty("itinerary_id"))
        .drop(KEY_HASH)
    )


def _risk_timelines(
    schedule_log: DataFrame, to_tick: TickFunction, connection_time: timedelta
) -> DataFrame:
    """Return `risk` intervals covering all time for packed and unpacked bags awaiting each flight.

    A flight has three intervals, and more only where a new cutoff reverses an existing risk.
    """
    published = _latest_version_per_tick(
        schedule_log, "flight_id", to_tick, "bag_cutoff_time"
    )
    effective = _running_aggregates_by_tick(
        published, ["flight_id"], version=F.max("version")
    )
    cutoffs = _change_intervals(
        effective.select("*", "version.*"), ["flight_id"], ["bag_cutoff_time"]
    )
    is_first = F.row_number().over(_tick_window("flight_id")) == 1
    deadlines = (journeys.at_risk_after(connection_time), F.col("bag_cutoff_time"))
    expiry_ticks = F.array(
        *(to_tick(shift_time(time, timedelta(microseconds=1))) for time in deadlines)
    )
    valid_expiry_ticks = F.filter(
        expiry_ticks, lambda t: (t > F.col("published")) & (t < F.col("until"))
    )
    evaluation_ticks = F.array_union(
        F.array("published", "beginning"), valid_expiry_ticks
    )
    risks = (
        cutoffs.withColumn(
            "beginning", F.when(is_first, _BEFORE_ALL).otherwise(F.col("tick"))
        )
        .withColumnRenamed("tick", "published")
        .withColumn("is_packed", F.explode(F.lit([False, True])))
        .withColumn("tick", F.explode(evaluation_ticks))
        .withColumn(
            "risk",
            journeys.connection_risk_state(F.timestamp_micros("tick"), connection_time),
        )
    )
    return _change_intervals(risks, ["flight_id", "is_packed"], ["risk"]).select(
        "flight_id",
        "is_packed",
        "tick",
        "until",
        "risk",
        F.when(F.col("tick") > F.col("published"), _timeout_event("risk")).alias(
            "timeout"
        ),
    )


def _bag_contributions(bags: DataFrame, risks: DataFrame) -> DataFrame:
    """Return what each bag (`member`) contributes to its itinerary from each tick onward.

    A bag that leaves the itinerary gets an empty contribution.
    """
    intervals_overlap = (risks.tick < bags.until) & (bags.tick < risks.until)
    keys_match = (risks.flight_id == bags.flight_id) & (
        risks.is_packed == bags.is_packed
    )
    member_keys = ["itinerary_id", F.col("bag_id").alias("member")]
    waiting = bags.filter(F.isnotnull("flight_id")).join(
        risks, keys_match & intervals_overlap, "left"
    )
    active = union_by_name(
        bags.filter(F.isnull("flight_id")).select(
            *member_keys, "slowest", "had_alarm", "tick"
        ),
        waiting.select(
            *member_keys,
            "slowest",
            "had_alarm",
            F.greatest(bags.tick, risks.tick).alias("tick"),
            (F.col("risk") == DELAYED).alias("is_delayed"),
            (F.col("risk") == AT_RISK).alias("risk_flag"),
            F.when(risks.tick > bags.tick, F.col("timeout")).alias("timeout"),
        ),
    )
    removed = bags.filter("then_leaves").select(
        *member_keys, F.col("until").alias("tick")
    )
    bag_count = F.isnotnull("slowest").cast("long")
    return (
        union_by_name(active, removed).withColumn("bags_total", bag_count).fillna(False)
    )


def _assign_merge_groups(contributions: DataFrame, bags: DataFrame) -> DataFrame:
    """Assign each itinerary's bags to groups of up to `FAN_IN`, numbered from 0 to `last_group`."""
    members = bags.select("itinerary_id", F.col("bag_id").alias("member")).distinct()
    last_group = integer_divide(F.count("*") - 1, FAN_IN).alias("last_group")
    large_itineraries = (
        members.groupBy("itinerary_id").agg(last_group).filter(F.col("last_group") > 0)
    )
    bags_to_split = materialize(
        skew_safe_join(members, large_itineraries, "itinerary_id", "inner"),
        "crowded-bags",
    )
    if bags_to_split.isEmpty():
        return contributions.withColumns({"group": F.lit(0), "last_group": F.lit(0)})
    bags_to_split = bags_to_split.withColumn(
        "lot", F.pmod(F.xxhash64("member"), F.lit(_NUM_BUCKETS))
    )
    by_bucket = (["itinerary_id"], ["lot", "member"], F.col("lot"))
    numbered = with_preceding_aggregates(
        bags_to_split, *by_bucket, {"seat": (F.sum, F.lit(1))}
    )
    groups = numbered.withColumn("group", integer_divide("seat", FAN_IN)).drop(
        "lot", "seat"
    )
    return skew_safe_join(contributions, groups, members.columns).fillna(
        0, ["group", "last_group"]
    )


def _itinerary_timelines(members: DataFrame) -> DataFrame:
    """Merge the timelines of each itinerary's bags into one.

    Large itineraries use tree aggregation, so each merge handles at most `FAN_IN` timelines and
    no bag is cross joined with the ticks of the others.
    """
    finished = []
    while True:
        merged = materialize(_merge_groups(members), "itinerary-timelines")
        finished.append(merged.filter(F.col("last_group") == 0))
        parent_group_cols = {
            name: integer_divide(name, FAN_IN) for name in ("group", "last_group")
        }
        members = merged.filter(F.col("last_group") > 0)
        members = members.withColumn("member", F.col("group")).withColumns(
            parent_group_cols
        )
        if members.isEmpty():
            return union_by_name(*finished)


def _merge_groups(members: DataFrame) -> DataFrame:
    """Aggregate the latest contributions of each group's members, keeping only the changes."""
    group_cols = ["itinerary_id", "group", "last_group"]
    keys = [KEY_HASH, *group_cols]
    member_rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("member"))
    contribution = F.struct(*_CONTRIBUTION_COLUMNS)
    latest = {
        f"seat_{rank}": F.last(
            F.when(F.col("seat") == rank, contribution), ignorenulls=True
        )
        for rank in range(1, FAN_IN + 1)
    }

    def get_member_values(field: str) -> list[Column]:
        return [F.col(column)[field] for column in latest]

    ranked = members.select("*", key_hash(group_cols)).withColumn("seat", member_rank)
    merged = _running_aggregates_by_tick(
        ranked, keys, timeout=F.max("timeout"), **latest
    ).select(
        *keys,
        "tick",
        sum(map(F.zeroifnull, get_member_values("bags_total"))).alias("bags_total"),
        F.least(*get_member_values("slowest")).alias("slowest"),
        *(
            F.greatest(*get_member_values(name)).alias(name)
            for name in _DISRUPTION_COLUMNS
        ),
        "timeout",
    )
    return _change_intervals(merged, keys, [*_CONTRIBUTION_COLUMNS, "timeout"]).drop(
        KEY_HASH, "until"
    )
