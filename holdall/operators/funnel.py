"""Per-flight funnel of distinct bags at or past each stage, compared with the schedule and cutoff."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall import vocabulary as V
from holdall.functions.stages import stage_rank
from holdall.functions.times import (
    as_utc,
    ceil_time,
    floor_time,
    timestamp_lit,
    shift_time,
    whole_units_between,
)
from holdall.functions.values import clamp_non_negative, safe_ratio
from holdall.operators.keyed import with_global_row_number
from holdall.operators.scans import flown, flown_bag_flights, filter_valid_scans
from holdall.sources.folders import materialize

FUNNEL_RANKS = {
    "checked_in": V.STAGE_RANKS[V.CHECKED_IN],
    "inducted": V.STAGE_RANKS[V.INDUCTED],
    "cleared": V.STAGE_RANKS[V.SCREENED_CLEARED],
    "makeup": V.STAGE_RANKS[V.MAKEUP_ARRIVED],
    "loaded": V.STAGE_RANKS[V.LOADED],
}
TICK = timedelta(seconds=10)
UPCOMING = timedelta(hours=6)
# Up to this many flights, a broadcast semi join drops other flights' scans before the shuffle.
_MAX_BROADCAST_FLIGHTS = 200_000

# A rule fires from `lead` before the cutoff (exclusive) while the loaded share is below `share`.
CUTOFF_RULES = (
    {
        "rule_id": "LOW_LOAD_RATE",
        "severity": V.WARN,
        "lead": timedelta(minutes=20),
        "share": 0.95,
    },
    {
        "rule_id": "MISSED_CUTOFF",
        "severity": V.CRITICAL,
        "lead": timedelta(0),
        "share": 1.0,
    },
)


def max_stage_ranks(scans: DataFrame) -> DataFrame:
    """Return the highest stage `rank` and latest scan time for each flight and bag."""
    bags = filter_valid_scans(scans, "bag_id", "flight_id").groupBy(
        "flight_id", "bag_id"
    )
    return bags.agg(
        F.max(stage_rank()).alias("rank"), F.max("event_time").alias("last_event_time")
    )


def stage_counts(scans: DataFrame) -> DataFrame:
    """Count distinct bags at or past each funnel stage per flight, with the latest scan time."""
    bags = max_stage_ranks(scans)
    counts = [
        F.count_if(F.col("rank") >= rank).alias(name)
        for name, rank in FUNNEL_RANKS.items()
    ]
    return bags.groupBy("flight_id").agg(
        *counts, F.max("last_event_time").alias("last_event_time")
    )


def flight_funnel(
    counts: DataFrame, schedules: DataFrame, as_of: datetime
) -> DataFrame:
    """Return funnel metrics for every scheduled flight, including flights with no scans yet."""
    flights = schedules.join(counts, "flight_id", "left").fillna(0, list(FUNNEL_RANKS))
    return flights.select(
        "flight_id",
        "dep_time",
        "bag_cutoff_time",
        "expected_bags",
        *FUNNEL_RANKS,
        _loaded_pct(),
        _missing_bag_count(),
        clamp_non_negative(
            whole_units_between("last_event_time", timestamp_lit(as_of))
        ).alias("freshness_sec"),
    )


def with_loaded_count(schedules: DataFrame, scans: DataFrame) -> DataFrame:
    """Add metrics for the `loaded` stage only, which needs fewer scans than the full funnel."""
    counts = (
        flown_bag_flights(scans).groupBy("flight_id").agg(F.count("*").alias("loaded"))
    )
    flights = schedules.join(counts, "flight_id", "left").fillna(0, ["loaded"])
    return flights.select("*", _loaded_pct(), _missing_bag_count())


def cutoff_alerts(funnel: DataFrame, as_of: datetime) -> DataFrame:
    """Return one alert per flight and cutoff rule firing at `as_of`. Both rules can fire at once."""
    is_firing = (timestamp_lit(as_of) > F.col("armed_after")) & (
        F.col("loaded_pct") < F.col("share")
    )
    evaluated_at = F.lit(as_utc(as_of).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return (
        _explode_cutoff_rules(funnel)
        .filter(is_firing)
        .select(
            F.concat_ws("|", "flight_id", "rule_id", evaluated_at).alias("alert_id"),
            "flight_id",
            "rule_id",
            "severity",
            "expected_bags",
            "loaded",
            "missing",
            F.col("bag_cutoff_time").alias("cutoff_time"),
        )
    )


def cutoff_severity(as_of: datetime) -> Column:
    """Return the highest severity among the cutoff rules firing for a flight at `as_of`, or OK."""
    severity = F.lit(V.OK)
    for rule in CUTOFF_RULES:
        is_armed = F.col("bag_cutoff_time") < timestamp_lit(as_of + rule["lead"])
        is_firing = is_armed & (F.col("loaded_pct") < rule["share"])
        severity = F.when(is_firing, rule["severity"]).otherwise(severity)
    return severity


def upcoming_flights(
    scans: DataFrame,
    schedules: DataFrame,
    as_of: datetime,
    lookahead: timedelta = UPCOMING,
) -> DataFrame:
    """Rank flights departing within `lookahead` of `as_of`, most missing bags first."""
    departures = schedules.filter(
        F.col("dep_time").between(
            timestamp_lit(as_of), timestamp_lit(as_of + lookahead)
        )
    )
    departures = materialize(
        departures.select("flight_id", "dep_time", "expected_bags"), "upcoming"
    )
    if departures.count() <= _MAX_BROADCAST_FLIGHTS:
        scans = scans.join(F.broadcast(departures), "flight_id", "left_semi")
    flights = with_loaded_count(departures, scans)
    order_by = [
        F.desc_nulls_last("missing"),
        F.asc_nulls_last("loaded_pct"),
        F.asc("flight_id"),
    ]
    return with_global_row_number(flights, order_by)


def load_curve(
    scans: DataFrame, schedules: DataFrame, tick: timedelta = TICK
) -> DataFrame:
    """Return each scheduled flight's cumulative loaded count at every tick where it increased."""
    load_counts = _cumulative_load_counts(
        scans, shift_time(floor_time(F.min("event_time"), tick), tick)
    )
    return load_counts.join(
        schedules.select("flight_id", "expected_bags"), "flight_id"
    ).select(
        "flight_id",
        F.col("tick").alias("snapshot_time"),
        "newly_loaded",
        "loaded",
        _loaded_pct(),
    )


def replay_cutoff_alerts(
    scans: DataFrame, schedules: DataFrame, as_of: datetime, tick: timedelta = TICK
) -> DataFrame:
    """Compute when each cutoff rule would have fired if evaluated at every tick up to `as_of`.

    The loaded count never decreases, so a rule fires for one contiguous interval: from when it is
    armed until the loaded share reaches its threshold. Computing only the interval's bounds avoids
    enumerating the ticks.
    """
    flights = schedules.filter(
        (F.col("expected_bags") > 0) & F.col("bag_cutoff_time").isNotNull()
    )
    load_counts = _cumulative_load_counts(scans, ceil_time(F.min("ingest_time"), tick))
    meets_threshold = safe_ratio("loaded", "expected_bags") >= F.col("share")
    intervals = (
        _explode_cutoff_rules(flights.join(load_counts, "flight_id", "left"))
        .groupBy("flight_id", "rule_id", "armed_after")
        .agg(F.min(F.when(meets_threshold, F.col("tick"))).alias("cleared_at"))
    )
    final_tick = floor_time(timestamp_lit(as_of), tick)
    tick_bounds = intervals.select(
        "flight_id",
        "rule_id",
        shift_time(floor_time("armed_after", tick), tick).alias("first_tick"),
        F.least(shift_time("cleared_at", -tick), final_tick).alias("last_tick"),
    )
    return tick_bounds.filter(F.col("first_tick") <= F.col("last_tick")).withColumns(
        {
            "ticks": whole_units_between("first_tick", "last_tick", tick) + 1,
            "still_firing": F.col("last_tick") == final_tick,
        }
    )


def _loaded_pct() -> Column:
    return safe_ratio("loaded", "expected_bags").alias("loaded_pct")


def _missing_bag_count() -> Column:
    return clamp_non_negative(F.col("expected_bags") - F.col("loaded")).alias("missing")


def _explode_cutoff_rules(flights: DataFrame) -> DataFrame:
    rules = [
        F.struct(
            *(
                F.lit(rule[name]).alias(name)
                for name in ("rule_id", "severity", "share")
            ),
            shift_time("bag_cutoff_time", -rule["lead"]).alias("armed_after"),
        )
        for rule in CUTOFF_RULES
    ]
    return flights.select("*", F.inline(F.array(*rules)))


def _cumulative_load_counts(scans: DataFrame, tick_expr: Column) -> DataFrame:
    """Return the running count of loaded bags per flight, windowing over ticks rather than bags."""
    cumulative_window = Window.partitionBy("flight_id").orderBy("tick")
    return (
        flown(scans)
        .groupBy("flight_id", "bag_id")
        .agg(tick_expr.alias("tick"))
        .groupBy("flight_id", "tick")
        .agg(F.count("*").alias("newly_loaded"))
        .withColumn("loaded", F.sum("newly_loaded").over(cumulative_window))
    )
