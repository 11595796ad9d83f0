"""Dashboard panels over the serving tables, computed for every bag, flight or passenger at once.

`by` lists the columns that identify a dashboard page; if empty, the panel covers all input rows.
Every top-N list has a unique sort key, so results are deterministic across refreshes.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.stages import display_stage, is_problem_state, has_event_type
from holdall.functions.times import (
    MINUTE,
    format_time,
    floor_time,
    timestamp_lit,
    utc_date,
)
from holdall.functions.values import (
    get_attribute,
    explode_with_rollup,
    is_non_empty,
    empty_if_null,
    percent,
)
from holdall.operators.keyed import skew_safe_join, top_n_per_key, top_n_rows
from holdall.vocabulary import CAROUSEL_ARRIVED, DISPLAY_STAGES, LOADED, OTHER_STAGE

PASSENGER_VIEW = ("customer_id", "flight_filter")
STATUS_COLUMNS = (
    "journey_state",
    "latest_event",
    "latest_event_time",
    "connection_airport",
    "risk_reason",
)


def bag_ids(bag_latest: DataFrame, limit: int = 500) -> DataFrame:
    return bag_latest.select("bag_id").orderBy("bag_id").limit(limit)


def flight_ids(bag_latest: DataFrame) -> DataFrame:
    return bag_latest.select("flight_id").distinct()


def passenger_ids(bag_latest: DataFrame, limit: int = 500) -> DataFrame:
    passengers = (
        bag_latest.select("customer_id").filter(is_non_empty("customer_id")).distinct()
    )
    return passengers.orderBy("customer_id").limit(limit)


def passenger_views(df: DataFrame) -> DataFrame:
    """Emit each row that has a customer ID twice, with `flight_filter` as its flight and as '__all'."""
    passenger_rows = df.filter(is_non_empty("customer_id"))
    return passenger_rows.withColumn("flight_filter", explode_with_rollup("flight_id"))


def with_itinerary_status(bags: DataFrame, itinerary_status: DataFrame) -> DataFrame:
    """Add each bag's itinerary status, which is null unless the itinerary is disrupted."""
    return skew_safe_join(
        bags, itinerary_status.select("itinerary_id", *STATUS_COLUMNS), "itinerary_id"
    )


def bag_history(
    scans: DataFrame, order_by: Sequence[str], limit: int = 200
) -> DataFrame:
    """Return each bag's first `limit` scans in the given order, formatted for display."""
    display_rows = scans.select(
        "bag_id",
        *(F.col(name).alias(f"_{name}") for name in order_by),
        F.col("event_time").alias("time_text"),
        empty_if_null("event_type").alias("stage"),
        empty_if_null("airport").alias("airport"),
        empty_if_null("flight_id").alias("flight_id"),
        F.zeroifnull("leg_index").alias("leg"),
        empty_if_null("reader_type").alias("reader_type"),
        (F.rint(F.zeroifnull("confidence") * 1000) / 1000).alias("confidence"),
        empty_if_null(get_attribute("container_id")).alias("container"),
        *(
            empty_if_null(get_attribute(name)).alias(name)
            for name in ("belt", "carousel", "terminal")
        ),
    )
    first_scans = top_n_per_key(
        display_rows, ["bag_id"], [f"_{name}" for name in order_by], limit
    )
    first_scans = first_scans.withColumn("time_text", format_time("time_text"))
    return first_scans.select(
        "bag_id", "row_no", *display_rows.columns[1 + len(order_by) :]
    )


def bag_summary(bag_latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the bag count, the percentages on the plane and on the carousel, and counts per stage."""
    total = F.count("*")
    stages = [*DISPLAY_STAGES, OTHER_STAGE]
    return (
        bag_latest.withColumn("stage", display_stage())
        .groupBy(*by)
        .agg(
            total.alias("total_bags"),
            percent(F.count_if(has_event_type(LOADED)), total).alias("pct_on_plane"),
            percent(F.count_if(has_event_type(CAROUSEL_ARRIVED)), total).alias(
                "pct_on_carousel"
            ),
            *(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages),
        )
    )


def stage_totals(bag_latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the non-empty stages by bag count. A page has at most five stages."""
    totals = bag_latest.groupBy(*by, display_stage().alias("stage")).agg(
        F.count("*").alias("bags")
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("bags"), "stage")
    return totals.withColumn("row_no", F.row_number().over(rank_window))


def most_recent_bags(
    bag_latest: DataFrame, by: Sequence[str] = (), limit: int = 300
) -> DataFrame:
    """Return the most recently scanned bags, with `row_no` and their display `stage`."""
    order_by = [F.desc("event_time"), "bag_id"]
    return _top_n(bag_latest, by, order_by, limit).withColumn("stage", display_stage())


def disrupted_itineraries(
    bag_latest: DataFrame,
    itinerary_status: DataFrame,
    by: Sequence[str] = (),
    limit: int = 50,
) -> DataFrame:
    """Return the most recent disrupted itineraries for the given bags."""
    itineraries = bag_latest.select(*by, "itinerary_id").distinct()
    status = itinerary_status.select("itinerary_id", *STATUS_COLUMNS)
    disrupted = skew_safe_join(itineraries, status, "itinerary_id", "inner")
    most_recent = _top_n(
        disrupted, by, [F.desc("latest_event_time"), "itinerary_id"], limit
    )
    return most_recent.select(*by, "row_no", "itinerary_id", *STATUS_COLUMNS)


def scans_per_minute(
    bag_events: DataFrame, start: datetime, end: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Count scans per minute from `start` to `end`, inclusive. Minutes with no scans are omitted."""
    bounds = timestamp_lit(start), timestamp_lit(end)
    in_range = bag_events.filter(F.col("event_time").between(*bounds))
    if "date" in in_range.columns:
        # The stored table is partitioned by date, so this filter enables partition pruning.
        in_range = in_range.filter(F.col("date").between(*map(utc_date, bounds)))
    minute = floor_time("event_time", MINUTE).alias("minute_start")
    return in_range.groupBy(*by, minute).agg(F.count("*").alias("events"))


def windows_by_missing(flight_kpis: DataFrame, limit: int = 50) -> DataFrame:
    """Return the windows with the most non-load scans. A flight can appear more than once."""
    windows = flight_kpis.select(
        "flight_id",
        F.col("dep_time").alias("window_start"),
        "loaded_pct",
        "missing_bags",
        "freshness_sec",
    )
    return top_n_rows(
        windows, [F.desc("missing_bags"), "flight_id", "window_start"], limit
    )


def itineraries_at_risk(itinerary_status: DataFrame, limit: int = 100) -> DataFrame:
    at_risk = itinerary_status.filter(is_problem_state()).select(
        "itinerary_id", "journey_state", "risk_reason", "latest_event_time"
    )
    return top_n_rows(at_risk, [F.desc("latest_event_time"), "itinerary_id"], limit)


def alert_log(alerts: DataFrame, limit: int = 200) -> DataFrame:
    recent_alerts = top_n_rows(
        alerts, [F.desc("created_at"), "flight_id", "payload"], limit
    )
    time_text = format_time("created_at").alias("time_text")
    return recent_alerts.select("row_no", time_text, "flight_id", "severity", "payload")


def _top_n(
    df: DataFrame, by: Sequence[str], order_by: Sequence, limit: int
) -> DataFrame:
    return (
        top_n_per_key(df, by, order_by, limit)
        if by
        else top_n_rows(df, order_by, limit)
    )
