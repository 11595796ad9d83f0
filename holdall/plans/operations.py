"""Network-wide operations queries: fleet coverage, worst KPI windows, alerts and monitors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.operators import fleet, kpis, panels, serving
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END, EXTRACT_START
from holdall.plans.shared_sql import AS_OF_SQL, WITH_TABLES, percent_sql


def _active_coverage(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return fleet.active_coverage(
        serving.build_bag_latest(inputs.scans(spark, data_dir)), as_of
    )


_WITH_COVERAGE = f"""{WITH_TABLES},
coverage AS (
    SELECT flight_id, count(*) AS bags_total,
           count(*) FILTER (event_type = 'LoadedOnAircraft') AS bags_on_plane,
           count(*) FILTER (event_type = 'CarouselArrived') AS bags_on_tray,
           {percent_sql("bags_on_plane", "bags_total")} AS pct_on_plane,
           {percent_sql("bags_on_tray", "bags_total")} AS pct_on_tray
    FROM latest GROUP BY 1 HAVING max(event_time) >= {AS_OF_SQL} - INTERVAL 7 DAY)"""


def fleet_headline(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Count active, under-loaded and under-delivered flights."""
    return fleet.coverage_summary(_active_coverage(spark, data_dir, as_of))


FLEET_HEADLINE_SQL = f"""{_WITH_COVERAGE}
SELECT count(*) AS active_flights,
       count(*) FILTER (bags_on_tray = 0 AND bags_on_plane > 0
                        AND 10 * bags_on_plane < 9 * bags_total) AS under_loaded,
       count(*) FILTER (bags_on_tray > 0 AND 10 * bags_on_tray < 9 * bags_total) AS under_delivered
FROM coverage
"""


def fleet_pre_departure(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Return up to 100 flights with bags still to load, lowest loaded percentage first."""
    return fleet.pre_departure_flights(_active_coverage(spark, data_dir, as_of))


FLEET_PRE_DEPARTURE_SQL = f"""{_WITH_COVERAGE}
SELECT (row_number() OVER (ORDER BY pct_on_plane, flight_id))::INT AS row_no,
       flight_id, bags_total, bags_on_plane, pct_on_plane, bags_on_tray
FROM coverage WHERE bags_on_tray = 0 AND bags_on_plane < bags_total QUALIFY row_no <= 100
"""


def fleet_in_flight(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Return up to 100 flights with bags on board and none delivered, least loaded first."""
    return fleet.in_flight_coverage(_active_coverage(spark, data_dir, as_of))


FLEET_IN_FLIGHT_SQL = f"""{_WITH_COVERAGE}
SELECT (row_number() OVER (ORDER BY pct_on_plane, flight_id))::INT AS row_no,
       flight_id, bags_total, bags_on_plane, pct_on_plane
FROM coverage WHERE bags_on_tray = 0 AND bags_on_plane > 0 QUALIFY row_no <= 100
"""


def fleet_arrived(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Return the 100 arrived flights with the lowest percentage of bags on the carousel."""
    return fleet.arrived(_active_coverage(spark, data_dir, as_of))


FLEET_ARRIVED_SQL = f"""{_WITH_COVERAGE}
SELECT (row_number() OVER (ORDER BY pct_on_tray, flight_id))::INT AS row_no,
       flight_id, bags_total, bags_on_tray, pct_on_tray, bags_on_plane
FROM coverage WHERE bags_on_tray > 0 QUALIFY row_no <= 100
"""


def ops_flights_by_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 flight windows with the most non-load scans."""
    return panels.windows_by_missing(
        serving.build_flight_kpis(inputs.scans(spark, data_dir))
    )


OPS_FLIGHTS_BY_MISSING_SQL = f"""{WITH_TABLES}
SELECT (row_number() OVER (ORDER BY missing DESC, flight_id, window_start))::INT AS row_no,
       flight_id, window_start, loaded / events AS loaded_pct, missing AS missing_bags,
       freshness_sec
FROM windows QUALIFY row_no <= 50
"""


def ops_latest_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently scanned bags across the network."""
    recent_bags = panels.most_recent_bags(
        serving.build_bag_latest(inputs.scans(spark, data_dir)), limit=50
    )
    return recent_bags.select(
        "row_no", "bag_id", "flight_id", "airport", "event_type", "event_time"
    )


OPS_LATEST_BAGS_SQL = f"""{WITH_TABLES}
SELECT (row_number() OVER (ORDER BY event_time DESC, bag_id))::INT AS row_no,
       bag_id, flight_id, airport, event_type, event_time
FROM latest QUALIFY row_no <= 50
"""


def itineraries_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently scanned at-risk, delayed or exception itineraries."""
    return panels.itineraries_at_risk(
        serving.build_itinerary_status(inputs.scans(spark, data_dir))
    )


ITINERARIES_AT_RISK_SQL = f"""{WITH_TABLES}
SELECT (row_number() OVER (ORDER BY latest_event_time DESC, itinerary_id))::INT AS row_no,
       itinerary_id, journey_state, risk_reason, latest_event_time
FROM statuses QUALIFY row_no <= 100
"""


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent alerts with their payloads."""
    return panels.alert_log(serving.build_alerts(inputs.scans(spark, data_dir)))


ALERT_LOG_SQL = f"""{WITH_TABLES}
SELECT (row_number() OVER (ORDER BY window_end DESC, flight_id))::INT AS row_no,
       window_end::VARCHAR AS time_text, flight_id, severity,
       printf('{{"missing":%d,"window_start":"%s","window_end":"%s"}}',
              missing, window_start::VARCHAR, window_end::VARCHAR) AS payload
FROM windows WHERE missing > 0 QUALIFY row_no <= 200
"""


def alert_monitors(
    spark: SparkSession,
    data_dir: str,
    since: datetime = EXTRACT_START,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Evaluate critical, warning and freshness monitors each minute with a two-minute lookback."""
    return kpis.monitor_timeline(
        kpis.flight_kpis(inputs.scans(spark, data_dir)), since, as_of
    )


ALERT_MONITORS_SQL = f"""{WITH_TABLES}
SELECT checked_at, count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (severity = 'WARN') AS warn_alerts,
       coalesce(max(freshness_sec), 0) AS max_freshness_sec,
       max_freshness_sec > 60 AS freshness_degraded
FROM generate_series(TIMESTAMP '2026-03-01', {AS_OF_SQL}, INTERVAL 1 MINUTE) minutes(checked_at)
LEFT JOIN windows ON window_end > checked_at - INTERVAL 2 MINUTE AND window_end <= checked_at
GROUP BY 1
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each flight's ten-second alerts into actionable episodes."""
    return kpis.alert_episodes(kpis.flight_kpis(inputs.scans(spark, data_dir)))


ALERT_EPISODES_SQL = f"""{WITH_TABLES},
marked AS (
    SELECT *, coalesce(window_start > INTERVAL 2 MINUTE + lag(window_start) OVER (
                  PARTITION BY flight_id ORDER BY window_start), true) AS opens
    FROM windows WHERE missing > 0),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY flight_id ORDER BY window_start) AS episode
    FROM marked)
SELECT flight_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS alerts, count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
       sum(missing)::BIGINT AS missing, max(freshness_sec) AS max_freshness_sec
FROM numbered GROUP BY flight_id, episode
"""
