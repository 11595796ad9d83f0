"""Replay the scan topic through the three changelog jobs, individually or as a full deployment."""

from pyspark.sql import DataFrame, SparkSession

from holdall.plans import inputs
from holdall.plans.shared_sql import (
    EPOCH,
    NEWEST_FIRST,
    STATE_AFTER_SCAN,
    WITH_TOPICS,
    windows_sql,
)
from holdall.streaming.base import StreamJob
from holdall.streaming.changelogs import (
    BagLatestJob,
    FlightKpiAlertJob,
    ItineraryStatusJob,
)
from holdall.streaming.deployment import Deployment


def _replay_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, output: str | None
):
    feed = inputs.message_feed(spark, data_dir, "scan_messages")
    return inputs.replay(job_cls(spark, feed, inputs.resolve_output_dir(spark, output)))


def _latest_scan_sql(key_col: str) -> str:
    return f"""
    SELECT * FROM accepted_scans WHERE {key_col} <> ''
    QUALIFY row_number() OVER (
        PARTITION BY {key_col} ORDER BY {NEWEST_FIRST} NULLS LAST, message_id DESC) = 1"""


def bag_latest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a changelog of each bag's latest scan from raw scans and return its current state."""
    return inputs.with_attribute_count(
        _replay_job(BagLatestJob, spark, data_dir, output).result()
    )


BAG_LATEST_JOB_SQL = f"""{WITH_TOPICS}
SELECT bag_id, itinerary_id, customer_id, flight_id, leg_index, event_type, airport,
       event_time, ingest_time, attributes AS attribute_count
FROM ({_latest_scan_sql("bag_id")})
"""


def flight_kpi_alert_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build flight KPI and alert changelogs from raw scans and return the current window KPIs."""
    return _replay_job(FlightKpiAlertJob, spark, data_dir, output).result()


FLIGHT_KPI_ALERT_JOB_SQL = f"{WITH_TOPICS} {windows_sql('accepted_scans')}"


def flight_alert_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the alert changelog from raw scans and return flight windows with a non-OK severity."""
    return _replay_job(FlightKpiAlertJob, spark, data_dir, output).alerts()


FLIGHT_ALERT_CHANGELOG_SQL = f"""{WITH_TOPICS}
SELECT flight_id, window_start, window_end, severity, missing
FROM ({windows_sql("accepted_scans")}) WHERE severity <> 'OK'
"""


def itinerary_status_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the notification changelog from raw scans and return the active notifications."""
    return _replay_job(ItineraryStatusJob, spark, data_dir, output).result()


_NOTIFIED_SQL = f"""
SELECT itinerary_id, {STATE_AFTER_SCAN} AS journey_state, event_type AS last_event_type,
       airport AS last_airport, event_time AS last_event_time, ingest_time AS updated_at
FROM ({_latest_scan_sql("itinerary_id")})
WHERE journey_state NOT IN ('RECOVERING', 'ON_TIME')
"""
ITINERARY_STATUS_JOB_SQL = f"{WITH_TOPICS} {_NOTIFIED_SQL}"


def serving_tables_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the three changelog jobs and five load jobs, and summarise the serving tables."""
    feed = inputs.message_feed(spark, data_dir, "scan_messages")
    return inputs.replay(
        Deployment(spark, feed, inputs.resolve_output_dir(spark, output))
    ).result()


SERVING_TABLES_END_TO_END_SQL = f"""{WITH_TOPICS},
windows AS ({windows_sql("accepted_scans")}),
served(table_name, id, main_time) AS (
    SELECT 'bag_events', bag_id, event_time FROM scan_topic
    WHERE bag_id <> '' AND event_time > {EPOCH} AND NOT has_bad_field
    UNION ALL SELECT 'bag_latest', bag_id, event_time FROM ({_latest_scan_sql("bag_id")})
    UNION ALL SELECT 'flight_kpis', flight_id, window_start FROM windows
    UNION ALL SELECT 'alerts', flight_id, window_start FROM windows WHERE missing > 0
    UNION ALL SELECT 'itinerary_status', itinerary_id, last_event_time FROM ({_NOTIFIED_SQL}))
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS id_count,
       date_trunc('second', max(main_time)) AS newest_time
FROM unnest(['bag_events', 'bag_latest', 'flight_kpis', 'alerts', 'itinerary_status']) t(table_name)
LEFT JOIN served USING (table_name) GROUP BY table_name
"""
