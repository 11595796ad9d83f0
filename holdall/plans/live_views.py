"""Materialized views maintained by streaming jobs, built here by replaying the stored scans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.operators.fleet import is_active
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import (
    AS_OF_SQL,
    EPOCH,
    STATE_AFTER_SCAN,
    WITH_TABLES,
    windows_sql,
)
from holdall.streaming.bags import DedupeJob, LoadOffloadMatchJob, StalledBagsJob
from holdall.streaming.base import StreamJob
from holdall.streaming.flights import EventTimeKpiJob, FleetCoverageJob
from holdall.streaming.itineraries import NotificationChangelogJob


def _replay_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, output: str | None
):
    source = inputs.scan_feed(spark, data_dir)
    return inputs.replay(
        job_cls(spark, source, inputs.resolve_output_dir(spark, output))
    )


def stream_dedupe_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate scans by event ID with a 48-hour state TTL."""
    deduplicated = inputs.replay_in_arrival_order(
        DedupeJob, spark, data_dir, output
    ).result()
    return deduplicated.select(
        "event_id", "ingest_time", "bag_id", "flight_id", "event_type", "event_time"
    )


STREAM_DEDUPE_SCANS_SQL = f"""{WITH_TABLES},
passed(event_id, ingest_time) AS (
    SELECT event_id, min(ingest_time) FROM scans GROUP BY 1
    UNION SELECT event_id, min(s.ingest_time) FROM passed p JOIN scans s USING (event_id)
    WHERE s.ingest_time > p.ingest_time + INTERVAL 48 HOUR GROUP BY 1)
SELECT DISTINCT event_id, ingest_time, bag_id, flight_id, event_type, event_time
FROM scans SEMI JOIN passed USING (event_id, ingest_time)
"""


def stream_event_time_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count scans per flight in 10-second event-time windows with a 10-minute watermark."""
    return inputs.replay_in_arrival_order(
        EventTimeKpiJob, spark, data_dir, output
    ).result()


# No scans are dropped as late data as long as the table fits in one batch.
STREAM_EVENT_TIME_KPIS_SQL = f"""{WITH_TABLES}
SELECT * EXCLUDE (freshness_sec, severity) FROM ({windows_sql("scans", "event_time")})
"""


def stream_fleet_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Incrementally update each flight's bag coverage as bags move between flights."""
    coverage = _replay_job(FleetCoverageJob, spark, data_dir, output).result()
    return coverage.withColumn("is_active", is_active(as_of))


STREAM_FLEET_COVERAGE_SQL = f"""{WITH_TABLES}
SELECT flight_id, count(*) AS bags_total,
       count(*) FILTER (event_type = 'LoadedOnAircraft') AS bags_on_plane,
       count(*) FILTER (event_type = 'CarouselArrived') AS bags_on_tray,
       max(event_time) AS last_event_time, last_event_time >= {AS_OF_SQL} - INTERVAL 7 DAY AS is_active
FROM latest GROUP BY 1
"""


def stream_notification_changelog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a versioned changelog of each itinerary's scan-based state, including withdrawals."""
    job = inputs.replay_in_arrival_order(
        NotificationChangelogJob, spark, data_dir, output
    )
    return job.result()


STREAM_NOTIFICATION_CHANGELOG_SQL = f"""{WITH_TABLES},
arrivals AS (
    SELECT DISTINCT itinerary_id, ingest_time,
           max(struct_pack(event_time, ingest_time, event_id, state := {STATE_AFTER_SCAN}))
               OVER (PARTITION BY itinerary_id ORDER BY ingest_time) AS newest
    FROM scans WHERE itinerary_id <> '' AND event_time > {EPOCH}),
changes AS (
    SELECT itinerary_id, ingest_time AS changed_at, newest.event_id, newest.state AS journey_state,
           lag(newest.state) OVER (PARTITION BY itinerary_id ORDER BY ingest_time) AS previous_state
    FROM arrivals QUALIFY journey_state IS DISTINCT FROM previous_state)
SELECT itinerary_id,
       (row_number() OVER (PARTITION BY itinerary_id ORDER BY changed_at))::INT AS version_no,
       journey_state, previous_state,
       CASE WHEN journey_state NOT IN ('RECOVERING', 'ON_TIME') THEN 'notify'
            WHEN previous_state NOT IN ('RECOVERING', 'ON_TIME') THEN 'withdraw'
            ELSE 'silent' END AS change_kind,
       changed_at, event_id,
       itinerary_id || '|' || journey_state || '|' || version_no AS notification_id
FROM changes
"""


def stream_load_offload_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match load and offload scans by bag and flight, flagging bags with only one of the two."""
    return _replay_job(LoadOffloadMatchJob, spark, data_dir, output).result()


STREAM_LOAD_OFFLOAD_MATCH_SQL = f"""{WITH_TABLES}
SELECT bag_id, flight_id, min(event_time) FILTER (stage_rank = 5) AS loaded_at,
       min(event_time) FILTER (stage_rank = 6) AS offloaded_at,
       CASE WHEN offloaded_at IS NULL THEN 'load_only' WHEN loaded_at IS NULL THEN 'offload_only'
            WHEN offloaded_at < loaded_at THEN 'out_of_order' ELSE 'matched' END AS outcome,
       if(outcome = 'matched', (epoch_us(offloaded_at) - epoch_us(loaded_at)) // 1000000, NULL)
           AS aboard_sec
FROM counted WHERE flight_id <> '' AND stage_rank IN (5, 6) GROUP BY 1, 2
"""


def stream_stalled_bags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Flag bags in the sorting system with no scan for over 30 minutes, until their next scan."""
    return _replay_job(StalledBagsJob, spark, data_dir, output).evaluate(as_of).result()


STREAM_STALLED_BAGS_SQL = f"""{WITH_TABLES},
kept AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY bag_id, event_time
                               ORDER BY ingest_time DESC, event_id DESC) = 1)
SELECT bag_id, event_time AS stalled_at, event_type, scan_point_id,
       lead(event_time) OVER (PARTITION BY bag_id ORDER BY event_time) AS resumed_at
FROM kept
QUALIFY coalesce(resumed_at, {AS_OF_SQL}) > stalled_at + INTERVAL 30 MINUTE
    AND event_type IN ('CheckedIn', 'TransferIn', 'ReassociatedToNextLeg', 'Inducted',
                       'ScreenedAlarm', 'ScreenedCleared')
"""
