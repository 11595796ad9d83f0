"""Data quality audits for the input feeds, tag readers and bag loading."""

from pyspark.sql import DataFrame, SparkSession

from holdall.operators import audits, deliveries, drift
from holdall.plans import inputs
from holdall.plans.shared_sql import ALL_MESSAGES, EPOCH, WITH_TABLES
from holdall.sources.schemas import FORMATS_BY_TABLE


def audit_scan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assigned bag legs that lack any of the seven required scans and list those missing."""
    assignments = inputs.assignments(spark, data_dir)
    return audits.scan_completeness(inputs.scans(spark, data_dir), assignments)


AUDIT_SCAN_COMPLETENESS_SQL = f"""{WITH_TABLES}
SELECT bag_id, leg_index, string_agg(event_type, ',' ORDER BY stage_rank) AS absent_types,
       count(*)::INT AS absent_count
FROM (SELECT DISTINCT bag_id, leg_index, unnest(range(1, 8)) AS stage_rank
      FROM current_legs WHERE leg_index IS NOT NULL)
JOIN stages USING (stage_rank)
ANTI JOIN scans USING (bag_id, leg_index, event_type)
GROUP BY 1, 2
"""


def audit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans ingested before their event time, bags without legs and bag count mismatches."""
    plan_dfs = inputs.assignments(spark, data_dir), inputs.schedules(spark, data_dir)
    return audits.audit_feeds(inputs.scans(spark, data_dir), *plan_dfs)


AUDIT_FEED_SQL = f"""{WITH_TABLES}
SELECT 'ingested_early' AS finding, event_id AS subject_id,
       max((epoch_us(event_time) - epoch_us(ingest_time)) // 1000) AS observed,
       NULL::BIGINT AS declared
FROM scans WHERE ingest_time < event_time GROUP BY event_id
UNION ALL SELECT 'no_legs', bag_id, 0, NULL FROM assignments WHERE coalesce(len(legs), 0) = 0
UNION ALL SELECT 'expected_bags_mismatch', flight_id, count(bag_id), expected_bags
FROM schedules LEFT JOIN current_legs USING (flight_id)
GROUP BY flight_id, expected_bags HAVING expected_bags IS DISTINCT FROM count(bag_id)
"""


def late_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans that arrived more than ten minutes out of event-time order."""
    return deliveries.late_scans(inputs.scans(spark, data_dir))


LATE_SCANS_SQL = f"""{WITH_TABLES}
SELECT DISTINCT event_id, ingest_time, bag_id, event_time,
       max(event_time) OVER (ORDER BY epoch_us(ingest_time)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark,
       (epoch_us(high_mark) - epoch_us(event_time)) // 1000 AS behind_ms
FROM counted QUALIFY event_time < high_mark - INTERVAL 10 MINUTE
"""

_WITH_LOADS = f"""{WITH_TABLES},
loads AS (
    SELECT bag_id, flight_id, min(event_time) AS loaded_at FROM counted
    WHERE flight_id <> '' AND event_type = 'LoadedOnAircraft' GROUP BY 1, 2)"""


def misloaded_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bags loaded on a flight that was not in their routing at the time of loading."""
    assignment_log = inputs.assignment_log(spark, data_dir)
    return audits.find_misloaded_bags(inputs.scans(spark, data_dir), assignment_log)


MISLOADED_BAGS_SQL = f"""{_WITH_LOADS},
routed AS (
    SELECT *, (SELECT max(version_id) FROM assignment_log a
               WHERE a.bag_id = loads.bag_id AND published_at <= loaded_at) AS version_id
    FROM loads)
SELECT bag_id, flight_id, loaded_at,
       CASE WHEN version_id IS NULL THEN 'no_assignment'
            WHEN version_id IN (SELECT version_id FROM logged_legs) THEN 'wrong_flight'
            ELSE 'no_legs' END AS reason,
       version_id
FROM routed ANTI JOIN logged_legs USING (version_id, flight_id)
"""


def loads_after_known_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flight's bags loaded after the cutoff in effect at the time of loading."""
    schedule_log = inputs.schedule_log(spark, data_dir)
    return audits.loads_after_known_cutoff(inputs.scans(spark, data_dir), schedule_log)


LOADS_AFTER_KNOWN_CUTOFF_SQL = f"""{_WITH_LOADS},
judged AS (
    SELECT *, (SELECT bag_cutoff_time FROM schedule_log s
               WHERE s.flight_id = loads.flight_id AND published_at <= loaded_at
               ORDER BY version_id DESC LIMIT 1) AS cutoff
    FROM loads)
SELECT flight_id, count(*) AS loaded_bags, count(*) FILTER (cutoff IS NULL) AS unknown_bags,
       count(*) FILTER (loaded_at > cutoff) AS late_bags,
       max((epoch_us(loaded_at) - epoch_us(cutoff)) // 1000000) FILTER (loaded_at > cutoff)
           AS max_late_sec
FROM judged GROUP BY 1
"""


def unscreened_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bags loaded without a screening for that flight, or with an uncleared alarm."""
    return audits.unscreened_loads(inputs.scans(spark, data_dir))


UNSCREENED_LOADS_SQL = f"""{_WITH_LOADS},
screened AS (
    SELECT bag_id, flight_id, loaded_at,
           max(event_time) FILTER (event_type = 'ScreenedCleared') AS cleared_at,
           max(event_time) FILTER (event_type = 'ScreenedAlarm') AS alarm_at
    FROM loads JOIN counted USING (bag_id, flight_id) WHERE event_time <= loaded_at GROUP BY ALL)
SELECT bag_id, flight_id, loaded_at, if(alarm_at IS NULL, 'not_screened', 'open_alarm') AS reason,
       alarm_at
FROM screened WHERE cleared_at IS NULL OR alarm_at >= cleared_at
"""


def audit_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked connections that are impossible or too tight under the current schedule."""
    plan_dfs = inputs.assignments(spark, data_dir), inputs.schedules(spark, data_dir)
    return audits.audit_routing(*plan_dfs)


AUDIT_ROUTINGS_SQL = f"""{WITH_TABLES}
SELECT inbound_flight_id, outbound_flight_id, count(*) AS bags,
       CASE WHEN i.flight_id IS NULL OR o.flight_id IS NULL THEN 'unscheduled_flight'
            WHEN i.airport_dest <> o.airport_origin THEN 'airports_differ'
            WHEN i.arr_time > o.bag_cutoff_time THEN 'lands_after_cutoff'
            WHEN i.arr_time + INTERVAL 45 MINUTE > o.bag_cutoff_time THEN 'too_tight'
       END AS finding,
       (epoch_us(o.bag_cutoff_time) - epoch_us(i.arr_time)) // 1000000 AS seconds_to_cutoff
FROM logged_connections SEMI JOIN assignments USING (version_id)
LEFT JOIN schedules i ON i.flight_id = inbound_flight_id
LEFT JOIN schedules o ON o.flight_id = outbound_flight_id
WHERE finding IS NOT NULL GROUP BY ALL
"""


def scan_point_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unread tags, invalid timestamps, duplicates, delays and confidence per reader."""
    return audits.scan_point_quality(inputs.scans(spark, data_dir))


SCAN_POINT_QUALITY_SQL = f"""{WITH_TABLES}
SELECT coalesce(scan_point_id, '') AS scan_point_id, coalesce(reader_type, '') AS reader_type,
       count(*) AS deliveries, count(*) - count(DISTINCT event_id) AS repeats,
       count(*) FILTER (coalesce(bag_id, '') = '') AS no_tag,
       count(*) FILTER (is_bad) AS bad_clock,
       count(*) FILTER (NOT is_bad AND ingest_time > event_time + INTERVAL 120 SECOND) AS delayed,
       avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence
FROM (SELECT *, event_time IS NULL OR event_time <= {EPOCH} OR event_time > ingest_time AS is_bad
      FROM scans)
GROUP BY 1, 2
"""


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, missing and retyped fields in raw topics, which load jobs ignore or default."""
    declared_formats = [fmt for formats in FORMATS_BY_TABLE.values() for fmt in formats]
    return drift.schema_drift(inputs.all_messages(spark, data_dir), declared_formats)


TOPIC_SCHEMA_DRIFT_SQL = f"""
WITH declared AS (
    SELECT topic, regexp_extract_all(fields, '[a-z_]+') AS names FROM (VALUES
        ('scans', 'event_id bag_id itinerary_id customer_id flight_id leg_index airport event_type
                   event_time ingest_time scan_point_id reader_type confidence attributes'),
        ('schedule', 'flight_id airport_origin airport_dest dep_time arr_time bag_cutoff_time
                      expected_bags'),
        ('assignment', 'bag_id itinerary_id customer_id bags_in_itinerary legs'),
        ('bag_latest', 'bag_id itinerary_id customer_id flight_id leg_index event_type airport
                        event_time ingest_time attributes'),
        ('flight_kpis', 'flight_id window_start window_end events loaded missing freshness_sec
                         severity'),
        ('alerts', 'flight_id window_start window_end severity missing'),
        ('notifications', 'itinerary_id journey_state last_event_type last_airport last_event_time
                           updated_at')) listed(topic, fields)),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS total
    FROM (SELECT *, CASE WHEN json_valid(message_value) THEN message_value END AS doc
          FROM ({ALL_MESSAGES}))
    JOIN declared USING (topic) WHERE json_type(doc) = 'OBJECT'),
members AS (
    SELECT topic, message_id, received_at, total, names,
           unnest(names || json_keys(doc)) AS field_name,
           unnest(['absent' FOR name IN names] || json_type(doc, '$.*')) AS kind,
           generate_subscripts(names || json_keys(doc), 1) AS place
    FROM objects)
SELECT topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       list_contains(any_value(names), field_name) AS is_declared, count(*) AS messages,
       count(*) / any_value(total) AS topic_share, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM (FROM members QUALIFY place = max(place) OVER (PARTITION BY topic, message_id, field_name))
GROUP BY 1, 2, 3
"""
