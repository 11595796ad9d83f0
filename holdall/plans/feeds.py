"""Publish and export the feeds, and maintain their stored logs."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.values import get_attribute, entry_count
from holdall.jobs import publishing, topic_upkeep
from holdall.jobs.daily_merge import DailyMerge
from holdall.jobs.retention import ScanLog
from holdall.operators import deliveries
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, EPOCH, WITH_TABLES, WITH_TOPICS
from holdall.sources.dataset import read_table
from holdall.sources.schemas import (
    ASSIGNMENT_FORMAT,
    BAG_LATEST_FORMAT,
    SCHEDULE_FORMAT,
)
from holdall.sources.tables import save

log = logging.getLogger(__name__)

# An initial backfill followed by two incremental runs.
PUBLISH_RUN_TIMES = tuple(
    EXTRACT_END - timedelta(hours=hours) for hours in (24, 1, 0.5)
)


def publish_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: publishing.Topics | None = None,
) -> DataFrame:
    """Publish schedules, assignments and scans as keyed JSON, and read the messages back.

    `time_text` and `entry_count` are parsed from the published JSON, as a consumer would see them.
    """
    plan_dfs = inputs.schedule_log(spark, data_dir), inputs.assignment_log(
        spark, data_dir
    )
    scans = inputs.scans(spark, data_dir)
    output = inputs.resolve_output_dir(spark, output)
    messages, report = publishing.publish_topics(*plan_dfs, scans, output, topics)
    inputs.log_report(log, report)
    partial_schema = """
        dep_time string, event_time string, legs array<struct<>>, attributes map<string, string>
    """
    return messages.withColumn(
        "read", F.from_json("message_value", partial_schema)
    ).select(
        *messages.columns,
        F.coalesce("read.dep_time", "read.event_time").alias("time_text"),
        (entry_count("read.legs") + entry_count("read.attributes")).alias(
            "entry_count"
        ),
    )


def publish_due_scans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: Sequence[datetime] = PUBLISH_RUN_TIMES,
    topics: publishing.Topics | None = None,
) -> DataFrame:
    """At each run time, publish newly due scans and their related schedules and assignments."""
    publisher = publishing.DueScanPublisher(
        spark, inputs.resolve_output_dir(spark, output), topics
    )
    plan_dfs = inputs.schedule_log(spark, data_dir), inputs.assignment_log(
        spark, data_dir
    )
    for run_time in run_at:
        publisher.run(inputs.scans(spark, data_dir), *plan_dfs, run_time)
    return publisher.result()


PUBLISH_DUE_SCANS_SQL = f"""{WITH_TABLES},
runs(run_at) AS (VALUES (TIMESTAMP '2026-03-09 12:00:00'), (TIMESTAMP '2026-03-10 11:00:00'),
                        (TIMESTAMP '2026-03-10 11:30:00')),
sent AS (
    SELECT run_at, bag_id, flight_id
    FROM counted ASOF JOIN runs ON event_time - INTERVAL 30 SECOND <= run_at)
SELECT run_at, 'scans' AS topic, bag_id AS message_key, count(*) AS messages,
       NULL::BIGINT AS version_id
FROM sent GROUP BY run_at, bag_id
UNION SELECT run_at, 'schedule', flight_id, 1, version_id FROM sent JOIN schedules USING (flight_id)
UNION SELECT run_at, 'assignment', bag_id, 1, version_id FROM sent JOIN assignments USING (bag_id)
"""


def export_scans_ndjson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all scans as newline-delimited JSON, and read them back with timestamps as strings."""
    output = inputs.resolve_output_dir(spark, output)
    log.info(
        "exported to %s", publishing.export_scans(inputs.scans(spark, data_dir), output)
    )
    exported_df = publishing.read_export(spark, output, times_as_text=True)
    return inputs.with_attribute_count(
        exported_df.withColumn("remark", get_attribute("remark"))
    )


EXPORT_SCANS_NDJSON_SQL = f"""{WITH_TABLES}
SELECT event_id, bag_id, itinerary_id, customer_id, flight_id, leg_index, airport, event_type,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%g+00:00') AS event_time,
       strftime(ingest_time, '%Y-%m-%dT%H:%M:%S.%g+00:00') AS ingest_time,
       scan_point_id, reader_type, round_even(confidence * 10000, 0) / 10000 AS confidence,
       coalesce(cardinality(attributes), 0)::INT AS attribute_count, attributes['remark'] AS remark
FROM scans
"""


def compact_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the schedule, assignment and bag-state topics to the latest message per key."""
    plan_topics = [SCHEDULE_FORMAT.topic, ASSIGNMENT_FORMAT.topic]
    plan_df = read_table(spark, data_dir, "plan_messages").filter(
        F.col("topic").isin(plan_topics)
    )
    changelog_df = read_table(spark, data_dir, "changelog_messages")
    messages = plan_df.union(
        changelog_df.filter(F.col("topic") == BAG_LATEST_FORMAT.topic)
    )
    return topic_upkeep.compact_topics(
        messages, inputs.resolve_output_dir(spark, output)
    )


COMPACT_TOPICS_SQL = """
SELECT topic, message_key, message_id, make_timestamp(epoch_us(received_at)) AS received_at,
       message_value, count(*) OVER same_key - 1 AS superseded
FROM (SELECT * FROM plan_messages WHERE topic IN ('schedule', 'assignment')
      UNION ALL SELECT * FROM changelog_messages WHERE topic = 'bag_latest')
WHERE message_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, message_key)
QUALIFY message_id = max(message_id) OVER same_key AND message_value IS NOT NULL
"""


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every message that the serving load jobs reject, with its rejection reason."""
    message_dfs = [
        read_table(spark, data_dir, name)
        for name in ("scan_messages", "changelog_messages")
    ]
    rejected_df, report = topic_upkeep.quarantine_messages(
        *message_dfs, inputs.resolve_output_dir(spark, output)
    )
    inputs.log_report(log, report)
    return rejected_df


def _rejection_reason_sql(
    source_table: str, topic_cte: str, key_col: str, time_col: str
) -> str:
    return f"""
    SELECT '{source_table}' AS source_table, message_id, topic,
           CASE WHEN doc IS NULL THEN 'broken_json' WHEN has_bad_field THEN 'bad_field'
                WHEN coalesce({key_col}, '') = '' THEN 'empty_id'
                WHEN coalesce({time_col}, {EPOCH}) <= {EPOCH} THEN 'bad_time' END AS reason,
           message_key, message_value
    FROM {topic_cte}"""


QUARANTINE_MESSAGES_SQL = f"""{WITH_TOPICS}
SELECT * FROM (
    {_rejection_reason_sql("scan_messages", "scan_topic", "bag_id", "event_time")}
    UNION ALL {_rejection_reason_sql("changelog_messages", "bag_topic", "bag_id", "event_time")}
    UNION ALL {_rejection_reason_sql("changelog_messages", "kpi_topic", "flight_id", "window_start")}
    UNION ALL {_rejection_reason_sql("changelog_messages", "alert_topic", "flight_id", "window_start")}
    UNION ALL
    {_rejection_reason_sql("changelog_messages", "notification_topic", "itinerary_id", "last_event_time")})
WHERE reason IS NOT NULL AND (message_value IS NOT NULL OR source_table = 'scan_messages')
"""


def dedupe_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and save the scans, keeping each one's first delivery and its delivery count."""
    deduped_df = deliveries.dedupe_scans(inputs.scans(spark, data_dir))
    saved_df = save(
        deduped_df, f"{inputs.resolve_output_dir(spark, output)}/unique_scans"
    )
    output_cols = [
        "event_id",
        "bag_id",
        "flight_id",
        "event_type",
        "event_time",
        "ingest_time",
    ]
    return saved_df.select(*output_cols, "deliveries", "last_ingest_time")


DEDUPE_SCANS_SQL = f"""{WITH_TABLES}
SELECT event_id, bag_id, flight_id, event_type, event_time, ingest_time,
       count(*) OVER copies AS deliveries, max(ingest_time) OVER copies AS last_ingest_time
FROM scans WINDOW copies AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
"""


def merge_bag_latest_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each ingest date's scans into the latest-scan table, and return the merge log."""
    merge_job = DailyMerge(spark, inputs.resolve_output_dir(spark, output))
    merge_job.merge(inputs.scans(spark, data_dir))
    return merge_job.log.read()


MERGE_BAG_LATEST_DAILY_SQL = f"""{WITH_TABLES},
bag_days AS (
    SELECT ingest_time::DATE AS load_date, count(*) AS scans,
           max((event_time, ingest_time, event_id)) AS newest,
           max(newest) OVER (PARTITION BY bag_id ORDER BY load_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
    FROM counted GROUP BY load_date, bag_id)
SELECT load_date, sum(scans)::BIGINT AS scans, count(*) FILTER (stored IS NULL) AS inserted,
       count(*) FILTER (newest > stored) AS updated, count(*) FILTER (newest <= stored) AS stale,
       (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS table_rows
FROM bag_days GROUP BY load_date
"""


def scan_history_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Store the scan log, apply seven-day retention, and count retained and expired rows by day."""
    scan_log = ScanLog(spark, inputs.resolve_output_dir(spark, output))
    scan_log.store(inputs.scans(spark, data_dir))
    scan_log.expire(as_of)
    return scan_log.report()


SCAN_HISTORY_RETENTION_SQL = f"""{WITH_TABLES}
SELECT ingest_time::DATE AS ingest_date, count(*) AS rows_stored,
       count(*) FILTER (NOT is_kept) AS rows_expired, count(*) FILTER (is_kept) AS rows_kept,
       min(ingest_time) FILTER (is_kept) AS oldest_kept
FROM (SELECT *, ingest_time >= {AS_OF_SQL} - INTERVAL 7 DAY AS is_kept FROM scans) GROUP BY 1
"""
