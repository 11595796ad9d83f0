"""End-to-end pipelines that connect publishers, topics and jobs as in a production deployment."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.values import is_non_empty
from holdall.jobs import publishing
from holdall.jobs.topic_cleaning import POLICIES, CleanupPolicy, clean_topic
from holdall.operators.keyed import union_by_name
from holdall.plans import inputs
from holdall.plans.cutoffs import CUTOFF_ALERTS_SQL
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.journeys import BAG_STAGE_JOB_SQL, JOURNEY_STATUS_JOB_SQL
from holdall.plans.shared_sql import (
    ALL_MESSAGES,
    AS_OF_SQL,
    EPOCH,
    NEWEST_FIRST,
    WITH_TABLES,
)
from holdall.session import run_concurrently
from holdall.sources.topics import FolderTopic, Topic
from holdall.streaming.base import JobGroup
from holdall.streaming.deployment import Deployment
from holdall.streaming.journey_deployment import JourneyDeployment
from holdall.streaming.loads import AssignmentsLoad, SchedulesLoad


def publish_and_serve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: publishing.Topics | None = None,
) -> DataFrame:
    """Publish and consume the three feeds, then count the resulting table rows per flight."""
    output = inputs.resolve_output_dir(spark, output)
    plan_dfs = inputs.schedule_log(spark, data_dir), inputs.assignment_log(
        spark, data_dir
    )
    publisher = publishing.FeedPublisher(spark, output, topics)
    publisher.run(*plan_dfs, inputs.scans(spark, data_dir))

    sources = {
        name: topic.as_source() for name, topic in publisher.outbox.topics.items()
    }
    schedules_job = SchedulesLoad(spark, sources["schedule"], output)
    assignments_job = AssignmentsLoad(spark, sources["assignment"], output)
    deployment = Deployment(spark, sources["scans"], output)
    first_tier, *downstream_tiers = deployment.tiers
    consumers = JobGroup(
        spark,
        deployment.source,
        [*first_tier, schedules_job, assignments_job],
        *downstream_tiers,
    )
    consumers.drain(
        inputs.state_partitions(spark, inputs.scan_feed(spark, data_dir).location)
    )

    serving_tables = deployment.dashboards()
    dfs_by_metric = {
        "assigned_legs": assignments_job.result().select(F.inline("legs")),
        "scans": serving_tables.bag_events,
        "latest_bags": serving_tables.bag_latest,
        "kpi_windows": serving_tables.flight_kpis,
        "alerts": serving_tables.alerts,
    }
    schedule_cols = ["dep_time", "bag_cutoff_time", "expected_bags"]
    flag_dfs = [
        df.select("flight_id", F.lit(1).alias(name))
        for name, df in dfs_by_metric.items()
    ]
    union_df = union_by_name(
        schedules_job.result().select("flight_id", *schedule_cols), *flag_dfs
    )
    return (
        union_df.filter(is_non_empty("flight_id"))
        .groupBy("flight_id")
        .agg(
            *(F.max(name).alias(name) for name in schedule_cols),
            *(F.count(name).alias(name) for name in dfs_by_metric),
        )
    )


PUBLISH_AND_SERVE_SQL = f"""{WITH_TABLES},
sent AS (
    SELECT * FROM (SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time,
                                     date_trunc('millisecond', ingest_time) AS ingest_time)
                   FROM counted)
    WHERE event_time > {EPOCH}),
placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ingest_time) AS window_start,
           row_number() OVER (PARTITION BY bag_id ORDER BY {NEWEST_FIRST}) = 1 AS is_latest
    FROM sent),
legs AS (SELECT flight_id, count(*) AS n FROM current_legs GROUP BY 1)
SELECT flight_id, date_trunc('millisecond', dep_time) AS dep_time,
       date_trunc('millisecond', bag_cutoff_time) AS bag_cutoff_time, expected_bags,
       coalesce(n, 0) AS assigned_legs, count(event_id) AS scans,
       count(*) FILTER (is_latest) AS latest_bags, count(DISTINCT window_start) AS kpi_windows,
       count(DISTINCT window_start) FILTER (stage_rank IS DISTINCT FROM 5) AS alerts
FROM schedules FULL JOIN legs USING (flight_id) FULL JOIN placed USING (flight_id)
WHERE flight_id <> '' GROUP BY 1, 2, 3, 4, 5
"""


def designed_jobs_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
    changelog: str | Topic | None = None,
    alert_changelog: str | Topic | None = None,
    topic: str | Topic | None = None,
) -> DataFrame:
    """Run the stage, funnel and journey jobs together and return their topics' current state."""
    deployment = inputs.replay_in_arrival_order(
        JourneyDeployment,
        spark,
        data_dir,
        output,
        lambda: inputs.assignment_log(spark, data_dir),
        lambda: inputs.schedule_log(spark, data_dir),
        changelog,
        alert_changelog,
        topic,
    )
    return deployment.evaluate(as_of).result()


DESIGNED_JOBS_END_TO_END_SQL = f"""
WITH bag_scans AS (
    FROM main.bag_scans QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1)
SELECT 'bag_latest' AS topic, bag_id AS subject_id, stage AS state FROM ({BAG_STAGE_JOB_SQL})
UNION ALL SELECT 'alerts', flight_id, rule_id FROM ({CUTOFF_ALERTS_SQL})
UNION ALL SELECT 'notifications', itinerary_id, journey_state FROM ({JOURNEY_STATUS_JOB_SQL})
WHERE journey_state IN ('EXCEPTION', 'DELAYED_OR_REROUTED', 'AT_RISK_FOR_CONNECTION')
"""


def maintain_live_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
    policies: Mapping[str, CleanupPolicy] | None = None,
) -> DataFrame:
    """Populate the seven live topics, apply cleanup policies, and read them as a new consumer.

    `policies` overrides the defaults per topic. Reruns append only messages past the last offset.
    """
    output = inputs.resolve_output_dir(spark, output)
    archive_df = inputs.all_messages(spark, data_dir)
    max_offsets = dict(archive_df.groupBy("topic").max("message_id").collect())

    def maintain_topic(name: str, policy: CleanupPolicy) -> DataFrame:
        topic = FolderTopic(spark, f"{output}/topics/{name}")
        messages = archive_df.filter(F.col("topic") == name)
        if topic.commits():
            messages = messages.filter(F.col("message_id") > topic.last_number())
        if name in max_offsets:
            topic.publish(messages, max_offsets[name], producer="archive")
        clean_topic(topic, policy, as_of)
        return topic.read().select("topic", *archive_df.drop("topic").columns)

    return union_by_name(
        *run_concurrently(
            spark, maintain_topic, {**POLICIES, **(policies or {})}.items()
        )
    )


MAINTAIN_LIVE_TOPICS_SQL = f"""
SELECT topic, message_id, received_at, message_key, message_value FROM ({ALL_MESSAGES})
QUALIFY CASE WHEN topic IN ('schedule', 'assignment', 'bag_latest')
             THEN message_key IS NOT NULL
                  AND message_id = max(message_id) OVER (PARTITION BY topic, message_key)
                  AND (message_value IS NOT NULL OR received_at >= {AS_OF_SQL} - INTERVAL 24 HOUR)
             ELSE received_at >= {AS_OF_SQL} - INTERVAL 7 DAY END
"""
