"""Bag loading progress relative to flight cutoffs: funnels, load curves and cutoff alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.jobs.alerting import CutoffAlerter
from holdall.operators import funnel
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, WITH_TABLES
from holdall.streaming.flights import FlightFunnelJob

_WITH_FUNNEL = f"""{WITH_TABLES},
funnel AS (
    SELECT flight_id, dep_time, bag_cutoff_time, expected_bags,
           count(DISTINCT bag_id) FILTER (stage_rank >= 1) AS checked_in,
           count(DISTINCT bag_id) FILTER (stage_rank >= 2) AS inducted,
           count(DISTINCT bag_id) FILTER (stage_rank >= 3) AS cleared,
           count(DISTINCT bag_id) FILTER (stage_rank >= 4) AS makeup,
           count(DISTINCT bag_id) FILTER (stage_rank >= 5) AS loaded,
           CASE WHEN expected_bags > 0 THEN loaded / expected_bags END AS loaded_pct,
           CASE WHEN expected_bags < loaded THEN 0 ELSE expected_bags - loaded END AS missing,
           CASE WHEN max(event_time) > {AS_OF_SQL} THEN 0
                ELSE (epoch_us({AS_OF_SQL}) - epoch_us(max(event_time))) // 1000000 END AS freshness_sec
    FROM schedules LEFT JOIN counted USING (flight_id) GROUP BY 1, 2, 3, 4)"""


def flight_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Count distinct bags at or past each stage for every scheduled flight in one batch query."""
    stage_counts = funnel.stage_counts(inputs.scans(spark, data_dir))
    return funnel.flight_funnel(stage_counts, inputs.schedules(spark, data_dir), as_of)


FLIGHT_FUNNEL_SQL = f"{_WITH_FUNNEL} SELECT * FROM funnel"


def flight_funnel_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Stream scans into funnel counts, snapshot them, and return the latest snapshot per flight."""
    job = FlightFunnelJob(
        spark,
        inputs.scan_feed(spark, data_dir),
        inputs.resolve_output_dir(spark, output),
        lambda: inputs.schedule_log(spark, data_dir),
    )
    return inputs.replay(job).evaluate(as_of).result()


FLIGHT_FUNNEL_JOB_SQL = FLIGHT_FUNNEL_SQL


def cutoff_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Emit low-load-rate and missed-cutoff alerts as both table rows and keyed messages."""
    flights = funnel.with_loaded_count(
        inputs.schedules(spark, data_dir), inputs.scans(spark, data_dir)
    )
    alerter = CutoffAlerter(spark, inputs.resolve_output_dir(spark, output))
    alerter.evaluate(flights, as_of)
    return alerter.result()


CUTOFF_ALERTS_SQL = f"""{_WITH_FUNNEL}
SELECT flight_id || '|' || rule_id || '|2026-03-10T12:00:00Z' AS alert_id, flight_id, rule_id,
       severity, expected_bags, loaded, missing, bag_cutoff_time AS cutoff_time
FROM (SELECT 'LOW_LOAD_RATE' AS rule_id, 'WARN' AS severity, * FROM funnel
      WHERE bag_cutoff_time < {AS_OF_SQL} + INTERVAL 20 MINUTE AND loaded < 0.95 * expected_bags
      UNION ALL SELECT 'MISSED_CUTOFF', 'CRITICAL', * FROM funnel
      WHERE {AS_OF_SQL} > bag_cutoff_time AND loaded < expected_bags)
"""


def upcoming_flights(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Rank flights departing in the next six hours by missing bags and fraction of bags loaded."""
    schedules = inputs.schedules(spark, data_dir)
    return funnel.upcoming_flights(inputs.scans(spark, data_dir), schedules, as_of)


UPCOMING_FLIGHTS_SQL = f"""{_WITH_FUNNEL}
SELECT (row_number() OVER (ORDER BY missing DESC NULLS LAST, loaded_pct NULLS LAST, flight_id))::INT
           AS row_no,
       flight_id, dep_time, expected_bags, loaded, loaded_pct, missing
FROM funnel WHERE dep_time BETWEEN {AS_OF_SQL} AND {AS_OF_SQL} + INTERVAL 6 HOUR
"""


def flight_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fraction of bags loaded over time for each scheduled flight."""
    return funnel.load_curve(
        inputs.scans(spark, data_dir), inputs.schedules(spark, data_dir)
    )


FLIGHT_LOAD_CURVE_SQL = f"""{WITH_TABLES},
loads AS (
    SELECT flight_id,
           time_bucket(INTERVAL 10 SECOND, min(event_time)) + INTERVAL 10 SECOND AS snapshot_time
    FROM counted WHERE stage_rank >= 5 GROUP BY flight_id, bag_id)
SELECT flight_id, snapshot_time, count(*) AS newly_loaded,
       (sum(newly_loaded) OVER (PARTITION BY flight_id ORDER BY snapshot_time))::BIGINT AS loaded,
       CASE WHEN expected_bags > 0 THEN loaded / expected_bags END AS loaded_pct
FROM loads JOIN schedules USING (flight_id) GROUP BY flight_id, snapshot_time, expected_bags
"""


def cutoff_alert_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Compute when each flight's cutoff alerts start and stop if evaluated every ten seconds."""
    schedules = inputs.schedules(spark, data_dir)
    return funnel.replay_cutoff_alerts(inputs.scans(spark, data_dir), schedules, as_of)


CUTOFF_ALERT_REPLAY_SQL = f"""{WITH_TABLES},
known AS (
    SELECT DISTINCT flight_id, known_at,
           count(*) OVER (PARTITION BY flight_id ORDER BY known_at) AS bags
    FROM (SELECT flight_id, min(ingest_time) AS known_at FROM counted WHERE stage_rank >= 5
          GROUP BY flight_id, bag_id)),
checks AS (
    SELECT flight_id, bag_cutoff_time, expected_bags,
           unnest(generate_series(date_trunc('minute', bag_cutoff_time) - INTERVAL 21 MINUTE,
                                  {AS_OF_SQL}, INTERVAL 10 SECOND)) AS tick
    FROM schedules WHERE expected_bags > 0),
verdicts AS (
    SELECT c.flight_id, tick,
           tick > bag_cutoff_time - INTERVAL 20 MINUTE AND coalesce(bags, 0) < 0.95 * expected_bags
               AS "LOW_LOAD_RATE",
           tick > bag_cutoff_time AND coalesce(bags, 0) < expected_bags AS "MISSED_CUTOFF"
    FROM checks c ASOF LEFT JOIN known k ON k.flight_id = c.flight_id AND tick >= known_at)
SELECT flight_id, rule_id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS ticks,
       max(tick) = {AS_OF_SQL} AS still_firing
FROM verdicts UNPIVOT (holds FOR rule_id IN ("LOW_LOAD_RATE", "MISSED_CUTOFF"))
WHERE holds GROUP BY 1, 2
"""
