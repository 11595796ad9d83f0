"""Bag stage progress, itinerary journey status and connection risk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.operators import journeys, progress
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, NEWEST_FIRST, OLDEST_FIRST, WITH_TABLES
from holdall.streaming.bags import BagStageJob
from holdall.streaming.itineraries import JourneyStatusJob


def bag_stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest stage each bag has reached on each leg."""
    return progress.stage_progress(inputs.scans(spark, data_dir))


BAG_STAGE_PROGRESS_SQL = f"""{WITH_TABLES}
SELECT bag_id, leg_index, stage_rank, stage, flight_id, scan_point_id AS last_scan_point,
       event_time AS last_event_time,
       (stage_rank - count(DISTINCT stage_rank) OVER (PARTITION BY bag_id, leg_index))::INT
           AS stages_skipped
FROM positioned
QUALIFY row_number() OVER (PARTITION BY bag_id, leg_index
                           ORDER BY stage_rank DESC, {NEWEST_FIRST}) = 1
"""


def bag_stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward stage transitions per bag and leg, evaluated in event-time order."""
    return progress.stage_changes(inputs.scans(spark, data_dir))


BAG_STAGE_CHANGES_SQL = f"""{WITH_TABLES},
compared AS (
    SELECT *, max(stage_rank) OVER (PARTITION BY bag_id, leg_index ORDER BY {OLDEST_FIRST}
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM positioned)
SELECT bag_id, leg_index, c.stage AS to_stage, s.stage AS from_stage, event_time AS changed_at,
       event_id, flight_id, scan_point_id
FROM compared c LEFT JOIN stages s ON s.stage_rank = reached
WHERE c.stage_rank > coalesce(reached, 0)
"""


def bag_stage_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream scans through the forward-only state machine and return each bag's current record."""
    return inputs.replay_in_arrival_order(BagStageJob, spark, data_dir, output).result()


_WITH_FIRST_DELIVERIES = f"""{WITH_TABLES},
first_deliveries AS (
    SELECT * FROM positioned
    SEMI JOIN (SELECT event_id, min(ingest_time) AS ingest_time FROM scans GROUP BY 1)
        USING (event_id, ingest_time))"""
BAG_STAGE_JOB_SQL = f"""{_WITH_FIRST_DELIVERIES}
SELECT bag_id, itinerary_id, customer_id, flight_id, leg_index, stage,
       scan_point_id AS last_scan_point, event_time AS last_event_time
FROM first_deliveries
QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY leg_index DESC, stage_rank DESC,
                                                        event_time DESC, event_id DESC) = 1
"""


def bag_stage_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every transition recorded by the stage job, with its ingest time and scan point."""
    job = inputs.replay_in_arrival_order(BagStageJob, spark, data_dir, output)
    columns = [
        "bag_id",
        "leg_index",
        "stage",
        "flight_id",
        "last_scan_point",
        "last_event_time",
    ]
    return job.history.read().select(*columns, F.col("ingest_time").alias("known_at"))


BAG_STAGE_HISTORY_SQL = f"""{_WITH_FIRST_DELIVERIES}
SELECT bag_id, leg_index, stage, flight_id, scan_point_id AS last_scan_point,
       event_time AS last_event_time, ingest_time AS known_at
FROM first_deliveries
QUALIFY coalesce((leg_index, stage_rank) > max((leg_index, stage_rank)) OVER (
    PARTITION BY bag_id ORDER BY ingest_time, leg_index, stage_rank, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
"""


def latest_behind_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bags whose latest scan (the one dashboards show) is behind their furthest stage."""
    return progress.latest_behind_stage(inputs.scans(spark, data_dir))


LATEST_BEHIND_STAGE_SQL = f"""{WITH_TABLES},
newest AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY {NEWEST_FIRST}) = 1),
furthest AS (
    SELECT bag_id, leg_index, stage_rank, event_type, min(event_time) AS reached_at
    FROM positioned SEMI JOIN positions USING (bag_id, leg_index, stage_rank) GROUP BY ALL)
SELECT bag_id, n.leg_index AS latest_leg_index, n.event_type AS latest_event_type,
       n.event_time AS latest_event_time, f.leg_index AS furthest_leg_index,
       f.event_type AS furthest_event_type, reached_at
FROM newest n JOIN furthest f USING (bag_id)
WHERE n.leg_index >= 0 AND n.stage_rank IS NOT NULL
  AND (n.leg_index, n.stage_rank) < (f.leg_index, f.stage_rank)
"""


def missing_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's assigned bags that are not yet loaded, with their furthest stage."""
    return progress.missing_bags(
        inputs.scans(spark, data_dir), inputs.assignments(spark, data_dir)
    )


MISSING_BAGS_SQL = f"""{WITH_TABLES},
furthest AS (
    SELECT bag_id, flight_id, stage, scan_point_id, event_time FROM counted WHERE stage_rank > 0
    QUALIFY row_number() OVER (PARTITION BY bag_id, flight_id
                               ORDER BY stage_rank DESC, {NEWEST_FIRST}) = 1)
SELECT flight_id, bag_id, itinerary_id, customer_id, stage, scan_point_id AS last_scan_point,
       event_time AS last_event_time
FROM (SELECT bag_id, flight_id FROM current_legs WHERE flight_id <> '' EXCEPT FROM flown)
JOIN assignments USING (bag_id) LEFT JOIN furthest USING (bag_id, flight_id)
"""


def itinerary_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each itinerary's bags and their stages, flagging those that lag behind the others."""
    assignments = inputs.assignments(spark, data_dir)
    return progress.itinerary_bags(inputs.scans(spark, data_dir), assignments)


ITINERARY_BAGS_SQL = f"""{WITH_TABLES}
SELECT itinerary_id, bag_id, leg_index, stage,
       count(*) OVER (PARTITION BY itinerary_id) AS bags_total,
       rank() OVER (PARTITION BY itinerary_id
                    ORDER BY leg_index DESC NULLS LAST, stage_rank DESC) > 1 AS is_behind
FROM assignments LEFT JOIN positions USING (bag_id) WHERE itinerary_id <> ''
"""


def enrich_bag_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scanned bag with its itinerary, current and next leg, and next leg's cutoff."""
    routing_dfs = inputs.assignments(spark, data_dir), inputs.schedules(spark, data_dir)
    return journeys.enrich_bag_legs(
        progress.bag_positions(inputs.scans(spark, data_dir)), *routing_dfs
    )


ENRICH_BAG_LEGS_SQL = f"""{WITH_TABLES},
indexed AS (
    SELECT * FROM current_legs WHERE leg_index IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY bag_id, leg_index))
SELECT p.bag_id, itinerary_id, customer_id, p.leg_index AS current_leg_index, stage_rank,
       (SELECT count(*) FROM indexed WHERE indexed.bag_id = p.bag_id)::INT AS legs_total,
       here.flight_id AS current_flight_id, onward.leg_index AS next_leg_index,
       onward.flight_id AS next_flight_id, bag_cutoff_time AS next_cutoff_time
FROM positions p JOIN assignments a ON a.bag_id = p.bag_id
LEFT JOIN indexed here ON here.bag_id = p.bag_id AND here.leg_index = p.leg_index
LEFT JOIN indexed onward ON onward.bag_id = p.bag_id AND onward.leg_index > p.leg_index
LEFT JOIN schedules s ON s.flight_id = onward.flight_id
QUALIFY row_number() OVER (PARTITION BY p.bag_id ORDER BY onward.leg_index) = 1
"""

_WITH_RISKS = f"""{WITH_TABLES},
risks AS (
    SELECT p.bag_id, itinerary_id, l.leg_index, l.flight_id, bag_cutoff_time,
           CASE WHEN bag_cutoff_time IS NULL THEN 'UNKNOWN'
                WHEN {AS_OF_SQL} > bag_cutoff_time THEN 'DELAYED_OR_REROUTED'
                WHEN bag_cutoff_time < {AS_OF_SQL} + INTERVAL 45 MINUTE
                     AND (p.leg_index, stage_rank) < (l.leg_index, 4) THEN 'AT_RISK_FOR_CONNECTION'
                ELSE 'ON_TRACK' END AS risk
    FROM positions p JOIN assignments a ON a.bag_id = p.bag_id
    JOIN current_legs l ON l.bag_id = p.bag_id LEFT JOIN schedules s ON s.flight_id = l.flight_id
    WHERE l.leg_index > 0 AND (p.leg_index, stage_rank) < (l.leg_index, 5)
    QUALIFY row_number() OVER (PARTITION BY p.bag_id ORDER BY l.leg_index, place) = 1)"""


def connection_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Classify each transfer bag not yet aboard its connection as on track, at risk or delayed."""
    positions = progress.bag_positions(inputs.scans(spark, data_dir))
    routing_dfs = inputs.assignments(spark, data_dir), inputs.schedules(spark, data_dir)
    return journeys.connection_risk(positions, *routing_dfs, as_of)


CONNECTION_RISK_SQL = f"{_WITH_RISKS} SELECT * FROM risks"


def journey_status_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Stream scans through the journey status job and return each itinerary's latest state."""
    job = JourneyStatusJob(
        spark,
        inputs.scan_feed(spark, data_dir),
        inputs.resolve_output_dir(spark, output),
        lambda: inputs.assignment_log(spark, data_dir),
        lambda: inputs.schedule_log(spark, data_dir),
    )
    return inputs.replay(job).evaluate(as_of).result()


JOURNEY_STATUS_JOB_SQL = f"""{_WITH_RISKS},
bags AS (
    SELECT a.itinerary_id, p.bag_id, p.leg_index, stage_rank, risk,
           p.bag_id IN (SELECT bag_id FROM counted WHERE event_type = 'ScreenedAlarm') AS alarmed,
           EXISTS (FROM current_legs l WHERE l.bag_id = p.bag_id AND l.leg_index > p.leg_index)
               AS goes_on,
           EXISTS (FROM counted c WHERE c.bag_id = p.bag_id AND c.leg_index > p.leg_index
                                    AND event_type = 'TransferIn') AS at_hub
    FROM positions p JOIN assignments a ON a.bag_id = p.bag_id
    LEFT JOIN risks r ON r.bag_id = p.bag_id WHERE a.itinerary_id <> ''),
rated AS (
    SELECT *,
           CASE WHEN stage_rank >= 6 AND goes_on THEN 'IN_TRANSFER_PROCESSING'
                WHEN stage_rank = 6 THEN 'ARRIVED_AT_DESTINATION'
                WHEN stage_rank = 7 THEN 'ON_CAROUSEL'
                WHEN stage_rank = 5 AND at_hub THEN 'ARRIVED_AT_HUB'
                WHEN stage_rank = 5 AND leg_index = 0 THEN 'ON_FLIGHT'
                WHEN stage_rank = 5 THEN 'LOADED_ON_NEXT_FLIGHT'
                WHEN leg_index > 0 THEN 'IN_TRANSFER_PROCESSING'
                WHEN stage_rank = 1 THEN 'CHECKED_IN' ELSE 'IN_ORIGIN_PROCESSING' END AS state
    FROM bags)
SELECT itinerary_id, count(*) AS bags_total,
       CASE WHEN bool_or(alarmed) THEN 'EXCEPTION'
            WHEN bool_or(risk = 'DELAYED_OR_REROUTED') THEN 'DELAYED_OR_REROUTED'
            WHEN bool_or(risk = 'AT_RISK_FOR_CONNECTION') THEN 'AT_RISK_FOR_CONNECTION'
            ELSE first(state ORDER BY leg_index, stage_rank, bag_id) END AS journey_state,
       min(leg_index) AS current_leg_index,
       coalesce(bool_or(risk = 'AT_RISK_FOR_CONNECTION'), false) AS risk_flag
FROM rated GROUP BY 1
"""
