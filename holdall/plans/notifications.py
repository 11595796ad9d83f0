"""Passenger journey notifications, computed over the full stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.operators import notifications
from holdall.operators.journey_history import journey_history
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, WITH_TABLES
from holdall.streaming.itineraries import JourneyNotificationJob


def journey_notifications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Emit a notification for each journey state change, including time-triggered changes.

    The first run backfills all changes, each timestamped with the ten-second tick that would have
    detected it. Later runs with the same `output` append only new changes.
    """
    job = JourneyNotificationJob(
        spark,
        inputs.scan_feed(spark, data_dir),
        inputs.resolve_output_dir(spark, output),
        lambda: inputs.assignment_log(spark, data_dir),
        lambda: inputs.schedule_log(spark, data_dir),
    )
    job.backfill(inputs.scans(spark, data_dir), as_of)
    return inputs.replay(job).evaluate(as_of).result()


def _tick_sql(time_expr: str) -> str:
    return f"least(time_bucket(INTERVAL 10 SECOND, {time_expr} + INTERVAL 9999999 MICROSECOND), {AS_OF_SQL})"


# Re-evaluates all bags in an itinerary at each tick where any of them has an update or deadline.
_WITH_HISTORY = f"""{WITH_TABLES},
arrivals AS (SELECT * EXCLUDE itinerary_id, {_tick_sql("ingest_time")} AS seen FROM counted),
routings AS (SELECT *, {_tick_sql("published_at")} AS seen FROM assignment_log),
cutoffs AS (SELECT *, {_tick_sql("published_at")} AS seen FROM schedule_log),
members AS (SELECT DISTINCT itinerary_id, bag_id FROM routings WHERE itinerary_id <> ''),
ticks AS (
    SELECT itinerary_id, seen AS tick, rank() OVER (PARTITION BY itinerary_id ORDER BY seen) AS step
    FROM (SELECT bag_id, seen FROM arrivals UNION SELECT bag_id, seen FROM routings
          UNION SELECT bag_id, unnest([
              seen, {_tick_sql("bag_cutoff_time + INTERVAL 1 MICROSECOND")},
              {_tick_sql("bag_cutoff_time - INTERVAL 45 MINUTE + INTERVAL 1 MICROSECOND")}])
          FROM logged_legs JOIN cutoffs USING (flight_id))
    JOIN members USING (bag_id) GROUP BY 1, 2),
scanned AS (
    SELECT itinerary_id, tick, step, bag_id,
           max([leg_index, stage_rank]) FILTER (leg_index >= 0 AND stage_rank > 0) AS reached,
           reached[1] AS leg, reached[2] AS rank,
           count(*) FILTER (event_type = 'ScreenedAlarm') > 0 AS alarmed,
           max(leg_index) FILTER (event_type = 'TransferIn') AS hub_leg
    FROM ticks JOIN members USING (itinerary_id) JOIN arrivals USING (bag_id)
    WHERE seen <= tick GROUP BY 1, 2, 3, 4),
routed AS (
    SELECT s.*, version_id, customer_id,
           CASE WHEN rank >= 6 AND list_max([l.leg_index FOR l IN legs]) > leg
                    THEN 'IN_TRANSFER_PROCESSING'
                WHEN rank = 6 THEN 'ARRIVED_AT_DESTINATION' WHEN rank = 7 THEN 'ON_CAROUSEL'
                WHEN rank = 5 AND hub_leg > leg THEN 'ARRIVED_AT_HUB'
                WHEN rank = 5 AND leg = 0 THEN 'ON_FLIGHT'
                WHEN rank = 5 THEN 'LOADED_ON_NEXT_FLIGHT'
                WHEN leg > 0 THEN 'IN_TRANSFER_PROCESSING'
                WHEN rank = 1 THEN 'CHECKED_IN' ELSE 'IN_ORIGIN_PROCESSING' END AS state
    FROM scanned s JOIN routings USING (itinerary_id, bag_id)
    WHERE reached IS NOT NULL AND version_id = (
        SELECT max(version_id) FROM routings r WHERE r.bag_id = s.bag_id AND r.seen <= s.tick)),
rated AS (
    SELECT b.*, reached >= [l.leg_index, 4] AS packed,
           CASE WHEN tick > bag_cutoff_time THEN 'DELAYED_OR_REROUTED'
                WHEN tick > bag_cutoff_time - INTERVAL 45 MINUTE AND NOT packed
                    THEN 'AT_RISK_FOR_CONNECTION' ELSE '' END AS risk,
           (customer_id, reached, state, alarmed, l.flight_id, packed, bag_cutoff_time) AS facts
    FROM routed b
    LEFT JOIN logged_legs l
        ON l.version_id = b.version_id AND l.leg_index > 0 AND reached < [l.leg_index, 5]
    LEFT JOIN cutoffs c ON c.flight_id = l.flight_id AND c.seen <= tick
    QUALIFY row_number() OVER (PARTITION BY b.bag_id, tick
                               ORDER BY l.leg_index, place, c.version_id DESC) = 1),
evaluations AS (
    SELECT itinerary_id, tick, count(bag_id) AS bags_total, min(leg) AS current_leg_index,
           first(customer_id ORDER BY reached, bag_id) AS customer_id,
           CASE WHEN bool_or(alarmed) THEN 'EXCEPTION' WHEN max(risk) <> '' THEN max(risk)
                ELSE first(state ORDER BY reached, bag_id) END AS journey_state,
           max(risk) FILTER (timed_out) IS NOT DISTINCT FROM journey_state AS by_clock
    FROM (SELECT *, step = lag(step) OVER bag + 1 AND risk <> lag(risk) OVER bag
                    AND facts IS NOT DISTINCT FROM lag(facts) OVER bag AS timed_out
          FROM rated WINDOW bag AS (PARTITION BY itinerary_id, bag_id ORDER BY tick))
    GROUP BY 1, 2),
changes AS (
    SELECT *, lag(journey_state) OVER (PARTITION BY itinerary_id ORDER BY tick) AS previous_state
    FROM evaluations QUALIFY journey_state IS DISTINCT FROM previous_state),
history AS (
    SELECT *, (row_number() OVER trip)::INT AS version_no, lag(tick) OVER trip AS previous_tick
    FROM changes WINDOW trip AS (PARTITION BY itinerary_id ORDER BY tick))"""

JOURNEY_NOTIFICATIONS_SQL = f"""{_WITH_HISTORY}
SELECT concat_ws('|', itinerary_id, journey_state, version_no) AS notification_id, itinerary_id,
       customer_id, version_no, journey_state, previous_state, by_clock, tick AS created_at,
       json_object('itinerary_id', itinerary_id, 'version_no', version_no,
                   'journey_state', journey_state, 'previous_state', previous_state,
                   'bags_total', bags_total, 'current_leg_index', current_leg_index,
                   'evaluated_at', strftime(tick, '%Y-%m-%dT%H:%M:%S.%g+00:00'))::VARCHAR AS payload
FROM history
"""


def journey_transitions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Return state transition frequencies and timings, e.g. to see if at-risk bags recover."""
    plan_logs = inputs.assignment_log(spark, data_dir), inputs.schedule_log(
        spark, data_dir
    )
    return notifications.transition_stats(
        journey_history(inputs.scans(spark, data_dir), *plan_logs, as_of)
    )


JOURNEY_TRANSITIONS_SQL = f"""{_WITH_HISTORY}
SELECT previous_state AS from_state, journey_state AS to_state, count(*) AS changes,
       count(*) FILTER (by_clock) AS by_clock,
       avg((epoch_us(tick) - epoch_us(previous_tick)) / 1e6) AS mean_after_sec,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_state) AS share
FROM history WHERE previous_state IS NOT NULL GROUP BY 1, 2
"""
