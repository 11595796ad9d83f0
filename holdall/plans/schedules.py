"""Schedule preparation and queries over schedule and assignment data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.jobs import schedule
from holdall.jobs.write_back import ExpectedBagsWriter
from holdall.operators import departures, funnel, routing
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, WITH_TABLES
from holdall.sources.dataset import read_table
from holdall.sources.topics import Topic

_WITH_ITEMS = """
WITH pages AS (
    SELECT page_id, airport,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS entries
    FROM (SELECT *, CASE WHEN json_valid(page_json) THEN page_json END AS doc FROM departure_feed)),
items AS (
    SELECT page_id, item_no::INT AS item_no, airport AS airport_origin,
           nullif(item ->> '$.flight.identification.number.default', '') AS flight_number,
           coalesce(nullif(item ->> '$.flight.airline.code.iata', ''), 'XX') AS airline,
           nullif(item ->> '$.flight.airport.destination.code.iata', '') AS airport_dest,
           epoch_ms(1000 * nullif((item ->> '$.flight.time.scheduled.departure')::BIGINT, 0))
               AS dep_time,
           epoch_ms(1000 * nullif((item ->> '$.flight.time.scheduled.arrival')::BIGINT, 0))
               AS arr_time,
           item ->> '$.flight.airport.origin.info.terminal' AS terminal,
           item ->> '$.flight.airport.origin.info.gate' AS gate,
           item ->> '$.flight.aircraft.model.code' AS aircraft_code
    FROM (SELECT *, generate_subscripts(entries, 1) AS item_no, unnest(entries) AS item FROM pages))
"""


def flatten_departure_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested departure feed, with a reject reason for invalid items and pages."""
    return departures.flatten_feed(inputs.departure_pages(spark, data_dir))


FLATTEN_DEPARTURE_FEED_SQL = f"""{_WITH_ITEMS}
SELECT *, CASE WHEN flight_number IS NULL THEN 'no_number'
               WHEN airport_dest IS NULL THEN 'no_destination'
               WHEN dep_time IS NULL THEN 'no_departure' END AS reject_reason
FROM items
UNION ALL BY NAME
SELECT page_id, 0 AS item_no, airport AS airport_origin, 'broken_page' AS reject_reason
FROM pages WHERE entries IS NULL
"""


def prepare_schedule(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: date = EXTRACT_END.date(),
    days: int = departures.SCHEDULE_DAYS,
) -> DataFrame:
    """Enrich the departure feed, roll it forward over `days` days and write it with bag cutoffs."""
    pages = inputs.departure_pages(spark, data_dir)
    output = inputs.resolve_output_dir(spark, output)
    lookups = [
        read_table(spark, data_dir, name) for name in ("destinations", "aircraft_types")
    ]
    prepared_schedule = schedule.prepare_schedule(
        pages, *lookups, output, start_date, days
    )
    return prepared_schedule.drop("expected_bags")


PREPARE_SCHEDULE_SQL = f"""{_WITH_ITEMS},
kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY airport_origin ORDER BY dep_time::DATE) - 1 AS turn,
           count(DISTINCT dep_time::DATE) OVER (PARTITION BY airport_origin) AS dates
    FROM items
    WHERE flight_number IS NOT NULL AND airport_dest IS NOT NULL AND dep_time IS NOT NULL),
rolled AS (
    SELECT kept.*, DATE '2026-03-10' + day::INT AS new_date,
           to_days((new_date - dep_time::DATE)::INT) AS moved,
           CASE WHEN long_haul THEN 'long' WHEN medium_haul THEN 'medium' ELSE 'short' END
               AS route_class,
           coalesce(block_minutes, CASE route_class WHEN 'long' THEN 520 WHEN 'medium' THEN 240
                                                    ELSE 140 END) AS flying_minutes,
           coalesce(seats, 190) AS capacity
    FROM kept JOIN range(7) days(day) ON day % dates = turn
    LEFT JOIN destinations ON airport = airport_dest LEFT JOIN aircraft_types USING (aircraft_code))
SELECT flight_number || '|' || new_date || '|' || airport_origin || '->' || airport_dest
           AS flight_id,
       airport_origin, airport_dest, r.dep_time + moved AS dep_time,
       coalesce(arr_time, r.dep_time + to_minutes(flying_minutes)) + moved AS arr_time,
       r.dep_time + moved - INTERVAL 45 MINUTE AS bag_cutoff_time,
       airline, terminal, gate, aircraft_code, route_class, capacity
FROM rolled r
"""


def active_flights(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Return each airport's first 60 flights in the active window, or its next 60 if none."""
    return routing.active_flights(inputs.schedules(spark, data_dir), as_of)


ACTIVE_FLIGHTS_SQL = f"""{WITH_TABLES},
flights AS (
    SELECT *, dep_time BETWEEN {AS_OF_SQL} - INTERVAL 60 MINUTE AND {AS_OF_SQL} + INTERVAL 180 MINUTE
                  AS in_window,
           NOT bool_or(in_window) OVER (PARTITION BY airport_origin) AS is_fallback
    FROM schedules WHERE airport_origin <> '' AND dep_time IS NOT NULL)
SELECT airport_origin,
       (row_number() OVER (PARTITION BY airport_origin
                           ORDER BY dep_time, flight_id))::INT AS row_no,
       flight_id, dep_time, is_fallback
FROM flights WHERE in_window OR (is_fallback AND dep_time >= {AS_OF_SQL}) QUALIFY row_no <= 60
"""


def expected_bags_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected bags for each scheduled flight from the bags' assigned legs."""
    flights = inputs.schedules(spark, data_dir).select("flight_id")
    return routing.with_assigned_bags(flights, inputs.assignments(spark, data_dir))


EXPECTED_BAGS_PER_FLIGHT_SQL = f"""{WITH_TABLES}
SELECT flight_id, count(bag_id) AS assigned_bags, count(*) FILTER (leg_index > 0) AS transfer_bags
FROM schedules LEFT JOIN current_legs USING (flight_id) GROUP BY 1
"""


def schedule_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the schedule log into validity periods (SCD Type 2), one per actual change."""
    return routing.schedule_periods(inputs.schedule_log(spark, data_dir))


SCHEDULE_VERSION_HISTORY_SQL = f"""{WITH_TABLES},
marked AS (
    SELECT *, (dep_time, arr_time, bag_cutoff_time, expected_bags)::VARCHAR AS terms,
           terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY flight_id ORDER BY version_id)
               AS opens
    FROM schedule_log),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY flight_id ORDER BY version_id) AS period_no
    FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY flight_id, period_no) AS publications FROM numbered)
SELECT flight_id, version_id, dep_time, arr_time, bag_cutoff_time, expected_bags,
       published_at AS valid_from, lead(published_at) OVER periods AS valid_to, publications,
       (epoch_us(dep_time) - epoch_us(lag(dep_time) OVER periods)) // 1000000 AS dep_shift_sec
FROM sized WHERE opens WINDOW periods AS (PARTITION BY flight_id ORDER BY version_id)
"""


def write_back_expected_bags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = EXTRACT_END,
    prepared: str | None = None,
    topic: str | Topic | None = None,
) -> DataFrame:
    """Write assigned bag counts back to the schedule and derive each flight's load severity.

    `prepared` is the path of a `prepare_schedule` output to update instead of the stored log.
    """
    if prepared:
        source_schedule = schedule.get_schedule_table(spark, prepared).read()
    else:
        source_schedule = inputs.schedule_log(spark, data_dir)
    writer = ExpectedBagsWriter(spark, inputs.resolve_output_dir(spark, output), topic)
    writer.run(source_schedule, inputs.assignment_log(spark, data_dir), as_of)
    flights = funnel.with_loaded_count(writer.current(), inputs.scans(spark, data_dir))
    flights_with_severity = flights.withColumn(
        "severity", funnel.cutoff_severity(as_of)
    )
    return flights_with_severity.drop("loaded_pct", "missing")


WRITE_BACK_EXPECTED_BAGS_SQL = f"""{WITH_TABLES},
recounted AS (
    SELECT s.*, (SELECT count(*) FROM current_legs l WHERE l.flight_id = s.flight_id)::INT AS bags,
           (SELECT count(*) FROM flown f WHERE f.flight_id = s.flight_id) AS loaded
    FROM schedules s),
compared AS (SELECT *, bags IS DISTINCT FROM expected_bags AS republished FROM recounted)
SELECT flight_id,
       if(republished, (SELECT max(version_id) FROM flight_schedules)
                       + row_number() OVER (PARTITION BY republished ORDER BY flight_id),
          version_id) AS version_id,
       if(republished, {AS_OF_SQL}, published_at) AS published_at, airport_origin, airport_dest,
       dep_time, arr_time, bag_cutoff_time, bags AS expected_bags,
       compared.expected_bags AS previous_expected_bags, republished, loaded,
       CASE WHEN bag_cutoff_time < {AS_OF_SQL} AND loaded < bags THEN 'CRITICAL'
            WHEN bag_cutoff_time < {AS_OF_SQL} + INTERVAL 20 MINUTE AND loaded < 0.95 * bags THEN 'WARN'
            ELSE 'OK' END AS severity
FROM compared
"""
