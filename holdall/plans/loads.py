"""Plans that load topics into tables. Each plan returns the rows of its target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.plans import inputs
from holdall.plans.shared_sql import EPOCH, RISK_REASON, WITH_TOPICS, json_field_sql
from holdall.streaming import loads
from holdall.streaming.base import StreamJob


def _load(
    job_cls: type[StreamJob],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
):
    source = inputs.message_feed(spark, data_dir, table)
    return inputs.replay(
        job_cls(spark, source, inputs.resolve_output_dir(spark, output))
    )


def _coalesce_strings_sql(*names: str) -> str:
    return ", ".join(f"coalesce({name}, '') AS {name}" for name in names)


def _truncate_to_seconds_sql(time_col: str) -> str:
    return f"date_trunc('second', coalesce({time_col}, {EPOCH}))"


def _resolve_changelog_sql(
    topic: str, key: str, valid_condition: str, tombstone_key: str
) -> str:
    """Build SQL for the latest valid message per key, excluding keys with a later tombstone."""
    return f"""
    SELECT * FROM (
        SELECT * FROM {topic} WHERE message_value IS NULL OR ({key} <> '' AND {valid_condition})
        QUALIFY message_id = max(message_id) OVER (
            PARTITION BY CASE WHEN message_value IS NULL THEN {tombstone_key} ELSE {key} END))
    WHERE message_value IS NOT NULL"""


def _upserted_sql(topic: str, key: str, time_col: str) -> str:
    valid_condition = f"NOT has_bad_field AND {time_col} > {EPOCH}"
    return _resolve_changelog_sql(
        topic, key, valid_condition, json_field_sql("key_doc", key, "VARCHAR")
    )


_BAG_COLUMNS_SQL = f"""
    bag_id, {_coalesce_strings_sql("itinerary_id", "customer_id", "flight_id")},
    coalesce(leg_index, 0) AS leg_index, {_coalesce_strings_sql("airport", "event_type")},
    {_truncate_to_seconds_sql("event_time")} AS event_time, {_truncate_to_seconds_sql("ingest_time")} AS ingest_time"""


def load_bag_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw scans and append them to the `bag_events` history."""
    job = _load(loads.BagEventsLoad, "scan_messages", spark, data_dir, output)
    return inputs.with_attribute_count(job.result())


LOAD_BAG_EVENTS_SQL = f"""{WITH_TOPICS}
SELECT {_BAG_COLUMNS_SQL}, {_coalesce_strings_sql("scan_point_id", "reader_type")},
       coalesce(confidence, 0) AS confidence, attributes AS attribute_count,
       {_truncate_to_seconds_sql("received_at")} AS updated_at
FROM (SELECT * FROM scan_topic WHERE NOT has_bad_field AND bag_id <> '' AND event_time > {EPOCH})
"""


def load_bag_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the bag changelog into `bag_latest`, then compact and remove superseded versions."""
    job = _load(loads.BagLatestLoad, "changelog_messages", spark, data_dir, output)
    job.table.compact()
    job.table.remove_superseded()
    return inputs.with_attribute_count(job.result())


LOAD_BAG_LATEST_SQL = f"""{WITH_TOPICS}
SELECT {_BAG_COLUMNS_SQL}, attributes AS attribute_count, {_truncate_to_seconds_sql("received_at")} AS updated_at
FROM ({_upserted_sql("bag_topic", "bag_id", "event_time")})
"""


def load_flight_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform the KPI changelog and append it to `flight_kpis`."""
    return _load(
        loads.FlightKpisLoad, "changelog_messages", spark, data_dir, output
    ).result()


LOAD_FLIGHT_KPIS_SQL = f"""{WITH_TOPICS}
SELECT flight_id,
       split_part(split_part(flight_id, '|', 3), '->', 1) AS airport_origin,
       split_part(split_part(flight_id, '|', 3), '->', 2) AS airport_dest,
       {_truncate_to_seconds_sql("window_start")} AS dep_time, {_truncate_to_seconds_sql("window_end")} AS arr_time,
       CASE WHEN events > 0 THEN coalesce(loaded, 0) / events ELSE 0 END AS loaded_pct,
       greatest(missing, 0) AS missing_bags,
       floor(greatest(freshness_sec, 0))::BIGINT AS freshness_sec,
       {_truncate_to_seconds_sql("received_at")} AS updated_at
FROM kpi_topic WHERE NOT has_bad_field AND flight_id <> '' AND window_start > {EPOCH}
"""


def load_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add a rule ID and a JSON payload to each alert message and append it to `alerts`."""
    return _load(
        loads.AlertsLoad, "changelog_messages", spark, data_dir, output
    ).result()


LOAD_ALERTS_SQL = f"""{WITH_TOPICS}
SELECT flight_id,
       CASE severity WHEN 'CRITICAL' THEN 'freshness_lag' ELSE 'missing_bags' END AS rule_id,
       {_truncate_to_seconds_sql("m.window_start")} AS window_start, {_coalesce_strings_sql("severity")},
       printf('{{"missing":%d,"window_start":"%s","window_end":"%s"}}', coalesce(missing, 0),
              {_truncate_to_seconds_sql("m.window_start")}::VARCHAR, {_truncate_to_seconds_sql("window_end")}::VARCHAR) AS payload,
       {_truncate_to_seconds_sql("received_at")} AS created_at
FROM alert_topic m WHERE NOT has_bad_field AND flight_id <> '' AND m.window_start > {EPOCH}
"""


def load_itinerary_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert notifications into `itinerary_status`, removing itineraries that have recovered."""
    return _load(
        loads.ItineraryStatusLoad, "changelog_messages", spark, data_dir, output
    ).result()


LOAD_ITINERARY_STATUS_SQL = f"""{WITH_TOPICS}
SELECT itinerary_id, {_coalesce_strings_sql("journey_state")}, coalesce(last_event_type, '') AS latest_event,
       {_truncate_to_seconds_sql("last_event_time")} AS latest_event_time,
       coalesce(last_airport, '') AS connection_airport, {RISK_REASON} AS risk_reason,
       {_truncate_to_seconds_sql("received_at")} AS updated_at
FROM ({_upserted_sql("notification_topic", "itinerary_id", "last_event_time")})
"""


def load_schedules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw schedule topic into a table of each flight's current schedule."""
    return _load(loads.SchedulesLoad, "plan_messages", spark, data_dir, output).result()


LOAD_SCHEDULES_SQL = f"""{WITH_TOPICS}
SELECT flight_id, airport_origin, airport_dest,
       date_trunc('millisecond', dep_time) AS dep_time,
       date_trunc('millisecond', arr_time) AS arr_time,
       date_trunc('millisecond', bag_cutoff_time) AS bag_cutoff_time, expected_bags
FROM ({_resolve_changelog_sql("schedule_topic", "flight_id", "true", "message_key")})
"""


def load_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert bag assignments and return one row per current leg.

    A bag with no legs produces a single row with `entry_no` 0.
    """
    bags = _load(
        loads.AssignmentsLoad, "plan_messages", spark, data_dir, output
    ).result()
    return bags.select("*", F.posexplode_outer("legs").alias("place", "leg")).select(
        "bag_id",
        F.zeroifnull(F.col("place") + 1).alias("entry_no"),
        "itinerary_id",
        "customer_id",
        "bags_in_itinerary",
        "leg.*",
    )


LOAD_ASSIGNMENTS_SQL = f"""{WITH_TOPICS},
bags AS ({_resolve_changelog_sql("assignment_topic", "bag_id", "true", "message_key")}),
legs AS (
    SELECT bag_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS leg
    FROM (SELECT bag_id, json_extract(doc, '$.legs[*]') AS entries FROM bags))
SELECT bag_id, coalesce(place, 0)::INT AS entry_no, itinerary_id, customer_id, bags_in_itinerary,
       {json_field_sql("leg", "leg_index", "INT")} AS leg_index,
       {json_field_sql("leg", "flight_id", "VARCHAR")} AS flight_id,
       {json_field_sql("leg", "origin", "VARCHAR")} AS origin,
       {json_field_sql("leg", "dest", "VARCHAR")} AS dest
FROM bags LEFT JOIN legs USING (bag_id)
"""
