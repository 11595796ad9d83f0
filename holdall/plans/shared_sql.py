"""Common table expressions shared by the plans' DuckDB queries.

They favour readability over performance. All timestamps are timezone-naive UTC.
"""


def _select_utc_sql(table: str, *timestamp_cols: str) -> str:
    columns = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_cols
    )
    return f"SELECT * REPLACE ({columns}) FROM {table}"


def percent_sql(part: str, total: str) -> str:
    """Build SQL for 100 * part / total, rounded half-even to one decimal in integer arithmetic."""
    tenths = f"(1000 * {part} // {total})"
    twice_remainder = f"2 * (1000 * {part} % {total})"
    round_up = f"{twice_remainder} > {total} OR ({twice_remainder} = {total} AND {tenths} % 2 = 1)"
    return f"(({tenths} + ({round_up})::INT)::DOUBLE / 10)"


AS_OF_SQL = "TIMESTAMP '2026-03-10 12:00:00'"
EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"
NEWEST_FIRST = "event_time DESC, ingest_time DESC, event_id DESC"
OLDEST_FIRST = "event_time, ingest_time, event_id"

STATE_AFTER_SCAN = """
    CASE event_type
        WHEN 'TransferIn' THEN 'AT_RISK_FOR_CONNECTION' WHEN 'Offloaded' THEN 'DELAYED_OR_REROUTED'
        WHEN 'ReassociatedToNextLeg' THEN 'RECOVERING' WHEN 'LoadedOnAircraft' THEN 'ON_TIME'
        ELSE 'EXCEPTION'
    END"""
RISK_REASON = """
    CASE journey_state
        WHEN 'AT_RISK_FOR_CONNECTION' THEN 'transfer_in' WHEN 'DELAYED_OR_REROUTED' THEN 'offloaded'
        WHEN 'EXCEPTION' THEN 'unexpected_event' ELSE ''
    END"""


def windows_sql(scans_table: str, time_col: str = "ingest_time") -> str:
    return f"""
    SELECT flight_id,
           time_bucket(INTERVAL 10 SECOND, {time_col}) AS window_start,
           window_start + INTERVAL 10 SECOND AS window_end,
           count(*) AS events,
           count(*) FILTER (event_type = 'LoadedOnAircraft') AS loaded,
           events - loaded AS missing,
           (epoch_us(window_end) - epoch_us(max(event_time))) // 1000000 AS freshness_sec,
           CASE WHEN missing > 0 AND freshness_sec > 120 THEN 'CRITICAL'
                WHEN missing > 0 THEN 'WARN' ELSE 'OK' END AS severity
    FROM {scans_table} WHERE flight_id <> '' AND event_time > {EPOCH} GROUP BY 1, 2"""


WITH_TABLES = f"""
WITH RECURSIVE
stages(event_type, stage_rank, stage) AS (
    VALUES ('CheckedIn', 1, 'CHECKED_IN'), ('Inducted', 2, 'INDUCTED'),
           ('ScreenedCleared', 3, 'CLEARED'), ('MakeupArrived', 4, 'MAKEUP'),
           ('LoadedOnAircraft', 5, 'LOADED'), ('Offloaded', 6, 'OFFLOADED'),
           ('CarouselArrived', 7, 'CAROUSEL')),
scans AS (
    SELECT * FROM ({_select_utc_sql("bag_scans", "event_time", "ingest_time")})
    LEFT JOIN stages USING (event_type)),
counted AS (SELECT * FROM scans WHERE bag_id <> '' AND event_time > {EPOCH}),
positioned AS (SELECT * FROM counted WHERE leg_index >= 0 AND stage_rank IS NOT NULL),
positions AS (
    SELECT bag_id, leg_index, stage_rank, stage FROM positioned
    QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY leg_index DESC, stage_rank DESC) = 1),
flown AS (SELECT DISTINCT bag_id, flight_id FROM counted WHERE stage_rank >= 5),
latest AS (
    SELECT bag_id, coalesce(itinerary_id, '') AS itinerary_id,
           coalesce(customer_id, '') AS customer_id, coalesce(flight_id, '') AS flight_id,
           coalesce(airport, '') AS airport, coalesce(event_type, '') AS event_type,
           date_trunc('second', event_time) AS event_time,
           date_trunc('second', ingest_time) AS ingest_time,
           coalesce(cardinality(attributes), 0)::INT AS attribute_count,
           CASE WHEN stage_rank = 1 THEN 'checked_in' WHEN stage_rank <= 4 THEN 'in_transit'
                WHEN stage_rank = 5 THEN 'on_plane' WHEN stage_rank <= 7 THEN 'arrived'
                ELSE 'other' END AS stage
    FROM (SELECT * FROM counted
          QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY {NEWEST_FIRST}) = 1)),
statuses AS (
    SELECT itinerary_id, journey_state, coalesce(event_type, '') AS latest_event,
           date_trunc('second', event_time) AS latest_event_time,
           coalesce(airport, '') AS connection_airport, {RISK_REASON} AS risk_reason
    FROM (SELECT *, {STATE_AFTER_SCAN} AS journey_state
          FROM scans WHERE itinerary_id <> '' AND event_time > {EPOCH}
          QUALIFY row_number() OVER (PARTITION BY itinerary_id ORDER BY {NEWEST_FIRST}) = 1)
    WHERE journey_state NOT IN ('RECOVERING', 'ON_TIME')),
windows AS (
    SELECT * REPLACE (greatest(freshness_sec, 0) AS freshness_sec) FROM ({windows_sql("scans")})),
schedule_log AS (
    {_select_utc_sql("flight_schedules", "published_at", "dep_time", "arr_time", "bag_cutoff_time")}
    WHERE flight_id <> ''),
schedules AS (
    SELECT * FROM schedule_log QUALIFY version_id = max(version_id) OVER (PARTITION BY flight_id)),
assignment_log AS ({_select_utc_sql("bag_assignments", "published_at")} WHERE bag_id <> ''),
assignments AS (
    SELECT * FROM assignment_log QUALIFY version_id = max(version_id) OVER (PARTITION BY bag_id)),
logged_legs AS (
    SELECT version_id, bag_id, generate_subscripts(legs, 1) AS place,
           unnest(legs, recursive := true)
    FROM assignment_log),
current_legs AS (SELECT * FROM logged_legs SEMI JOIN assignments USING (version_id)),
logged_connections AS (
    SELECT DISTINCT a.version_id, a.bag_id,
           a.flight_id AS inbound_flight_id, b.flight_id AS outbound_flight_id
    FROM logged_legs a JOIN logged_legs b ON a.version_id = b.version_id AND b.place = a.place + 1
    WHERE a.flight_id <> '' AND b.flight_id <> '' AND a.flight_id <> b.flight_id)"""

_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_IS_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def json_field_sql(doc: str, name: str, sql_type: str) -> str:
    """Build SQL to extract a JSON field as `sql_type`, or null if missing, invalid or mistyped."""
    text = f"json_extract_string({doc}, '$.{name}')"
    json_type = f"json_type({doc}, '$.{name}')"
    if sql_type == "VARCHAR":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    if sql_type == "TIMESTAMP":
        return f"""make_timestamp(epoch_us(try_cast(CASE
            WHEN regexp_full_match({text}, '{_ISO_TIME}') THEN {text} || 'Z'
            WHEN regexp_full_match({text}, '{_ISO_TIME}{_ISO_OFFSET}') THEN {text}
        END AS TIMESTAMPTZ)))"""
    if sql_type == "MAP":
        return f"coalesce(len(json_keys({doc}, '$.{name}')), 0)::INT"
    return f"CASE WHEN {json_type} {_IS_NUMBER} THEN try_cast({text} AS {sql_type}) END"


def _decode_messages_sql(source: str, text: str, **typed_fields: str) -> str:
    """Build SQL to decode messages into their fields, plus `doc`, `key_doc` and `has_bad_field`."""
    field_types = {**dict.fromkeys(text.split(), "VARCHAR"), **typed_fields}
    fields = ", ".join(
        f"{json_field_sql('doc', n, sql_type)} AS {n}"
        for n, sql_type in field_types.items()
    )
    has_bad_field = " OR ".join(
        f"(coalesce(json_type(doc, '$.{name}'), 'NULL') <> 'NULL' AND {name} IS NULL)"
        for name in typed_fields
    )

    def json_object_or_null(column: str) -> str:
        valid_json = f"CASE WHEN json_valid({column}) THEN {column} END"
        return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {column} END"

    return f"""
    SELECT *, {has_bad_field} AS has_bad_field FROM (
        SELECT *, {fields} FROM (
            SELECT *, {json_object_or_null("message_value")} AS doc, {json_object_or_null("message_key")} AS key_doc
            FROM ({_select_utc_sql(source, "received_at")})))"""


_BAG_STRING_FIELDS = "bag_id itinerary_id customer_id flight_id airport event_type"
_BAG_TYPED_FIELDS = dict(
    leg_index="INT", event_time="TIMESTAMP", ingest_time="TIMESTAMP", attributes="MAP"
)
_WINDOW_TYPED_FIELDS = dict(
    window_start="TIMESTAMP", window_end="TIMESTAMP", missing="BIGINT"
)
_TOPIC_QUERIES = {
    "scan_topic": _decode_messages_sql(
        "scan_messages",
        f"event_id {_BAG_STRING_FIELDS} scan_point_id reader_type",
        confidence="DOUBLE",
        **_BAG_TYPED_FIELDS,
    ),
    "bag_topic": _decode_messages_sql(
        "changelog_messages WHERE topic = 'bag_latest'",
        _BAG_STRING_FIELDS,
        **_BAG_TYPED_FIELDS,
    ),
    "kpi_topic": _decode_messages_sql(
        "changelog_messages WHERE topic = 'flight_kpis'",
        "flight_id severity",
        events="BIGINT",
        loaded="BIGINT",
        freshness_sec="DOUBLE",
        **_WINDOW_TYPED_FIELDS,
    ),
    "alert_topic": _decode_messages_sql(
        "changelog_messages WHERE topic = 'alerts'",
        "flight_id severity",
        **_WINDOW_TYPED_FIELDS,
    ),
    "notification_topic": _decode_messages_sql(
        "changelog_messages WHERE topic = 'notifications'",
        "itinerary_id journey_state last_event_type last_airport",
        last_event_time="TIMESTAMP",
        updated_at="TIMESTAMP",
    ),
    "schedule_topic": _decode_messages_sql(
        "plan_messages WHERE topic = 'schedule'",
        "flight_id airport_origin airport_dest",
        dep_time="TIMESTAMP",
        arr_time="TIMESTAMP",
        bag_cutoff_time="TIMESTAMP",
        expected_bags="INT",
    ),
    "assignment_topic": _decode_messages_sql(
        "plan_messages WHERE topic = 'assignment'",
        "bag_id itinerary_id customer_id",
        bags_in_itinerary="INT",
    ),
}

WITH_TOPICS = f"""
WITH {", ".join(f"{name} AS ({query})" for name, query in _TOPIC_QUERIES.items())},
accepted_scans AS (
    SELECT * FROM (
        SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time,
                          date_trunc('millisecond', ingest_time) AS ingest_time)
        FROM scan_topic)
    WHERE event_time > {EPOCH} AND ingest_time IS NOT NULL)"""

ALL_MESSAGES = f"""
    {_select_utc_sql("scan_messages", "received_at")} WHERE topic = 'scans'
    UNION ALL {_select_utc_sql("plan_messages", "received_at")} WHERE topic IN ('schedule', 'assignment')
    UNION ALL {_select_utc_sql("changelog_messages", "received_at")}
    WHERE topic IN ('bag_latest', 'flight_kpis', 'alerts', 'notifications')"""
