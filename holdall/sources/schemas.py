"""Explicit schemas for the input tables and JSON messages. Schema inference is never used."""

from dataclasses import dataclass

SCAN_SCHEMA = """
    event_id string, bag_id string, itinerary_id string, customer_id string, flight_id string,
    leg_index int, airport string, event_type string, event_time timestamp, ingest_time timestamp,
    scan_point_id string, reader_type string, confidence double, attributes map<string, string>
"""
SCHEDULE_SCHEMA = """
    flight_id string, airport_origin string, airport_dest string,
    dep_time timestamp, arr_time timestamp, bag_cutoff_time timestamp, expected_bags int
"""
ASSIGNMENT_SCHEMA = """
    bag_id string, itinerary_id string, customer_id string, bags_in_itinerary int,
    legs array<struct<leg_index: int, flight_id: string, origin: string, dest: string>>
"""
MESSAGE_SCHEMA = """
    message_id bigint, received_at timestamp, topic string, message_key string, message_value string
"""
# Scan messages that contain either a decoded `scan` struct or the raw payload.
DECODED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, scan struct<{SCAN_SCHEMA}>"
_LOG_POSITION_FIELDS = "version_id bigint, published_at timestamp"

INPUT_TABLE_SCHEMAS = {
    "bag_scans": SCAN_SCHEMA,
    "flight_schedules": f"{_LOG_POSITION_FIELDS}, {SCHEDULE_SCHEMA}",
    "bag_assignments": f"{_LOG_POSITION_FIELDS}, {ASSIGNMENT_SCHEMA}",
    "scan_messages": MESSAGE_SCHEMA,
    "plan_messages": MESSAGE_SCHEMA,
    "changelog_messages": MESSAGE_SCHEMA,
    "departure_feed": "page_id bigint, fetched_at timestamp, airport string, page_json string",
    "destinations": "airport string, long_haul boolean, medium_haul boolean, block_minutes int",
    "aircraft_types": "aircraft_code string, seats int",
}


@dataclass(frozen=True)
class MessageFormat:
    """A topic's JSON message format: its schema, key fields and primary timestamp field."""

    topic: str
    fields: str
    keys: tuple[str, ...]
    main_time: str | None = None

    @property
    def id_field(self) -> str:
        return self.keys[0]


SCAN_FORMAT = MessageFormat("scans", SCAN_SCHEMA, ("bag_id",), "event_time")
SCHEDULE_FORMAT = MessageFormat("schedule", SCHEDULE_SCHEMA, ("flight_id",))
ASSIGNMENT_FORMAT = MessageFormat("assignment", ASSIGNMENT_SCHEMA, ("bag_id",))
BAG_LATEST_FORMAT = MessageFormat(
    "bag_latest",
    """
    bag_id string, itinerary_id string, customer_id string, flight_id string, leg_index int,
    event_type string, airport string, event_time timestamp, ingest_time timestamp,
    attributes map<string, string>
    """,
    ("bag_id",),
    "event_time",
)
BAG_STAGE_FORMAT = MessageFormat(
    "bag_stage",
    """
    bag_id string, itinerary_id string, customer_id string, flight_id string, leg_index int,
    stage string, last_scan_point string, last_event_time timestamp
    """,
    ("bag_id",),
    "last_event_time",
)
KPI_FORMAT = MessageFormat(
    "flight_kpis",
    """
    flight_id string, window_start timestamp, window_end timestamp,
    events bigint, loaded bigint, missing bigint, freshness_sec double, severity string
    """,
    ("flight_id", "window_start"),
    "window_start",
)
ALERT_FORMAT = MessageFormat(
    "alerts",
    """
    flight_id string, window_start timestamp, window_end timestamp, severity string, missing bigint
    """,
    ("flight_id", "window_start"),
    "window_start",
)
NOTIFICATION_FORMAT = MessageFormat(
    "notifications",
    """
    itinerary_id string, journey_state string, last_event_type string, last_airport string,
    last_event_time timestamp, updated_at timestamp
    """,
    ("itinerary_id",),
    "last_event_time",
)
CHANGELOG_FORMATS = (BAG_LATEST_FORMAT, KPI_FORMAT, ALERT_FORMAT, NOTIFICATION_FORMAT)
FORMATS_BY_TABLE = {
    "scan_messages": (SCAN_FORMAT,),
    "plan_messages": (SCHEDULE_FORMAT, ASSIGNMENT_FORMAT),
    "changelog_messages": CHANGELOG_FORMATS,
}
