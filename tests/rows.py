"""Building small input tables by hand. All ids, flights and airports are made up for the tests."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NOON = datetime(2026, 3, 10, 12)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_INT = pa.int32()
_LONG = pa.int64()
_LEG_STRUCT = pa.struct(dict(leg_index=_INT, flight_id=_TEXT, origin=_TEXT, dest=_TEXT))
_BAG_FIELDS = dict(bag_id=_TEXT, itinerary_id=_TEXT, customer_id=_TEXT)
_VERSION_FIELDS = dict(version_id=_LONG, published_at=_TIME)
_MESSAGE_FIELDS = dict(
    message_id=_LONG,
    received_at=_TIME,
    topic=_TEXT,
    message_key=_TEXT,
    message_value=_TEXT,
)
TABLE_SCHEMAS = {
    "bag_scans": dict(
        event_id=_TEXT,
        **_BAG_FIELDS,
        flight_id=_TEXT,
        leg_index=_INT,
        airport=_TEXT,
        event_type=_TEXT,
        event_time=_TIME,
        ingest_time=_TIME,
        scan_point_id=_TEXT,
        reader_type=_TEXT,
        confidence=pa.float64(),
        attributes=pa.map_(_TEXT, _TEXT),
    ),
    "flight_schedules": dict(
        **_VERSION_FIELDS,
        flight_id=_TEXT,
        airport_origin=_TEXT,
        airport_dest=_TEXT,
        dep_time=_TIME,
        arr_time=_TIME,
        bag_cutoff_time=_TIME,
        expected_bags=_INT,
    ),
    "bag_assignments": dict(
        **_VERSION_FIELDS,
        **_BAG_FIELDS,
        bags_in_itinerary=_INT,
        legs=pa.list_(_LEG_STRUCT),
    ),
    "scan_messages": _MESSAGE_FIELDS,
    "plan_messages": _MESSAGE_FIELDS,
    "changelog_messages": _MESSAGE_FIELDS,
    "departure_feed": dict(
        page_id=_LONG, fetched_at=_TIME, airport=_TEXT, page_json=_TEXT
    ),
    "destinations": dict(
        airport=_TEXT, long_haul=pa.bool_(), medium_haul=pa.bool_(), block_minutes=_INT
    ),
    "aircraft_types": dict(aircraft_code=_TEXT, seats=_INT),
}

_id_counter = itertools.count(1)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a UTC timestamp offset from noon on the last day of the extract."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def scan(event_type: str | None, minutes: float = 0, **overrides) -> dict:
    return {
        "event_id": f"e{next(_id_counter):06}",
        "bag_id": "B1",
        "itinerary_id": "I1",
        "customer_id": "C1",
        "flight_id": "F1",
        "leg_index": 0,
        "airport": "AAA",
        "event_type": event_type,
        "event_time": at(minutes),
        "ingest_time": at(minutes, 5),
        **overrides,
    }


def schedule(
    flight_id: str, departs: float = 0, lands: float | None = None, **overrides
) -> dict:
    return {
        "version_id": next(_id_counter),
        "published_at": at(-10_000),
        "flight_id": flight_id,
        "airport_origin": "AAA",
        "airport_dest": "BBB",
        "dep_time": at(departs),
        "arr_time": at(departs + 60 if lands is None else lands),
        "bag_cutoff_time": at(departs - 45),
        "expected_bags": 1,
        **overrides,
    }


def assignment(bag_id: str | None, *flight_ids: str | None, **overrides) -> dict:
    return {
        "version_id": next(_id_counter),
        "published_at": at(-10_000),
        "bag_id": bag_id,
        "itinerary_id": "I1",
        "customer_id": "C1",
        "legs": [
            {"leg_index": i, "flight_id": flight_id}
            for i, flight_id in enumerate(flight_ids)
        ],
        **overrides,
    }


def as_json(value: object) -> str:
    return json.dumps(value, default=lambda dt: dt.replace(tzinfo=UTC).isoformat())


def make_message(
    value: dict | str | None, topic: str = "scans", key: str | None = None
) -> dict:
    return {
        "message_id": next(_id_counter),
        "received_at": NOON,
        "topic": topic,
        "message_key": key,
        "message_value": as_json(value) if isinstance(value, dict) else value,
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def scans(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, "bag_scans", list(rows))


def schedules(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, "flight_schedules", list(rows))


def assignments(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, "bag_assignments", list(rows))


def append_input_file(data_dir: str | Path, table_name: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file to a table's directory and return the directory path."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{next(_id_counter):06}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def write_tables(data_dir: str | Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
