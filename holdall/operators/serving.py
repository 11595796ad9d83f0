"""The five serving tables that dashboards read, and the projections that produce their rows.

Serving rows have no nulls (missing values default to '', 0, the epoch or an empty map), and
timestamps are truncated to seconds. Each projection takes `loaded_at`, the row's load timestamp.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType, TimestampType

from holdall.functions.stages import risk_reason
from holdall.functions.times import (
    EPOCH,
    SECOND,
    format_time,
    floor_time,
    timestamp_lit,
)
from holdall.functions.values import (
    ColumnLike,
    as_column,
    clamp_non_negative,
    safe_ratio,
    empty_if_null,
)
from holdall.operators import kpis, latest
from holdall.operators.scans import filter_valid_scans
from holdall.vocabulary import CRITICAL


@dataclass(frozen=True)
class ServingTable:
    """A serving table's schema, on-disk sort order and derived columns."""

    name: str
    schema: str
    order: tuple[str, ...]
    main_time: str
    derive: Callable[[], Mapping[str, Column]] = dict
    stamp: str = "updated_at"

    def rows(
        self, records: DataFrame, loaded_at: ColumnLike, *extra_cols: ColumnLike
    ) -> DataFrame:
        """Project valid records onto the schema. The ID is unchanged, so filters on it are pushed down."""
        id_field, *fields = StructType.fromDDL(self.schema)
        derived_cols = {**self.derive(), self.stamp: as_column(loaded_at)}
        columns = [
            _cast_or_default(
                derived_cols.get(field.name, F.col(field.name)), field.dataType
            ).alias(field.name)
            for field in fields
        ]
        return records.select(id_field.name, *columns, *extra_cols)


def _cast_or_default(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return floor_time(F.coalesce(value, timestamp_lit(EPOCH)), SECOND)
    if isinstance(data_type, StringType):
        return empty_if_null(value)
    default = F.create_map() if isinstance(data_type, MapType) else F.lit(0)
    return F.coalesce(value.try_cast(data_type), default.cast(data_type))


def _kpi_columns() -> dict[str, Column]:
    route = F.split_part("flight_id", F.lit("|"), F.lit(3))
    return {
        "airport_origin": F.split_part(route, F.lit("->"), F.lit(1)),
        "airport_dest": F.split_part(route, F.lit("->"), F.lit(2)),
        "dep_time": F.col("window_start"),
        "arr_time": F.col("window_end"),
        "loaded_pct": safe_ratio("loaded", "events"),
        "missing_bags": clamp_non_negative("missing"),
        "freshness_sec": clamp_non_negative("freshness_sec"),
    }


def _alert_columns() -> dict[str, Column]:
    bounds = [
        format_time(F.coalesce(name, timestamp_lit(EPOCH))).alias(name)
        for name in ("window_start", "window_end")
    ]
    return {
        "rule_id": F.when(F.col("severity") == CRITICAL, "freshness_lag").otherwise(
            "missing_bags"
        ),
        "payload": F.to_json(
            F.struct(F.zeroifnull("missing").alias("missing"), *bounds)
        ),
    }


def _status_columns() -> dict[str, Column]:
    return {
        "latest_event": F.col("last_event_type"),
        "latest_event_time": F.col("last_event_time"),
        "connection_airport": F.col("last_airport"),
        "risk_reason": risk_reason(),
    }


_BAG_COLUMNS = """
    bag_id string, itinerary_id string, customer_id string, flight_id string, leg_index int,
    airport string, event_type string, event_time timestamp, ingest_time timestamp
"""
BAG_EVENTS = ServingTable(
    "bag_events",
    f"""
    {_BAG_COLUMNS}, scan_point_id string, reader_type string, confidence double,
    attributes map<string, string>, updated_at timestamp
    """,
    order=("bag_id", "event_time"),
    main_time="event_time",
)
BAG_LATEST = ServingTable(
    "bag_latest",
    f"{_BAG_COLUMNS}, attributes map<string, string>, updated_at timestamp",
    order=("bag_id",),
    main_time="event_time",
)
# One row per window: `dep_time` and `arr_time` are its bounds; `loaded_pct` is a fraction from 0 to 1.
FLIGHT_KPIS = ServingTable(
    "flight_kpis",
    """
    flight_id string, airport_origin string, airport_dest string,
    dep_time timestamp, arr_time timestamp,
    loaded_pct double, missing_bags bigint, freshness_sec bigint, updated_at timestamp
    """,
    order=("flight_id", "dep_time"),
    main_time="dep_time",
    derive=_kpi_columns,
)
ALERTS = ServingTable(
    "alerts",
    """
    flight_id string, rule_id string, window_start timestamp, severity string, payload string,
    created_at timestamp
    """,
    order=("flight_id", "rule_id", "window_start"),
    main_time="window_start",
    derive=_alert_columns,
    stamp="created_at",
)
ITINERARY_STATUS = ServingTable(
    "itinerary_status",
    """
    itinerary_id string, journey_state string, latest_event string, latest_event_time timestamp,
    connection_airport string, risk_reason string, updated_at timestamp
    """,
    order=("itinerary_id",),
    main_time="latest_event_time",
    derive=_status_columns,
)


def build_bag_events(scans: DataFrame) -> DataFrame:
    """Build `bag_events` as it would be after loading these scans; likewise for the four builders below."""
    return BAG_EVENTS.rows(filter_valid_scans(scans, "bag_id"), "ingest_time")


def build_bag_latest(scans: DataFrame) -> DataFrame:
    return BAG_LATEST.rows(latest.bag_latest(scans), "ingest_time")


def build_flight_kpis(scans: DataFrame) -> DataFrame:
    return FLIGHT_KPIS.rows(kpis.flight_kpis(scans), "window_end")


def build_alerts(scans: DataFrame) -> DataFrame:
    return ALERTS.rows(kpis.flight_alerts(kpis.flight_kpis(scans)), "window_end")


def build_itinerary_status(scans: DataFrame) -> DataFrame:
    states = latest.itinerary_state(latest.itinerary_latest(scans))
    return ITINERARY_STATUS.rows(latest.itinerary_notifications(states), "updated_at")
