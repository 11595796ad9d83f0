"""Jobs that load topics into the five serving tables and the schedule and assignment tables.

All jobs are stateless. Keyed tables order each key's versions by `message_id`, so they tolerate
out-of-order and duplicate messages.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import timestamp_lit, utc_date
from holdall.operators import serving
from holdall.sources import schemas
from holdall.sources.messages import (
    decode_changelog,
    decode_plan_changes,
    decode_valid_scans,
    validate,
)
from holdall.sources.streams import Source
from holdall.sources.tables import KeyedTable, Table
from holdall.sources.topics import Feed
from holdall.streaming.base import Outputs, StreamJob, persisted


class ServingLoad(StreamJob):
    """Validates a topic's messages and writes them to a serving table, skipping invalid ones.

    If `keys` is set, it applies upserts and deletes; otherwise it is append-only. The table is
    partitioned by `date` unless a key's date can change.
    """

    form: schemas.MessageFormat
    serves: serving.ServingTable
    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, source: Source, output: str):
        self.name = f"load_{self.serves.name}"
        super().__init__(spark, source, output)
        path = f"{output}/{self.serves.name}"
        schema_with_date = f"{self.serves.schema}, date date"
        if not self.keys:
            self.table = Table(
                spark,
                path,
                schema_with_date,
                split_by=["date"],
                sort_by=self.serves.order,
            )
        elif "date" in self.keys:
            self.table = KeyedTable(
                spark, path, schema_with_date, self.keys, split_by=["date"]
            )
        else:
            self.table = KeyedTable(spark, path, self.serves.schema, self.keys)

    def outputs(self) -> Outputs:
        return [self.table]

    def accepted(self) -> DataFrame:
        messages = self.source.messages(self.spark, self.checkpoint, self.form.topic)
        return decode_changelog(messages, self.form).filter(F.isnull("reason"))

    def stream(self) -> DataFrame:
        return self.reshaped(self.accepted())

    def reshaped(self, valid_df: DataFrame) -> DataFrame:
        if self.keys:
            version = F.col("message_id").alias("version")
            serving_df = self.serves.rows(
                valid_df, "received_at", "is_deleted", version
            )
        else:
            serving_df = self.serves.rows(
                valid_df.filter(~F.col("is_deleted")), "received_at"
            )
        return serving_df.withColumn("date", utc_date(self.serves.main_time))

    def write(self, batch: DataFrame, number: int) -> None:
        if self.keys:
            self.table.upsert(batch, number)
        else:
            self.table.append(batch, number)

    def rows(self, loaded_after: datetime | None = None) -> DataFrame:
        """Read the table. With `loaded_after`, skip older files before resolving versions."""
        if loaded_after is None:
            return self.table.read()
        is_recent = F.col(self.serves.stamp) > timestamp_lit(loaded_after)
        if self.keys:
            return self.table.resolve(self.table.versions().filter(is_recent))
        return self.table.read().filter(is_recent)

    def result(self) -> DataFrame:
        return self.rows().drop("date")


class BagEventsLoad(ServingLoad):
    """Appends every valid scan, including duplicates, to `bag_events`."""

    form, serves = schemas.SCAN_FORMAT, serving.BAG_EVENTS

    def accepted(self) -> DataFrame:
        scans = validate(self.source.messages(self.spark, self.checkpoint), self.form)
        return scans.filter(F.isnull("reason")).withColumn("is_deleted", F.lit(False))


class ForwardingEventsLoad(BagEventsLoad):
    """Also forwards every message to `decoded_topic`, so downstream jobs need not parse it."""

    def __init__(
        self, spark: SparkSession, source: Source, output: str, decoded_topic: Feed
    ):
        super().__init__(spark, source, output)
        self.decoded = decoded_topic

    def outputs(self) -> Outputs:
        return [self.decoded, self.table]

    def stream(self) -> DataFrame:
        return decode_valid_scans(self.source.messages(self.spark, self.checkpoint))

    def write(self, batch: DataFrame, number: int) -> None:
        with persisted(batch) as messages:
            # Reset `received_at` so that an old backlog cannot expire before it is consumed.
            self.decoded.publish(
                messages.withColumn("received_at", F.current_timestamp()), number
            )
            valid_df = messages.filter(F.isnotnull("scan")).select(
                "scan.*", "received_at"
            )
            super().write(
                self.reshaped(valid_df.withColumn("is_deleted", F.lit(False))), number
            )


class BagLatestLoad(ServingLoad):
    """Upserts the bag changelog into `bag_latest` in message order, regardless of timestamps."""

    form, serves, keys = schemas.BAG_LATEST_FORMAT, serving.BAG_LATEST, ["bag_id"]


class FlightKpisLoad(ServingLoad):
    """Appends the KPI changelog to `flight_kpis`."""

    form, serves = schemas.KPI_FORMAT, serving.FLIGHT_KPIS


class AlertsLoad(ServingLoad):
    """Appends the alert changelog to `alerts`, with a rule and a JSON payload per alert."""

    form, serves = schemas.ALERT_FORMAT, serving.ALERTS


class ItineraryStatusLoad(ServingLoad):
    """Upserts notifications into `itinerary_status` and deletes recovered itineraries."""

    form, serves, keys = (
        schemas.NOTIFICATION_FORMAT,
        serving.ITINERARY_STATUS,
        ["itinerary_id"],
    )


class PlanLoad(StreamJob):
    """Upserts the latest record per key from a plan topic. Each version replaces the whole row."""

    form: schemas.MessageFormat
    table_name: str

    def __init__(self, spark: SparkSession, source: Source, output: str):
        self.name = f"load_{self.table_name}"
        super().__init__(spark, source, output)
        path = f"{output}/{self.table_name}"
        self.table = KeyedTable(spark, path, self.form.fields, self.form.keys)

    def outputs(self) -> Outputs:
        return [self.table]

    def stream(self) -> DataFrame:
        messages = self.source.messages(self.spark, self.checkpoint, self.form.topic)
        return decode_plan_changes(messages, self.form)

    def write(self, batch: DataFrame, number: int) -> None:
        self.table.upsert(batch, number)

    def result(self) -> DataFrame:
        return self.table.read()


class SchedulesLoad(PlanLoad):
    """Maintains the current schedule of every flight."""

    form, table_name = schemas.SCHEDULE_FORMAT, "schedules"


class AssignmentsLoad(PlanLoad):
    """Maintains the current leg assignments of every bag."""

    form, table_name = schemas.ASSIGNMENT_FORMAT, "assignments"
