"""Evaluate and publish cutoff alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import SECOND, epoch_micros, timestamp_lit, utc_date
from holdall.operators.funnel import cutoff_alerts
from holdall.sources.folders import materialize
from holdall.sources.messages import to_json_object
from holdall.sources.tables import KeyedTable
from holdall.sources.topics import Topic, open_topic


class CutoffAlerter:
    """Appends cutoff alerts to a table and publishes them as messages keyed by `alert_id`.

    Commit numbers are derived from `as_of`, so evaluating an earlier second adds no alerts.
    Re-evaluating the same second publishes only the changes: new alerts, and deletes for alerts
    that no longer apply.
    """

    _SCHEMA = """
        alert_id string, flight_id string, rule_id string, severity string, expected_bags int,
        loaded bigint, missing bigint, cutoff_time timestamp,
        payload string, created_at timestamp, created_date date
    """

    def __init__(
        self, spark: SparkSession, output: str, topic: str | Topic | None = None
    ):
        path = f"{output}/cutoff_alerts"
        keys = ["created_at", "alert_id", "created_date"]
        self.table = KeyedTable(
            spark, path, self._SCHEMA, keys, split_by=["created_date"]
        )
        self.topic = open_topic(spark, topic or f"{output}/topics/cutoff_alerts")

    def evaluate(self, funnel: DataFrame, as_of: datetime) -> None:
        # Recover first in case the previous evaluation failed between committing and publishing.
        self._publish_newest()
        detail_cols = ["expected_bags", "loaded", "missing", "cutoff_time"]
        payload = to_json_object(
            "flight_id",
            "severity",
            "rule_id",
            timestamp_lit(as_of).alias("now"),
            *detail_cols,
        )
        created_at = as_of.replace(microsecond=0)
        audit_cols = {
            "created_at": timestamp_lit(created_at),
            "created_date": utc_date(timestamp_lit(created_at)),
        }
        alerts = cutoff_alerts(funnel, as_of).withColumns(
            {"payload": payload, **audit_cols}
        )
        last_commit = self.table.last_number()
        if last_commit < epoch_micros(created_at):
            self.table.upsert(alerts, epoch_micros(created_at))
        elif last_commit < epoch_micros(created_at + SECOND):
            existing_alerts = self.table.read()
            for name, value in audit_cols.items():
                existing_alerts = existing_alerts.filter(F.col(name) == value)
            changes = materialize(
                self.table.difference(existing_alerts, alerts), "alert-changes"
            )
            if not changes.isEmpty():
                self.table.upsert(changes)
        self._publish_newest()

    def result(self) -> DataFrame:
        return self.table.read().drop("payload", "created_at", "created_date")

    def _publish_newest(self) -> None:
        last_commit = self.table.last_number()
        if last_commit >= 0 and not self.topic.has(last_commit):
            messages = self.table.written_by(last_commit).select(
                F.lit("cutoff_alerts").alias("topic"),
                F.col("alert_id").alias("message_key"),
                F.col("payload").alias("message_value"),
            )
            self.topic.publish(messages, last_commit)
