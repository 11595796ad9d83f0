"""Publish schedules, assignments and scans as JSON."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import (
    epoch_micros,
    floor_time,
    from_epoch_micros,
    timestamp_lit,
)
from holdall.functions.values import is_non_empty
from holdall.operators.keyed import skew_safe_join, union_by_name
from holdall.operators.routing import current_versions
from holdall.operators.scans import filter_valid_scans
from holdall.sources.folders import materialize, temporary_scratch
from holdall.sources.messages import WRITE_OPTIONS, encode
from holdall.sources.schemas import (
    ASSIGNMENT_FORMAT,
    SCAN_FORMAT,
    SCAN_SCHEMA,
    SCHEDULE_FORMAT,
    MessageFormat,
)
from holdall.sources.tables import Table, save
from holdall.sources.topics import Topic, open_topic

LOOKAHEAD = timedelta(seconds=30)
FEEDS = (SCHEDULE_FORMAT, ASSIGNMENT_FORMAT, SCAN_FORMAT)

# Destinations for "schedule", "assignment" and "scans". Each defaults to a folder under `output`.
Topics = Mapping[str, str | Topic | None]


class Outbox:
    """Transactional outbox that records a publisher's messages and forwards them to its topics.

    Each run commits its messages atomically and then forwards them. If a run fails between the two
    steps, the next run completes the forwarding.
    """

    _SCHEMA = """
        run_at timestamp, topic string, message_key string, message_value string,
        version_id bigint, event_time timestamp, arrival_hour timestamp
    """

    def __init__(
        self, spark: SparkSession, output: str, producer: str, topics: Topics | None
    ):
        self.table = Table(
            spark,
            f"{output}/outbox_{producer}",
            self._SCHEMA,
            split_by=["topic"],
            sort_by=["message_key", "event_time", "version_id"],
            clustered=True,
        )
        self.producer = producer
        self.topics: dict[str, Topic] = {}
        for name in (message_format.topic for message_format in FEEDS):
            address = (topics or {}).get(name) or f"{output}/topics/{name}"
            self.topics[name] = open_topic(spark, address)

    def unsent(self, df: DataFrame, message_format: MessageFormat) -> DataFrame:
        """Return messages for the unsent rows of an append-only table, preserving duplicates.

        Row counts are compared per arrival hour, and only hours whose count has changed are diffed
        message by message. No high-water mark is used, so late-arriving rows are always sent.
        """
        messages = _encode_messages(df, message_format)
        if not self.table.has(0):
            return messages
        sent = (
            self.table.read()
            .filter(F.col("topic") == message_format.topic)
            .select(*messages.columns)
        )
        source_df, outbox_df = (
            side.groupBy("arrival_hour").count() for side in (messages, sent)
        )
        changed_hours = materialize(
            source_df.subtract(outbox_df).drop("count"), "changed-hours"
        )
        source_df, outbox_df = (
            skew_safe_join(side, changed_hours, "arrival_hour", "semi")
            for side in (messages, sent)
        )
        return source_df.exceptAll(outbox_df)

    def send(self, messages: DataFrame, number: int) -> None:
        self.table.append(messages, number)
        self.forward()

    def forward(self) -> None:
        last_commit = self.table.last_number()
        for name, topic in self.topics.items():
            topic.create()
            if last_commit >= 0 and not topic.has(last_commit, self.producer):
                messages = self.table.written_by(last_commit).filter(
                    F.col("topic") == name
                )
                if name != SCAN_FORMAT.topic:
                    messages = messages.withColumn("message_id", F.col("version_id"))
                topic.publish(messages, last_commit, self.producer)


class FeedPublisher:
    """Publishes each row of the three feeds as a keyed message, skipping rows already sent.

    A record's `version_id` is its offset in the topic. Rows without a key are skipped.
    """

    def __init__(self, spark: SparkSession, output: str, topics: Topics | None = None):
        self.outbox = Outbox(spark, output, "feeds", topics)

    def run(
        self, schedules: DataFrame, assignments: DataFrame, scans: DataFrame
    ) -> None:
        self.outbox.forward()
        with temporary_scratch():
            messages = union_by_name(
                *map(self.outbox.unsent, (schedules, assignments, scans), FEEDS)
            )
            if not messages.isEmpty():
                self.outbox.send(messages, self.outbox.table.last_number() + 1)


class PublishResult(NamedTuple):
    messages: DataFrame
    report: DataFrame


def publish_topics(
    schedules: DataFrame,
    assignments: DataFrame,
    scans: DataFrame,
    output: str,
    topics: Topics | None = None,
) -> PublishResult:
    """Run a `FeedPublisher` and report the `sent` and `skipped` row counts for each topic."""
    publisher = FeedPublisher(scans.sparkSession, output, topics)
    publisher.run(schedules, assignments, scans)
    topic_counts = []
    for message_format, df in zip(FEEDS, (schedules, assignments, scans)):
        sent_count = F.count_if(is_non_empty(message_format.id_field))
        count_exprs = [
            sent_count.alias("sent"),
            (F.count("*") - sent_count).alias("skipped"),
        ]
        topic_counts.append(
            df.agg(F.lit(message_format.topic).alias("topic"), *count_exprs)
        )
    return PublishResult(
        publisher.outbox.table.read().select("topic", "message_key", "message_value"),
        save(reduce(DataFrame.union, topic_counts), f"{output}/report"),
    )


class DueScanPublisher:
    """Publishes each scan once when it is due, along with the related schedule and assignment.

    Scans added to the table after their due time are published by the next run.
    """

    def __init__(self, spark: SparkSession, output: str, topics: Topics | None = None):
        self.outbox = Outbox(spark, output, "due", topics)

    def run(
        self,
        scans: DataFrame,
        schedules: DataFrame,
        assignments: DataFrame,
        run_at: datetime,
    ) -> None:
        self.outbox.forward()
        due_scans = filter_valid_scans(scans, "bag_id").filter(
            F.col("event_time") <= timestamp_lit(run_at + LOOKAHEAD)
        )
        with temporary_scratch():
            unsent = materialize(self._unsent(due_scans), "due-scans")
            if unsent.isEmpty():
                return
            # Range partitioning keeps a bag's scans ordered across files while splitting hot keys.
            # Salting with the input partition ID also distributes duplicates of a single scan.
            salted = unsent.withColumn("origin", F.spark_partition_id())
            message_dfs = [
                salted.repartitionByRange("message_key", "event_time", "origin")
            ]
            scan_keys = unsent.select("flight_id", F.col("message_key").alias("bag_id"))
            for message_format, changelog in {
                SCHEDULE_FORMAT: schedules,
                ASSIGNMENT_FORMAT: assignments,
            }.items():
                join_key = message_format.id_field
                referenced_keys = scan_keys.select(join_key).distinct()
                message_dfs.append(
                    _encode_messages(
                        current_versions(changelog, join_key).join(
                            referenced_keys, join_key, "semi"
                        ),
                        message_format,
                    )
                )
            commit_number = max(
                epoch_micros(run_at), self.outbox.table.last_number() + 1
            )
            self.outbox.send(
                union_by_name(*message_dfs).withColumn("run_at", timestamp_lit(run_at)),
                commit_number,
            )

    def result(self) -> DataFrame:
        """Return the message count and latest version sent per run, topic and key."""
        grouped = self.outbox.table.read().groupBy("run_at", "topic", "message_key")
        return grouped.agg(
            F.count("*").alias("messages"), F.max("version_id").alias("version_id")
        )

    def _unsent(self, due_scans: DataFrame) -> DataFrame:
        """Return messages for due scans that have not been sent, each with its `flight_id`.

        The last commit number is an upper bound on the `run_at` of every run that sent messages.
        Only scans due by then need to be compared with the outbox; the rest are known to be new.
        """
        last_commit = self.outbox.table.last_number()
        if last_commit < 0:
            return _encode_messages(due_scans, SCAN_FORMAT, "flight_id")
        was_due = F.col("event_time") <= timestamp_lit(
            from_epoch_micros(last_commit) + LOOKAHEAD
        )
        late_messages = self.outbox.unsent(due_scans.filter(was_due), SCAN_FORMAT)
        late_messages = late_messages.withColumn(
            "flight_id", F.json_tuple("message_value", "flight_id")
        )
        return _encode_messages(
            due_scans.filter(~was_due), SCAN_FORMAT, "flight_id"
        ).unionByName(late_messages)


def export_scans(scans: DataFrame, output: str) -> str:
    """Export all scans as NDJSON, sorted by event time within each file.

    Overwrites any previous export and returns the directory containing the files.
    """
    table = _get_export_table(scans.sparkSession, output, SCAN_SCHEMA)
    table.replace(_round_confidence(scans))
    return f"{table.folder.path}/{table.commits()[-1].name}"


def read_export(
    spark: SparkSession, output: str, times_as_text: bool = False
) -> DataFrame:
    schema = (
        SCAN_SCHEMA.replace("timestamp", "string") if times_as_text else SCAN_SCHEMA
    )
    return _get_export_table(spark, output, schema).read()


def _get_export_table(spark: SparkSession, output: str, schema: str) -> Table:
    layout = {
        "sort_by": ["event_time"],
        "file_format": "json",
        "options": WRITE_OPTIONS,
    }
    return Table(spark, f"{output}/scans", schema, **layout)


def _encode_messages(
    df: DataFrame, message_format: MessageFormat, *extra_cols: str
) -> DataFrame:
    if message_format == SCAN_FORMAT:
        df = _round_confidence(df)
        order_col = "event_time"
        arrival_col = "ingest_time"
    else:
        order_col = "version_id"
        arrival_col = "published_at"
    arrival_hour = floor_time(arrival_col, timedelta(hours=1)).alias("arrival_hour")
    return encode(df, message_format).select(
        "topic", "message_key", "message_value", order_col, arrival_hour, *extra_cols
    )


def _round_confidence(scans: DataFrame) -> DataFrame:
    """Round `confidence` to four decimal places for serialization."""
    return scans.withColumn("confidence", F.bround("confidence", 4))
