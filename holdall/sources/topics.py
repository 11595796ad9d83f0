"""Sinks for keyed messages, backed by a directory or a Kafka topic.

Directory sinks write each batch exactly once. Kafka delivery is at-least-once: a batch may be
resent after a failure, which is safe because upserts are idempotent.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdall.functions.times import epoch_micros, from_epoch_micros, timestamp_lit
from holdall.sources.schemas import MESSAGE_SCHEMA, SCAN_SCHEMA
from holdall.sources.streams import (
    KafkaSource,
    MessageFiles,
    ScanFiles,
    Source,
    from_kafka_records,
)
from holdall.sources.tables import Commit, Table

DEFAULT_PRODUCER = "job"


class Feed(Table):
    """An append-only table that streaming jobs consume as a file source.

    File streams ignore success markers, so each batch is staged in a hidden directory and renamed
    once complete. Commits are never merged, since consumers would reprocess the merged files. Each
    `producer` has its own sequence of batch IDs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, **kwargs
    ):
        super().__init__(spark, path, schema, merge_above=None, **kwargs)

    def publish(
        self, df: DataFrame, batch_id: int, producer: str = DEFAULT_PRODUCER
    ) -> None:
        if not self.has(batch_id, producer):
            self._write(
                df, self.folder.new_child(f".commit={batch_id}_{batch_id}_{producer}")
            )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.publish(df, self.last_number() + 1 if batch_id is None else batch_id)

    def replace(self, df: DataFrame) -> None:
        raise TypeError("What consumers have read cannot be replaced.")

    def compact(self) -> None:
        """No-op: commits are never merged. `holdall.jobs.topic_cleaning` prunes them in place."""

    def has(self, batch_id: int, producer: str = DEFAULT_PRODUCER) -> bool:
        """Check only this batch's success marker, as a feed has too many commits to scan."""
        return bool(
            self.folder.find(f"commit={batch_id}_{batch_id}_{producer}_*/_SUCCESS")
        )

    def published(self, batch_id: int, producer: str = DEFAULT_PRODUCER) -> DataFrame:
        """Return the rows of one batch without scanning the other commit directories."""
        markers = self.folder.find(
            f"commit={batch_id}_{batch_id}_{producer}_*/_SUCCESS"
        )
        return self._load([marker.partition("/")[0] for marker in markers])

    def commits(self, before: int | None = None) -> list[Commit]:
        completed = (
            commit
            for commit in self._finished()
            if before is None or commit.last < before
        )
        return sorted(completed, key=lambda commit: (commit.last, commit.name))

    def remove_emptied(self, commit_dirs: Collection[str]) -> None:
        """Delete any of the given commit directories that have no data files left.

        Each producer's latest commit is retained to track its progress.
        """
        latest_by_producer = {
            commit.name.split("_")[2]: commit.name for commit in self.commits()
        }
        for name in set(commit_dirs) - set(latest_by_producer.values()):
            if not self.folder.find(f"{name}/*.parquet"):
                self.folder.remove_if_own(name)

    def _complete(self, commit_dir: str) -> None:
        self.folder.reveal(commit_dir)


class ScanReplay:
    """Replays stored scans as a stream by ingest time, up to a caller-controlled clock."""

    def __init__(self, scans: DataFrame, folder: str):
        self._scans = scans
        self._landed = Feed(scans.sparkSession, folder, SCAN_SCHEMA)
        self._landed.create()
        self.source = ScanFiles(folder)

    @property
    def clock(self) -> datetime:
        return from_epoch_micros(self._landed.last_number())

    def advance_to(self, target_time: datetime) -> bool:
        """Publish scans ingested up to `target_time`. Return False if already past that time."""
        current_micros = self._landed.last_number()
        target_micros = epoch_micros(target_time)
        batch_df = self._scans.filter(
            F.col("ingest_time") <= timestamp_lit(target_time)
        )
        if current_micros >= 0:
            batch_df = batch_df.filter(F.col("ingest_time") > timestamp_lit(self.clock))
        if target_micros > current_micros:
            self._landed.publish(batch_df, target_micros)
        return target_micros >= current_micros


class FolderTopic(Feed):
    """A topic backed by a directory of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGE_SCHEMA)

    def publish(
        self, messages: DataFrame, batch_id: int, producer: str = DEFAULT_PRODUCER
    ) -> None:
        """Publish messages, defaulting `message_id` to `batch_id` and `received_at` to now."""
        defaults = {"message_id": F.lit(batch_id), "received_at": F.current_timestamp()}
        missing_cols = {
            name: col for name, col in defaults.items() if name not in messages.columns
        }
        super().publish(messages.withColumns(missing_cols), batch_id, producer)

    def as_source(self) -> Source:
        return MessageFiles(self.folder.path)


class KafkaTopic:
    """A topic at `kafka://servers/topic`. Needs Spark's Kafka connector on the class path."""

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        client_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._source = KafkaSource(address, client_options or {})
        self._published: dict[str, int] = {}

    def create(self) -> None:
        """No-op: topics are provisioned on the broker."""

    def has(self, batch_id: int, producer: str = DEFAULT_PRODUCER) -> bool:
        """Check whether this instance published the batch; the broker does not track batch IDs."""
        return batch_id <= self._published.get(producer, -1)

    def writer_options(self) -> dict[str, str]:
        options = self._source.options()
        client_options = {
            key: value for key, value in options.items() if key.startswith("kafka.")
        }
        return {**client_options, "topic": options["subscribe"]}

    def publish(
        self, messages: DataFrame, batch_id: int, producer: str = DEFAULT_PRODUCER
    ) -> None:
        """Publish in per-key `message_id` order, if present, since the broker assigns offsets."""
        if "message_id" in messages.columns:
            messages = messages.repartition("message_key").sortWithinPartitions(
                "message_id"
            )
        records = messages.selectExpr("message_key AS key", "message_value AS value")
        records.write.format("kafka").options(**self.writer_options()).save()
        self._published[producer] = batch_id

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._source.options())
        return from_kafka_records(reader.load())

    def as_source(self) -> Source:
        return self._source


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    address: str | Topic,
    client_options: Mapping[str, str] | None = None,
) -> Topic:
    if not isinstance(address, str):
        return address
    if address.startswith("kafka://"):
        return KafkaTopic(spark, address, client_options)
    return FolderTopic(spark, address)
