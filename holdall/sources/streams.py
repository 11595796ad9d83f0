"""Streaming sources: message files, scan files, NDJSON files and Kafka topics."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from holdall.functions.times import epoch_micros, timestamp_lit
from holdall.sources.folders import Folder
from holdall.sources.messages import decode_scans
from holdall.sources.schemas import DECODED_MESSAGE_SCHEMA, MESSAGE_SCHEMA, SCAN_SCHEMA
from holdall.sources.tables import Table

EARLIEST = "earliest"
LATEST = "latest"


@dataclass(frozen=True)
class Source(ABC):
    """A streaming source and its starting position.

    `start` is "earliest", "latest" or an arrival time. Like a consumer group's starting offset, it
    applies only to the first run; a restarted job resumes from its checkpoint. `batch_limit` caps
    the micro-batch size (bytes for files, records for Kafka) so that a backlog is processed
    incrementally. `partitions` increases decoding parallelism for inputs with too few partitions.
    """

    location: str
    _: KW_ONLY
    start: str | datetime = EARLIEST
    batch_limit: int | None = None
    partitions: int | None = None

    def __post_init__(self):
        if not isinstance(self.start, datetime) and self.start not in (
            EARLIEST,
            LATEST,
        ):
            raise ValueError(
                f"start must be {EARLIEST}, {LATEST} or a time, not {self.start!r}"
            )

    @abstractmethod
    def messages(
        self, spark: SparkSession, checkpoint: str, topic: str | None = None
    ) -> DataFrame:
        """Return a stream of raw messages, filtered to `topic` if the source has several topics."""

    def scans(
        self, spark: SparkSession, checkpoint: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a stream of scans with their `message_id`; `columns` limits the fields read."""
        return decode_scans(self.messages(spark, checkpoint), columns)


class FileSource(Source):
    """Streams files from a directory, recursively. A single file is read as a fixed-size stream."""

    file_format = "parquet"
    schema = MESSAGE_SCHEMA
    arrival = "received_at"
    may_shrink = False

    def _rows(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def _stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        path = self.location
        if Folder(spark, path).is_file():
            # File streams require a directory or a glob, so use a glob matching only this file.
            parent, _, name = path.rpartition("/")
            path = f"{parent or '.'}/{{{name}}}"
        reader = spark.readStream.option("ignoreMissingFiles", self.may_shrink)
        if self.batch_limit:
            reader = reader.option("maxBytesPerTrigger", self.batch_limit)
        df = self._load(reader, path)
        if self.partitions:
            df = df.repartition(self.partitions)
        if self.start == EARLIEST:
            return df
        if self.start == LATEST:
            cutoff = self._newest_at_first_start(spark, checkpoint)
            return (
                df
                if cutoff is None
                else df.filter(F.unix_micros(self.arrival) > cutoff)
            )
        return df.filter(F.col(self.arrival) >= timestamp_lit(self.start))

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        reader = reader.format(self.file_format).schema(self.schema)
        return self._rows(reader.option("recursiveFileLookup", "true").load(path))

    def _newest_at_first_start(
        self, spark: SparkSession, checkpoint: str
    ) -> int | None:
        cutoff_table = Table(spark, f"{checkpoint}/joined", "newest bigint")
        if not cutoff_table.has(0):
            backlog_df = self._load(spark.read, self.location)
            cutoff_table.append(
                backlog_df.agg(F.max(F.unix_micros(self.arrival)).alias("newest"))
            )
        return cutoff_table.read().first().newest


class MessageFiles(FileSource):
    """Parquet files of raw messages, such as an archived topic or another job's changelog."""

    # Topic cleanup deletes files with no retained messages, even if a batch has listed them.
    may_shrink = True

    def messages(
        self, spark: SparkSession, checkpoint: str, topic: str | None = None
    ) -> DataFrame:
        df = self._stream(spark, checkpoint)
        return df.filter(F.col("topic") == topic) if topic else df


class DecodedMessageFiles(MessageFiles):
    """Parquet files of scan messages, with valid messages already decoded by an upstream job."""

    schema = DECODED_MESSAGE_SCHEMA


class NdjsonFiles(FileSource):
    """Newline-delimited JSON files. The file modification time serves as the message offset."""

    file_format = "text"
    schema = "value string"

    def messages(
        self, spark: SparkSession, checkpoint: str, topic: str | None = None
    ) -> DataFrame:
        return self._stream(spark, checkpoint).withColumn(
            "topic", F.lit(topic).cast("string")
        )

    def _rows(self, raw_df: DataFrame) -> DataFrame:
        modified_at = F.col("_metadata.file_modification_time")
        return raw_df.select(
            F.unix_micros(modified_at).alias("message_id"),
            modified_at.alias("received_at"),
            F.lit(None).cast("string").alias("message_key"),
            F.col("value").alias("message_value"),
        )


class ScanFiles(FileSource):
    """Parquet files of scans that are already decoded."""

    schema = SCAN_SCHEMA
    arrival = "ingest_time"

    def messages(
        self, spark: SparkSession, checkpoint: str, topic: str | None = None
    ) -> DataFrame:
        raise ValueError(
            f"{self.location} holds decoded scans, but this job reads raw messages"
        )

    def scans(
        self, spark: SparkSession, checkpoint: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        df = self._stream(spark, checkpoint)
        names = dict.fromkeys([*(columns or df.columns), "ingest_time"])
        return df.select(*names, F.lit(0).cast("long").alias("message_id"))


@dataclass(frozen=True)
class KafkaSource(Source):
    """A topic at `kafka://servers/topic`. Needs Spark's Kafka connector on the class path."""

    client_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        servers, topic = split_kafka_address(self.location)
        options = {f"kafka.{key}": value for key, value in self.client_options.items()}
        options.update({"kafka.bootstrap.servers": servers, "subscribe": topic})
        if isinstance(self.start, datetime):
            options["startingTimestamp"] = str(epoch_micros(self.start) // 1000)
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = self.start
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        if self.partitions:
            options["minPartitions"] = str(self.partitions)
        return options

    def messages(
        self, spark: SparkSession, checkpoint: str, topic: str | None = None
    ) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def split_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    if not (address.startswith("kafka://") and servers and topic):
        raise ValueError(f"expected kafka://servers/topic, not {address!r}")
    return servers, topic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Each key maps to a single partition, so offsets give a per-key ordering.
    """
    return records.select(
        F.col("offset").alias("message_id"),
        F.col("timestamp").alias("received_at"),
        "topic",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )
