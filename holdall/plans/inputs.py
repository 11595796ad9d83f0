"""Shared plan helpers: input readers, default timestamps, output directories and stream replay."""

import logging
import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.values import entry_count
from holdall.operators.keyed import union_by_name
from holdall.operators.routing import current_assignments, current_schedules
from holdall.sources.dataset import read_table, table_path
from holdall.sources.folders import Folder, create_temp_dir
from holdall.sources.schemas import FORMATS_BY_TABLE
from holdall.sources.streams import MessageFiles, ScanFiles
from holdall.streaming.base import JobGroup, StreamJob

# Plans run over a stored extract, so `as_of` defaults to its end time, not the wall clock.
EXTRACT_START = datetime(2026, 3, 1, tzinfo=UTC)
EXTRACT_END = datetime(2026, 3, 10, 12, tzinfo=UTC)

BATCH_BYTES_PER_CORE = 512 * 2**20
_INPUT_BYTES_PER_STATE_PARTITION = 32 * 2**20
_SMALLEST_SPLIT_BYTES = 4 * 2**20


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bag_scans")


def schedule_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_schedules")


def assignment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bag_assignments")


def schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_schedules(schedule_log(spark, data_dir))


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_assignments(assignment_log(spark, data_dir))


def departure_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "departure_feed")
    num_partitions = _small_table_partitions(
        spark, table_path(data_dir, "departure_feed")
    )
    return pages.repartition(num_partitions, "page_id") if num_partitions else pages


def all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the messages of all seven topics, reading each topic from its source table."""
    message_dfs = [
        read_table(spark, data_dir, table).filter(
            F.col("topic").isin([f.topic for f in formats])
        )
        for table, formats in FORMATS_BY_TABLE.items()
    ]
    return union_by_name(*message_dfs)


def scan_feed(spark: SparkSession, data_dir: str) -> ScanFiles:
    return ScanFiles(table_path(data_dir, "bag_scans"), batch_limit=_batch_bytes(spark))


def message_feed(spark: SparkSession, data_dir: str, table: str) -> MessageFiles:
    path = table_path(data_dir, table)
    return MessageFiles(
        path,
        batch_limit=_batch_bytes(spark),
        partitions=_small_table_partitions(spark, path),
    )


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_temp_dir(spark, "output")


def replay[Job: StreamJob | JobGroup](job: Job) -> Job:
    """Run a streaming job over a stored table's files in micro-batches of bounded size."""
    return job.drain(state_partitions(job.spark, job.source.location))


def replay_in_arrival_order[Job: StreamJob | JobGroup](
    job: type[Job], spark: SparkSession, data_dir: str, output: str | None, *arguments
) -> Job:
    """Run a job that requires scans in ingest order, although the stored files are unordered.

    Jobs sort within each batch, so all new files are read as one batch with no size limit.
    """
    source = ScanFiles(table_path(data_dir, "bag_scans"))
    return replay(job(spark, source, resolve_output_dir(spark, output), *arguments))


def with_attribute_count(df: DataFrame) -> DataFrame:
    """Replace the `attributes` map column with `attribute_count`."""
    count_col = entry_count("attributes").alias("attribute_count")
    return df.select(
        *(count_col if name == "attributes" else name for name in df.columns)
    )


def log_report(logger: logging.Logger, report: DataFrame) -> None:
    """Log each row of a small report that a job has stored next to its output."""
    if logger.isEnabledFor(logging.INFO):
        for row in report.toLocalIterator():
            logger.info("%s", row.asDict())


def state_partitions(spark: SparkSession, path: str) -> int:
    """Return the shuffle partition count, reduced for small tables but at least one per core."""
    needed = math.ceil(
        Folder(spark, path).size_in_bytes() / _INPUT_BYTES_PER_STATE_PARTITION
    )
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, min(needed, configured))


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _small_table_partitions(spark: SparkSession, path: str) -> int | None:
    """Return one partition per core for a JSON table too small for Spark to split, else None."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if Folder(spark, path).size_in_bytes() < cores * _SMALLEST_SPLIT_BYTES
        else None
    )
