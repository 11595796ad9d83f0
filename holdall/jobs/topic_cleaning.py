"""Retention and compaction for file-based topics with active producers and consumers.

Consumers track files by name, so a file with deleted messages is rewritten under its original name.
Consumers that have already read it do not reprocess it, and the rest see only the retained
messages. Offsets never change. As elsewhere, only files written by the current process are removed.
"""

import hashlib
import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import timestamp_lit
from holdall.operators.keyed import skew_safe_join
from holdall.sources.folders import materialize, temporary_scratch
from holdall.sources.topics import Feed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retain:
    """Delete messages older than `age`."""

    age: timedelta = timedelta(days=7)


@dataclass(frozen=True)
class Compact:
    """Keep the latest message per key indefinitely, except tombstones, which expire after `age`.

    Messages with a null key are deleted regardless of age.
    """

    age: timedelta = timedelta(hours=24)


CleanupPolicy = Retain | Compact

POLICIES: dict[str, CleanupPolicy] = {
    "scans": Retain(),
    "schedule": Compact(),
    "assignment": Compact(),
    "bag_latest": Compact(),
    "flight_kpis": Retain(),
    "alerts": Retain(),
    "notifications": Retain(),
}


def clean_topic(topic: Feed, policy: CleanupPolicy, as_of: datetime) -> None:
    """Apply a cleanup policy at time `as_of`. Idempotent and safe to interrupt.

    Expired tombstones are removed in a second pass, after the messages they supersede, so deleted
    keys cannot reappear.
    """
    is_expired = F.col("received_at") < timestamp_lit(as_of - policy.age)
    with temporary_scratch():
        messages = _read_with_file_positions(topic)
        if isinstance(policy, Retain):
            _delete_messages(topic, messages, messages.filter(is_expired))
            return
        keyed = messages.filter(F.isnotnull("message_key"))
        latest_ids = keyed.groupBy("message_key").agg(
            F.max("message_id").alias("last_id")
        )
        superseded = skew_safe_join(keyed, latest_ids, "message_key").filter(
            "message_id < last_id"
        )
        unkeyed = messages.filter(F.isnull("message_key"))
        _delete_messages(
            topic, messages, superseded.drop("last_id").unionByName(unkeyed)
        )

        messages = _read_with_file_positions(topic)
        live_keys = (
            messages.filter(F.isnotnull("message_value"))
            .select("message_key")
            .distinct()
        )
        expired_tombstones = messages.filter(F.isnull("message_value") & is_expired)
        _delete_messages(
            topic,
            messages,
            expired_tombstones.join(live_keys, "message_key", "left_anti"),
        )


def _read_with_file_positions(topic: Feed) -> DataFrame:
    """Read messages with their `file` path (relative to the topic) and `row` index in that file."""
    messages = topic.read()
    if not messages.inputFiles():
        return messages.withColumns({"file": F.lit(""), "row": F.lit(0)})
    metadata = messages.metadataColumn("_metadata")
    file = F.substring_index(metadata["file_path"], "/", -2)
    return messages.select("*", file.alias("file"), metadata["row_index"].alias("row"))


def _delete_messages(topic: Feed, messages: DataFrame, to_delete: DataFrame) -> None:
    """Remove the `to_delete` messages by rewriting only the affected files, in a single job."""
    to_delete = materialize(to_delete.select("file", "row"), "doomed-messages")
    affected_files = [
        file for (file,) in to_delete.select("file").distinct().toLocalIterator()
    ]
    owned_files = [file for file in affected_files if topic.folder.owns(file)]
    if n_skipped := len(affected_files) - len(owned_files):
        log.warning(
            "%d files in %s are from another process, and stay",
            n_skipped,
            topic.folder.path,
        )
    if not owned_files:
        return
    retained = (
        messages.filter(F.col("file").isin(owned_files))
        .join(to_delete, ["file", "row"], "left_anti")
        .withColumn("file", F.sha2("file", 256))
        .repartition("file")
        .sortWithinPartitions("file", "row")
    )
    staging_dir = topic.folder.new_child(".cleaning")
    try:
        writer = (
            retained.drop("row").write.mode("append").option("maxRecordsPerFile", 0)
        )
        writer.partitionBy("file").parquet(f"{topic.folder.path}/{staging_dir}")
        for file in owned_files:
            if rewritten := topic.folder.find(
                f"{staging_dir}/file={_hash_path(file)}/*.parquet"
            ):
                topic.folder.swap_own_file(rewritten[0], file)
            else:
                topic.folder.remove_if_own(file)
    finally:
        topic.folder.remove_if_own(staging_dir)
    topic.remove_emptied({file.partition("/")[0] for file in owned_files})


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()
