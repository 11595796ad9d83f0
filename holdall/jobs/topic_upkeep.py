"""Topic maintenance: compact keyed topics and quarantine rejected messages."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.operators.keyed import key_hash
from holdall.sources.folders import materialize
from holdall.sources.messages import validate
from holdall.sources.schemas import CHANGELOG_FORMATS, SCAN_FORMAT, MessageFormat
from holdall.sources.tables import save


def compact_topics(messages: DataFrame, output: str) -> DataFrame:
    """Write the latest message per topic and key, unless it is a tombstone, partitioned by topic.

    Values are not parsed. `superseded` counts the key's earlier messages. The previous compacted
    log stays readable until the new one is complete.
    """
    latest = F.max_by(
        F.struct("message_id", "received_at", "message_value"), "message_id"
    )
    compacted = (
        messages.filter(F.isnotnull("message_key"))
        .groupBy(key_hash(["message_key"]), "topic", "message_key")
        .agg(latest.alias("last"), (F.count("*") - 1).alias("superseded"))
        .select("topic", "message_key", "last.*", "superseded")
        .filter(F.isnotnull("message_value"))
    )
    return save(
        compacted, f"{output}/compacted", split_by=["topic"], sort_by=["message_id"]
    )


class QuarantineResult(NamedTuple):
    rejected: DataFrame
    report: DataFrame


def quarantine_messages(
    scan_messages: DataFrame, changelog_messages: DataFrame, output: str
) -> QuarantineResult:
    """Write the raw messages rejected by the serving loads, partitioned by topic and reason.

    This job shares its validation logic with the loads, so both reject the same messages. The
    report counts `accepted`, `deleted` and `rejected` messages per topic.
    """
    results = [
        _validate_messages(
            scan_messages, "scan_messages", SCAN_FORMAT, has_deletes=False
        )
    ]
    for fmt in CHANGELOG_FORMATS:
        topic_messages = changelog_messages.filter(F.col("topic") == fmt.topic)
        results.append(
            _validate_messages(
                topic_messages, "changelog_messages", fmt, has_deletes=True
            )
        )
    validated = materialize(reduce(DataFrame.union, results), "verdicts")
    rejected = validated.filter(F.col("outcome") == "rejected").select("rejected.*")
    outcomes = ("accepted", "deleted", "rejected")
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes
    ]
    return QuarantineResult(
        save(rejected, f"{output}/quarantine", split_by=["topic", "reason"]),
        save(validated.groupBy("topic").agg(*counts), f"{output}/report"),
    )


def _validate_messages(
    messages: DataFrame, table: str, fmt: MessageFormat, has_deletes: bool
) -> DataFrame:
    """Return each message's outcome. To keep the result small, only rejects carry their payload."""
    outcome = (
        F.when(F.lit(has_deletes) & F.isnull("message_value"), "deleted")
        .when(F.isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    columns = ["message_id", "topic", "reason", "message_key", "message_value"]
    rejected = F.when(
        outcome == "rejected", F.struct(F.lit(table).alias("source_table"), *columns)
    )
    return validate(messages, fmt).select(
        "topic", outcome.alias("outcome"), rejected.alias("rejected")
    )
