"""Decode topic messages into typed rows and encode rows as messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdall.functions.times import MILLISECOND, is_after_epoch, floor_time
from holdall.functions.values import is_non_empty, empty_if_null
from holdall.operators.keyed import latest_per_key
from holdall.sources.decoding import decode
from holdall.sources.schemas import SCAN_FORMAT, MessageFormat

# Timestamps are serialized in UTC with millisecond precision: 2026-03-01T08:21:00.000+00:00.
WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx",
    "ignoreNullFields": "false",
}


def decode_scans(
    messages: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Decode raw messages into scans with `message_id` and millisecond-precision timestamps.

    Scans without an ingest time are dropped. Messages with a pre-decoded `scan` skip JSON parsing.
    """
    names = list(dict.fromkeys([*(columns or field_names(SCAN_FORMAT)), "ingest_time"]))
    select_cols = names
    if "scan" in messages.columns:
        # Project before decoding so that only these nested fields are read from the files.
        messages = messages.withColumns(
            {f"_{name}": F.col("scan")[name] for name in names}
        )
        select_cols = [F.coalesce(f"_{name}", name).alias(name) for name in names]
    scans = decode(messages, SCAN_FORMAT.fields, names).select(
        *select_cols, "message_id"
    )
    return _truncate_to_millis(scans).filter(F.col("ingest_time").isNotNull())


def decode_valid_scans(messages: DataFrame) -> DataFrame:
    """Replace the raw payload of each valid message with a decoded `scan` struct.

    Rejected messages keep their payload, since jobs that need fewer fields may still use them.
    """
    is_valid = F.isnull("reason")
    payload_cols = {
        "scan": F.when(is_valid, F.struct(*field_names(SCAN_FORMAT))),
        "message_value": F.when(~is_valid, F.col("message_value")),
    }
    return (
        validate(messages, SCAN_FORMAT)
        .withColumns(payload_cols)
        .select(*messages.columns, "scan")
    )


def decode_plan_changes(messages: DataFrame, fmt: MessageFormat) -> DataFrame:
    """Decode schedule or assignment messages into change records with `is_deleted` and `version`.

    A null value is a tombstone for the id in the message key. Invalid messages are dropped and
    never treated as deletes.
    """
    is_deleted = F.col("message_value").isNull()
    record_id = F.when(is_deleted, F.col("message_key")).otherwise(F.col(fmt.id_field))
    changes = decode(messages, fmt.fields).withColumns(
        {
            fmt.id_field: record_id,
            "is_deleted": is_deleted,
            "version": F.col("message_id"),
        }
    )
    changes = changes.filter(is_non_empty(fmt.id_field))
    return _truncate_to_millis(
        changes.select(*field_names(fmt), "is_deleted", "version")
    )


def validate(messages: DataFrame, fmt: MessageFormat) -> DataFrame:
    """Decode messages for a serving load and add a rejection `reason`, which is null if valid."""
    reason = (
        F.when(~F.col("is_object"), "broken_json")
        .when(F.col("has_bad_field"), "bad_field")
        .when(empty_if_null(fmt.id_field) == "", "empty_id")
        .when(~F.coalesce(is_after_epoch(fmt.main_time), F.lit(False)), "bad_time")
    )
    return decode(messages, fmt.fields).withColumn("reason", reason)


def decode_changelog(messages: DataFrame, fmt: MessageFormat) -> DataFrame:
    """Validate changelog messages and flag tombstones with `is_deleted`.

    A tombstone takes its key columns from its JSON key and is rejected only if that has no id.
    """
    is_deleted = F.col("is_deleted")
    normalized_df = messages.withColumns(
        {
            "is_deleted": F.col("message_value").isNull(),
            "message_value": F.coalesce("message_value", "message_key"),
        }
    )
    is_valid_delete = is_deleted & is_non_empty(fmt.id_field)
    return validate(normalized_df, fmt).withColumn(
        "reason", F.when(is_valid_delete, None).otherwise(F.col("reason"))
    )


def resolve_changelog(messages: DataFrame, fmt: MessageFormat) -> DataFrame:
    """Return a changelog's current state: the latest record per key, excluding deleted keys."""
    latest_df = latest_per_key(messages, ["message_key"], ["message_id"])
    state_df = decode(latest_df.filter(F.col("message_value").isNotNull()), fmt.fields)
    return state_df.select(*field_names(fmt))


def encode(df: DataFrame, fmt: MessageFormat) -> DataFrame:
    """Add `topic`, `message_key` (the plain id) and `message_value`, dropping rows with no id."""
    return df.filter(is_non_empty(fmt.id_field)).withColumns(
        {
            "topic": F.lit(fmt.topic),
            "message_key": F.col(fmt.id_field),
            "message_value": to_json_object(*field_names(fmt)),
        }
    )


def encode_changes(changes: DataFrame, fmt: MessageFormat) -> DataFrame:
    """Encode changes as upsert messages with a JSON key and value (null where `is_deleted`)."""
    value = to_json_object(*field_names(fmt))
    if "is_deleted" in changes.columns:
        value = F.when(~F.col("is_deleted"), value)
    return changes.select(
        F.lit(fmt.topic).alias("topic"),
        to_json_object(*fmt.keys).alias("message_key"),
        value.alias("message_value"),
    )


def to_json_object(*cols: Column | str) -> Column:
    return F.to_json(F.struct(*cols), WRITE_OPTIONS)


def field_names(fmt: MessageFormat) -> list[str]:
    return StructType.fromDDL(fmt.fields).names


def _truncate_to_millis(df: DataFrame) -> DataFrame:
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: floor_time(name, MILLISECOND) for name in timestamp_cols}
    )
