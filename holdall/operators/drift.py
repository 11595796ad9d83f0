"""Detect schema drift by comparing raw messages with their topic's declared fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from holdall.functions.values import map_value
from holdall.operators.keyed import skew_safe_join
from holdall.sources.decoding import with_parsed_json
from holdall.sources.folders import materialize
from holdall.sources.messages import field_names
from holdall.sources.schemas import MessageFormat

ABSENT = "absent"

_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
# Prefix strings so that the first character of any JSON value parsed as text identifies its type.
_STRING_PREFIX = "s"
_JSON_TYPES_BY_PREFIX = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def schema_drift(messages: DataFrame, formats: Sequence[MessageFormat]) -> DataFrame:
    """Count messages per topic, top-level field and JSON type, with first and last seen times.

    Only complete JSON objects are counted. A declared field missing from a message has the type
    `absent`. Messages are first aggregated by shape (field names and types), which has low
    cardinality per topic, so only the distinct shapes are exploded.
    """
    prefixed_json = F.regexp_replace(
        "message_value", _JSON_STRING, f'"{_STRING_PREFIX}$1"'
    )
    map_schema = MapType(StringType(), StringType())
    parsed = with_parsed_json(
        messages.withColumn("marked", prefixed_json), "members", "marked", map_schema
    )
    message_stats = parsed.filter(F.isnotnull("members")).select(
        "topic",
        F.transform(F.map_entries("members"), _infer_field_type).alias("shape"),
        F.lit(1).alias("messages"),
        F.col("received_at").alias("first_seen"),
        F.col("received_at").alias("last_seen"),
    )
    shapes = materialize(
        _aggregate_message_stats(message_stats, "topic", "shape"), "message-shapes"
    )

    declared_names = F.coalesce(
        *(
            F.when(F.col("topic") == fmt.topic, F.lit(field_names(fmt)))
            for fmt in formats
        )
    )
    observed_names = F.col("shape.field_name")
    deduped_fields = F.filter(
        F.reverse("shape"),
        lambda field, index: F.array_position(
            F.reverse(observed_names), field["field_name"]
        )
        == index + 1,
    )
    absent_fields = F.transform(
        F.array_except(declared_names, observed_names),
        lambda name: _field_struct(name, F.lit(ABSENT)),
    )
    fields = shapes.select("*", F.inline(F.concat(deduped_fields, absent_fields)))
    topic_totals = shapes.groupBy("topic").agg(
        F.sum("messages").alias("topic_messages")
    )
    return skew_safe_join(
        _aggregate_message_stats(fields, "topic", "field_name", "json_type"),
        topic_totals,
        "topic",
    ).select(
        "topic",
        "field_name",
        "json_type",
        F.array_contains(declared_names, F.col("field_name")).alias("is_declared"),
        "messages",
        (F.col("messages") / F.col("topic_messages")).alias("topic_share"),
        "first_seen",
        "last_seen",
    )


def _field_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))


def _infer_field_type(member: Column) -> Column:
    json_type = map_value(
        F.left(member["value"], F.lit(1)), _JSON_TYPES_BY_PREFIX, "number"
    )
    json_type = F.when(member["value"].isNull(), "null").otherwise(json_type)
    return _field_struct(
        F.substr(member["key"], F.lit(len(_STRING_PREFIX) + 1)), json_type
    )


def _aggregate_message_stats(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
