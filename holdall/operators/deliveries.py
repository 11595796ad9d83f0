"""Deduplicate redelivered scans and detect late arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import (
    MILLISECOND,
    micros_between,
    shift_time,
    whole_units_between,
)
from holdall.operators.keyed import skew_safe_join, top_n_per_key
from holdall.operators.ordered import time_slice, with_preceding_aggregates
from holdall.operators.scans import filter_valid_scans
from holdall.sources.folders import materialize

DEDUPE_TTL = timedelta(hours=48)
MAX_OUT_OF_ORDERNESS = timedelta(minutes=10)


def dedupe_scans(scans: DataFrame) -> DataFrame:
    """Keep the first delivery per event id, adding a `deliveries` count and `last_ingest_time`.

    Also supports streaming DataFrames in update mode.
    """
    fields = F.struct(*(name for name in scans.columns if name != "event_id"))
    events = scans.groupBy("event_id").agg(
        F.min_by(fields, "ingest_time").alias("first"),
        F.count("*").alias("deliveries"),
        F.max("ingest_time").alias("last_ingest_time"),
    )
    return events.select("event_id", "first.*", "deliveries", "last_ingest_time")


def dedupe_within_ttl(
    scans: DataFrame,
    arrivals: DataFrame,
    previously_emitted: DataFrame,
    ttl: timedelta = DEDUPE_TTL,
) -> DataFrame:
    """Deduplicate scans, dropping those that arrive within `ttl` of their event id's last emission.

    `arrivals` holds the (event_id, ingest_time) of `scans`, and `previously_emitted` holds the same
    for earlier output. Deduplication needs only these two columns, so full rows are read and
    shuffled just once.

    Dropped duplicates do not reset the TTL, so each emission depends on the previous one. Only ids
    whose duplicates span more than the TTL enter the loop, with one iteration per `ttl` of that span.
    """

    def drop_suppressed(
        deliveries: DataFrame, emitted: DataFrame, how: str
    ) -> DataFrame:
        expires_at = shift_time(F.max("ingest_time"), ttl).alias("_until")
        with_expiry = skew_safe_join(
            deliveries, emitted.groupBy("event_id").agg(expires_at), "event_id", how
        )
        is_new_or_expired = F.isnull("_until") | (
            F.col("ingest_time") > F.col("_until")
        )
        return with_expiry.filter(is_new_or_expired).drop("_until")

    def get_ingest_ranges(deliveries: DataFrame) -> DataFrame:
        bounds = F.min("ingest_time").alias("ingest_time"), F.max("ingest_time").alias(
            "last"
        )
        return deliveries.groupBy("event_id").agg(*bounds)

    exceeds_ttl = F.col("last") > shift_time("ingest_time", ttl)
    pending = drop_suppressed(arrivals, previously_emitted, "left")
    recurring = materialize(
        get_ingest_ranges(pending).filter(exceeds_ttl), "recurring-ids"
    )
    reemitted = recurring.filter(F.lit(False))
    while not recurring.isEmpty():
        pending = materialize(
            drop_suppressed(pending, recurring, "inner"), "recurring-copies"
        )
        reemitted = reemitted.unionByName(get_ingest_ranges(pending))
        recurring = get_ingest_ranges(pending).filter(exceeds_ttl)

    # Each re-emission of an id forms its own group; other duplicates are grouped with the first emission.
    delivery_keys = ["event_id", "ingest_time"]
    reemitted = reemitted.select(*delivery_keys, F.col("ingest_time").alias("again_at"))
    candidates = skew_safe_join(
        drop_suppressed(scans, previously_emitted, "left"), reemitted, delivery_keys
    )
    return top_n_per_key(
        candidates, ["event_id", "again_at"], ["ingest_time"], 1
    ).select(*scans.columns)


def late_scans(
    scans: DataFrame, max_lateness: timedelta = MAX_OUT_OF_ORDERNESS
) -> DataFrame:
    """Return scans more than `max_lateness` behind the latest event time ingested before them.

    This high-water mark (`high_mark`) is a running maximum over the whole feed, computed per
    distinct ingest time. The marks also give the minimum ingest delay at which a scan can be late,
    which filters out most scans before the join.
    """
    scans = filter_valid_scans(scans, "bag_id")
    event_time_ranges = scans.groupBy("ingest_time").agg(
        F.min("event_time").alias("oldest"), F.max("event_time").alias("newest")
    )
    event_time_ranges = materialize(event_time_ranges, "arrival-instants")
    aggregates = {"high_mark": (F.max, "newest")}
    high_marks = with_preceding_aggregates(
        event_time_ranges, [], ["ingest_time"], time_slice("ingest_time"), aggregates
    )
    watermark = shift_time("high_mark", -max_lateness)
    high_marks = materialize(
        high_marks.filter(F.col("oldest") < watermark), "high-marks"
    )
    min_delay = high_marks.agg(F.min(micros_between(watermark, "ingest_time"))).scalar()
    candidates = scans.filter(micros_between("event_time", "ingest_time") > min_delay)
    return (
        candidates.select("event_id", "ingest_time", "bag_id", "event_time")
        .distinct()
        .join(high_marks, "ingest_time")
        .filter(F.col("event_time") < watermark)
        .select("event_id", "ingest_time", "bag_id", "event_time", "high_mark")
        .withColumn(
            "behind_ms", whole_units_between("event_time", "high_mark", MILLISECOND)
        )
    )
