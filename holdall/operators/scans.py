"""Validity filters and ordering for scans."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type, stage_rank
from holdall.functions.times import SECOND, is_after_epoch, timestamp_lit
from holdall.functions.values import is_non_empty
from holdall.operators.keyed import key_hash
from holdall.vocabulary import FLOWN_TYPES, STAGE_RANKS

# Scans are ordered by event time (the reader's clock); ingest time and then event ID break ties.
SCAN_ORDER = ("event_time", "ingest_time", "event_id")


def filter_valid_scans(scans: DataFrame, *id_cols: str) -> DataFrame:
    """Keep scans with an event time after the epoch and a non-empty value in each of `id_cols`."""
    for name in id_cols:
        scans = scans.filter(is_non_empty(name))
    return scans.filter(is_after_epoch("event_time"))


def prefilter_time_range(scans: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep scans that may be in range once truncated to seconds. Supports predicate pushdown."""
    return scans.filter(
        F.col("event_time").between(timestamp_lit(start), timestamp_lit(end + SECOND))
    )


def filter_stage_scans(scans: DataFrame) -> DataFrame:
    """Keep scans that map to one of the seven stages, and add `stage_rank`."""
    return scans.filter(has_event_type(*STAGE_RANKS)).withColumn(
        "stage_rank", stage_rank()
    )


def filter_positioned_scans(scans: DataFrame) -> DataFrame:
    """Keep valid scans that have a journey position: a stage on a valid leg."""
    return filter_stage_scans(filter_valid_scans(scans, "bag_id")).filter(
        F.col("leg_index") >= 0
    )


def flown(scans: DataFrame) -> DataFrame:
    """Keep valid scans that show a bag was loaded onto a flight."""
    return filter_valid_scans(scans, "bag_id", "flight_id").filter(
        has_event_type(*FLOWN_TYPES)
    )


def flown_bag_flights(scans: DataFrame) -> DataFrame:
    """Return one row for each bag and flight it was loaded onto, with `flew` set to true."""
    return (
        flown(scans)
        .select("bag_id", "flight_id")
        .distinct()
        .withColumn("flew", F.lit(True))
    )


def first_scan(condition: Column, *extra_cols: str) -> Column:
    """Aggregate to the earliest scan matching `condition`, as a struct of its sort keys and `extra_cols`."""
    return F.min(F.when(condition, F.struct(*SCAN_ORDER, *extra_cols)))


def first_scan_per_stage(
    scans: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return a `stages` array per key with the earliest scan of each `stage_rank`, null if skipped."""
    stage_aggs = [
        first_scan(F.col("stage_rank") == k, "stage_rank", *extra_cols)
        for k in STAGE_RANKS.values()
    ]
    return scans.groupBy(key_hash(keys), *keys).agg(
        F.array(*stage_aggs).alias("stages")
    )
