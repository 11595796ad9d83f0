"""Approximate aggregates over the whole feed, using fixed-size mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.times import seconds_between, utc_date
from holdall.functions.values import explode_with_rollup, is_non_empty, empty_if_null
from holdall.operators.kpis import DEGRADED_SEC
from holdall.operators.quantiles import exact_percentiles
from holdall.operators.scans import filter_valid_scans
from holdall.vocabulary import ALL

# A theta sketch keeps the 2^13 smallest hashes: at most 64 KB, with a standard error of 1.1%. The
# retained hashes depend only on the set of values, not on duplicates or merge order.
THETA_PRECISION = 13
DELAY_PERCENTILES = {"p50_sec": 50, "p95_sec": 95, "p99_sec": 99}
# Tree aggregation fan-in: sketches from this many tasks are merged before the final merge.
_TASKS_PER_MERGE = 1_000

FLOOD_COLUMNS = ("bag_id", "customer_id", "flight_id", "scan_point_id")
FLOOD_SHARE = 0.01


def daily_sketches(scans: DataFrame, precision: int = THETA_PRECISION) -> DataFrame:
    """Return the scan count and theta sketches of bags and customers per airport and day."""
    airport = empty_if_null("airport").alias("airport")
    grouped = filter_valid_scans(scans, "bag_id").groupBy(
        airport, utc_date("event_time").alias("scan_date")
    )
    return grouped.agg(
        F.count("*").alias("scans"),
        F.theta_sketch_agg("bag_id", precision).alias("bags"),
        F.theta_sketch_agg(F.nullif("customer_id", F.lit("")), precision).alias(
            "customers"
        ),
    )


def distinct_rollups(
    sketches: DataFrame, precision: int = THETA_PRECISION
) -> DataFrame:
    """Estimate distinct bags and customers per airport and day, with rollups over either or both."""
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, precision)).alias(name)
        for name in ("bags", "customers")
    ]
    return (
        sketches.withColumn("airport", explode_with_rollup("airport"))
        .withColumn("scan_date", explode_with_rollup(F.col("scan_date").cast("string")))
        .groupBy("airport", "scan_date")
        .agg(F.sum("scans").alias("scans"), *estimates)
    )


def ingest_delay_percentiles(scans: DataFrame) -> DataFrame:
    """Compute median and tail ingest delay per airport and reader type, and overall.

    Delays are counted in histogram buckets distributed across tasks, including for the overall group.
    """
    group_keys = ["airport", "reader_type"]
    reader_group = F.struct(*(empty_if_null(name).alias(name) for name in group_keys))
    overall_group = F.struct(*(F.lit(ALL).alias(name) for name in group_keys))
    delay = seconds_between("event_time", "ingest_time").alias("delay")
    delays = filter_valid_scans(scans).select(
        F.inline(F.array(reader_group, overall_group)), delay
    )
    counts = delays.groupBy(*group_keys).agg(
        F.count("*").alias("scans"),
        F.count_if(F.col("delay") > DEGRADED_SEC).alias("over_60_sec"),
    )
    return counts.join(
        exact_percentiles(delays, group_keys, "delay", DELAY_PERCENTILES), group_keys
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = FLOOD_COLUMNS, share: float = FLOOD_SHARE
) -> DataFrame:
    """Find values that account for at least `share` of all rows, in one pass and fixed memory.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, in any
    row order. It is sized to keep that under a tenth of `share`, so a threshold of 0.75 * `share`
    misses no heavy hitters and reports no values below half of `share`.
    """
    threshold = 0.75 * share
    num_counters = math.ceil(35 / share)
    # Null and '' can also occupy top-k entries.
    k = math.ceil(1 / (0.5 * share)) + 2

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name), F.lit(num_counters)
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(name), F.lit(num_counters)
        )
        top_k = F.call_function("approx_top_k_estimate", merged, F.lit(k))
        return F.struct(F.lit(name).alias("key_name"), top_k.alias("top"))

    with_merge_group = df.withColumn(
        "_merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    partial = with_merge_group.groupBy("_merge").agg(
        F.count("*").alias("_rows"), *map(build_sketch, columns)
    )
    top_k_per_column = F.array(*map(estimate_top_k, columns)).alias("all")
    summary = partial.groupBy(F.lit(ALL)).agg(
        F.sum("_rows").alias("total_rows"), top_k_per_column
    )
    items = summary.select("total_rows", F.inline("all")).select("*", F.inline("top"))
    heavy_hitters = items.filter(
        is_non_empty("item") & (F.col("count") >= threshold * F.col("total_rows"))
    )
    return heavy_hitters.select(
        "key_name",
        F.col("item").alias("key_value"),
        F.col("count").alias("estimated_rows"),
        "total_rows",
    )
