"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.values import integer_divide
from holdall.sources.folders import materialize

# Values in one histogram bucket differ by less than half a percent.
_BUCKETS_PER_LOG_UNIT = 256
_MIN_RESOLUTION = 0.001


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with a column for each percentile of `value_col`.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p / 100 * n) among the
    group's n sorted values. The first pass builds a log-scale histogram to find the bucket containing
    each rank; the second sorts only the distinct values in those buckets. `df` is read twice, and
    keys must not be null.
    """
    # asinh gives a log-like scale that is also defined for zero and negative values.
    log_value = F.asinh(F.col(value_col) / _MIN_RESOLUTION)
    bucketed = df.select(
        *keys, value_col, F.floor(log_value * _BUCKETS_PER_LOG_UNIT).alias("bucket")
    )
    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .withColumns(
            {
                "below": F.sum("count").over(group_window.orderBy("bucket"))
                - F.col("count"),
                "total": F.sum("count").over(group_window),
            }
        )
    )
    rank_in_bucket = integer_divide(
        F.col("percentile") * F.col("total") + 99, 100
    ) - F.col("below")
    target_buckets = (
        histogram.withColumn(
            "percentile", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn("place", rank_in_bucket)
        .filter(F.col("place").between(1, F.col("count")))
        .select(*keys, "bucket", "percentile", "place")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percentile").orderBy(value_col)
    )
    candidates = (
        bucketed.join(
            materialize(target_buckets, "percentile-buckets"), [*keys, "bucket"]
        )
        .groupBy(*keys, "percentile", "place", value_col)
        .count()
        .withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("place"))
    )
    percentile_aggs = [
        F.min(F.when(F.col("percentile") == percentile, F.col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return candidates.groupBy(*keys).agg(*percentile_aggs)
