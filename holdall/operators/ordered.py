"""Skew-safe running aggregates and as-of lookups.

A plain window sends all rows of a key to one task. Here each key's timeline is split into slices:
the window runs within a slice, and one summary row per slice supplies the aggregate of the
preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.times import floor_time
from holdall.functions.values import ColumnLike
from holdall.operators.keyed import KEY_HASH, key_hash

# Callers pre-aggregate to one row per timestamp, so slice size is bounded by timestamp resolution,
# and a key has at most 144 summary rows per day. Topics use millisecond timestamps, giving at most
# 600,000 rows per slice. At finer resolutions, the bound is ten minutes of the key's traffic.
TIME_SLICE = timedelta(minutes=10)

AggregateFunction = Callable[[ColumnLike], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


_COMBINERS = {F.sum: _null_safe_add, F.max: F.greatest, F.min: F.least}


def time_slice(time_col: ColumnLike) -> Column:
    return floor_time(time_col, TIME_SLICE)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    aggregates: Mapping[str, tuple[AggregateFunction, ColumnLike]],
    descending: bool = False,
) -> DataFrame:
    """Add each of `aggregates` (`F.sum`, `F.max` or `F.min`) over the key's preceding rows.

    The current row is excluded: for a key's first row a sum is 0 and the others are null.
    `slice_expr` must be non-decreasing in `order_by`, and neither it nor the keys may be null.
    """
    direction = F.desc if descending else F.asc

    def preceding_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    slice_keys = [KEY_HASH, *keys, "_slice"]
    slice_window = preceding_window(keys, ["_slice"])
    row_window = preceding_window(slice_keys, order_by)
    slice_aggs, carry_cols, result_cols = [], {}, {}
    for name, (agg_func, value) in aggregates.items():
        carry_name = f"_carried_{name}"
        slice_aggs.append(agg_func(value).alias(carry_name))
        carry_cols[carry_name] = agg_func(carry_name).over(slice_window)
        result_cols[name] = _COMBINERS[agg_func](
            F.col(carry_name), agg_func(value).over(row_window)
        )

    sliced = df.withColumns(
        {"_slice": slice_expr, KEY_HASH: key_hash([*keys, slice_expr])}
    )
    summaries = sliced.groupBy(*slice_keys).agg(*slice_aggs).withColumns(carry_cols)
    summaries = summaries.dropna(how="all", subset=list(carry_cols))
    joined = sliced.join(summaries, slice_keys, "left")
    return joined.withColumns(result_cols).select(*df.columns, *aggregates)


def as_of_values(
    lookups: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    ahead: bool = False,
) -> DataFrame:
    """For each distinct key and time in `lookups`, return the max fact value at or before that time.

    With `ahead`, return the min value at or after that time. The value is null if no fact matches.
    The inputs are unioned into one timeline, which avoids a range join between them.
    """
    flagged_lookups = lookups.select(*keys, time_col, F.lit(True).alias("_asked"))
    timeline = flagged_lookups.unionByName(
        facts.select(*keys, time_col, value_col), allowMissingColumns=True
    )
    agg_func = F.min if ahead else F.max
    per_time = (
        timeline.dropna(subset=[*keys, time_col])
        .groupBy(key_hash([*keys, time_col]), *keys, time_col)
        .agg(agg_func(value_col).alias("_own"), F.max("_asked").alias("_asked"))
        .drop(KEY_HASH)
    )
    running = with_preceding_aggregates(
        per_time,
        keys,
        [time_col],
        time_slice(time_col),
        {value_col: (agg_func, "_own")},
        ahead,
    )
    as_of_value = _COMBINERS[agg_func](F.col(value_col), F.col("_own"))
    return running.filter("_asked").select(
        *keys, time_col, as_of_value.alias(value_col)
    )
