"""Top-N selection, deduplication, row numbering and joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.values import ColumnLike
from holdall.sources.folders import materialize

KEY_HASH = "_key_hash"


def key_hash(keys: Sequence[ColumnLike]) -> Column:
    """Return a hash column to prepend to the keys wherever Spark uses sort-based grouping.

    Spark's sort is fast only when the first eight bytes differ, and ids usually share that prefix.
    """
    return F.xxhash64(*keys).alias(KEY_HASH)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    keep_layout: bool = False,
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `row_no`.

    Spark applies the limit in every map task before the shuffle (a partial `WindowGroupLimit`),
    so a hot key shuffles at most `limit` rows per task. With `keep_layout`, the result is
    partitioned by the keys alone, so a subsequent join or window on them avoids a shuffle.
    """
    columns, keys = df.columns, list(keys)
    if not keep_layout:
        df = df.select("*", key_hash(keys))
        keys = [KEY_HASH, *keys]

    def limit_per_group(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates.withColumn("row_no", row_number).filter(
            F.col("row_no") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark skips the map-side limit, so apply it per input partition.
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        )
    return limit_per_group(df, *keys).select(*columns, "row_no")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_layout: bool = False,
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorted lowest.

    On a stream this is an aggregation, to be run in update mode. In both batch and streaming, each
    task reduces its rows to one per key before the shuffle.
    """
    if not df.isStreaming:
        return top_n_per_key(
            df, keys, list(map(F.desc, order_by)), 1, keep_layout
        ).drop("row_no")
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest_payload = F.max_by(payload, F.struct(*order_by)).alias("_winner")
    latest = df.groupBy(key_hash(keys), *keys).agg(latest_payload)
    return latest.select(*keys, "_winner.*").select(*df.columns)


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnLike], limit: int) -> DataFrame:
    """Return the first `limit` rows overall, with a leading `row_no`.

    Only those rows are moved to a single partition.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Add a leading `row_no` in the given order, without moving all rows to a single partition.

    Rows are range partitioned and numbered per partition; only partition sizes are summed globally.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", rows_before.alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.select(row_number.cast("int").alias("row_no"), *df.columns)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key `lookup` to `df`, whose join keys may be heavily skewed or mostly null.

    Adaptive query execution broadcasts a small lookup, and otherwise splits skewed partitions.
    It can split only when both sides come directly from a shuffle, and a lookup already aggregated
    on the key would skip its shuffle. Wrapping the key in a no-op expression forces that shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_exprs = {key: F.greatest(key, key) for key in keys}
    return df.join(lookup.withColumns(key_exprs), keys, how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    Aggregating the union by key combines any number of inputs in one shuffle, without a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
