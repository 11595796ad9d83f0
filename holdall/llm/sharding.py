"""Shuffle a corpus into shards of equal row counts using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of the
corpus, which is split into contiguous shards. Rows cross the network once.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.llm.corpus import compute_partition_offsets, spool, text_bytes
from holdall.sources.folders import temporary_scratch

# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 100


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a `shard`, a `slot` within it (zero-based, contiguous) and a `bucket`.

    Shard row counts differ by at most one. For a given set of rows, the order depends on `seed` and
    `bucket_bytes`, not on the cluster or the input partitioning. The exception is rows with
    duplicate ids, including null: all are kept and salted by their input position, so that a hot
    key cannot overflow a bucket. Null texts stay null. Other columns are passed through, except
    that existing `shard`, `slot` and `bucket` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = docs.drop("shard", "slot", "bucket")
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(text_bytes() + _ROW_BYTES)).first()
    n_buckets = math.ceil((n_bytes or 1) / bucket_bytes)
    bucketed = _with_shuffle_keys(docs, seed).withColumn(
        "bucket", F.pmod("ticket", F.lit(n_buckets))
    )
    bucket_offsets = spool(
        compute_partition_offsets(bucketed, "bucket", F.lit(1)), "bucket_starts"
    )
    schema = bucketed.select("row", "bucket", F.col("ticket").alias("position")).schema
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(partial(_shuffle_bucket, seed), schema.toNullable())
    )
    total_rows = F.lit(n_rows).cast("long")
    shard = F.call_function("div", F.col("position") * n_shards, total_rows)
    shard_start = F.call_function(
        "div", shard * total_rows + (n_shards - 1), F.lit(n_shards)
    )
    slot = F.col("position") - shard_start
    return shuffled.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot"), "bucket"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write `shuffle_into_shards` output as Parquet and read it back. `folder` must not exist.

    To read a shard in order, read its `shard=<n>/bucket=<m>` partitions in ascending bucket order.
    """
    with temporary_scratch():
        sharded = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
        ordered = sharded.sortWithinPartitions("shard", "bucket", "slot")
        ordered.write.partitionBy("shard", "bucket").parquet(folder)
    return (
        docs.sparkSession.read.schema(sharded.schema).parquet(folder).to(sharded.schema)
    )


def _with_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Key each `row` by a seeded hash. Duplicates are salted, then materialized to stay stable."""
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id").alias("ticket")
    keyed = docs.select(F.struct("*").alias("row"), shuffle_key)
    duplicate_keys = spool(
        keyed.groupBy("ticket").count().filter("count > 1"), "shared_tickets"
    )
    if duplicate_keys.isEmpty():
        return keyed
    salted = keyed.join(duplicate_keys, "ticket", "left_semi").withColumn(
        "ticket", F.xxhash64("ticket", F.monotonically_increasing_id())
    )
    return keyed.join(duplicate_keys, "ticket", "left_anti").unionByName(
        spool(salted, "redrawn_rows")
    )


def _shuffle_bucket(seed: int, rows: pa.Table, start: pa.Table) -> pa.Table:
    """Shuffle one bucket, sorting by shuffle key first because input order is nondeterministic."""
    order = np.argsort(rows["ticket"].to_numpy())
    # Generator.shuffle implements the Fisher-Yates shuffle.
    np.random.default_rng([seed % 2**64, start["bucket"][0].as_py()]).shuffle(order)
    positions = start["part_start"][0].as_py() + np.arange(len(rows))
    return (
        rows.select(["row", "bucket"])
        .take(order)
        .append_column("position", [positions])
    )
