"""Corpus table access and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.operators.ordered import with_preceding_aggregates
from holdall.session import overriding
from holdall.sources.dataset import table_path
from holdall.sources.folders import (
    Folder,
    materialize,
    create_temp_dir,
    temporary_scratch,
)

FOLDS = 5
MAX_BROADCAST_ROWS = 1_000_000
_PARTITIONS_PER_SLICE = 4096
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table with all of its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def text_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long")


def doc_key() -> Column:
    """Build a non-null join key, `doc`, that distinguishes different texts with the same ID.

    The key sorts by `doc_id`, nulls first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `docs` to `keys` on the `doc` key, avoiding column name collisions."""
    keyed_docs = docs.select(doc_key(), F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(keys.select("doc")), "doc", how).select(
        "row.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def spool(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and clean up its shuffle files as soon as the write completes."""
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output: str | None = None,
) -> DataFrame:
    """Run named stages over `documents`, checkpointing each result as Parquet for the next stage.

    If `output` is set, all checkpoints are kept there and reruns skip completed stages, so changed
    input requires a new directory. Otherwise, checkpoints go to shared scratch space and each is
    deleted once the next is written, so at most two copies of the corpus exist at a time.
    """
    folder = Folder(spark, output or create_temp_dir(spark, "stages"))
    docs = read_corpus(spark, data_dir)
    previous_dir = None
    for stage_no, (name, stage) in enumerate(stages, 1):
        if success_markers := folder.find(f"{stage_no}_{name}_*/_SUCCESS"):
            stage_dir = min(success_markers).split("/")[0]
        else:
            with temporary_scratch():
                df, stage_dir = stage(spark, docs, data_dir), folder.new_child(
                    f"{stage_no}_{name}"
                )
                with overriding(spark, _SHUFFLE_CLEANUP_CONF):
                    df.write.mode("append").parquet(f"{folder.path}/{stage_dir}")
        if previous_dir and not output:
            folder.remove_if_own(previous_dir)
        docs = spark.read.parquet(f"{folder.path}/{stage_dir}")
        previous_dir = stage_dir
    return docs


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df` and add a broadcast hint if it is small enough. Assumes fixed-width rows.

    When `df` is used to filter documents, broadcasting it avoids shuffling their text.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size: Column
) -> DataFrame:
    """Return each numbered partition's `part_start`: the total `size` of all preceding ones."""
    sizes = df.groupBy(partition_col).agg(F.sum(size).alias("size"))
    slice_id = F.floor(F.col(partition_col) / _PARTITIONS_PER_SLICE)
    offsets = with_preceding_aggregates(
        sizes, [], [partition_col], slice_id, {"part_start": (F.sum, "size")}
    )
    return offsets.select(partition_col, "part_start")
