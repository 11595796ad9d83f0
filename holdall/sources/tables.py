"""File-based output tables with atomic, idempotent writes.

Each write goes to a new directory, `commit=<first>_<last>_<id>`, and is committed only once Spark
writes its `_SUCCESS` marker. `first` and `last` give the range of batch IDs that the commit covers:
a single micro-batch, or several after a compaction or overwrite. Readers therefore never see
partial writes, and retries of committed batches are skipped.

A table supports one writer at a time. A process deletes only directories that it wrote itself;
`superseded()` lists those left by earlier processes for storage-level cleanup.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdall.operators.keyed import skew_safe_join, latest_per_key
from holdall.sources.folders import Folder

# Lookups of up to this many keys are pushed down as a filter of at most 2^6 key ranges.
_MAX_PUSHDOWN_KEYS = 1_000
_RANGE_SPLITS = 6


@dataclass(frozen=True)
class Commit:
    first: int
    last: int
    name: str


class Table:
    """A table that supports appends and full overwrites.

    Data is partitioned by `split_by` and sorted within files by `sort_by`, so filters on either
    can skip data. Unless the input is already `clustered`, it is rebalanced before writing so that
    each partition's file count depends on its size rather than the number of tasks. Above
    `merge_above` commits, the small recent ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        clustered: bool = False,
        merge_above: int | None = 32,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.split_by = list(split_by)
        self.sort_by = list(sort_by)
        self.clustered = clustered
        self.merge_above = merge_above
        self.file_format = file_format
        self.options = dict(options or {})

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        self.folder.create()

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active commits, oldest first, optionally prior to batch ID `before`."""
        completed = [c for c in self._finished() if before is None or c.last < before]
        active: list[Commit] = []
        for commit in sorted(completed, key=lambda c: (-c.last, c.first, c.name)):
            if not active or commit.last < active[-1].first:
                active.append(commit)
        return active[::-1]

    def last_number(self) -> int:
        """Return the latest committed batch ID, or -1 if the table has no commits."""
        return max((commit.last for commit in self._finished()), default=-1)

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.last_number()

    def read(self, before: int | None = None) -> DataFrame:
        return self._load([commit.name for commit in self.commits(before)])

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, provided it is the latest or has not been compacted."""
        return self._load(
            [c.name for c in self.commits() if c.first == c.last == batch_id]
        )

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the stored rows to `keys_df` on all of its columns.

        If `keys_df` is small and contains the first `sort_by` column, which must be a string, a
        range filter is pushed down to skip data. Otherwise the join scans the whole table.
        """
        commits = self.commits(before)
        df = self._load([commit.name for commit in commits])
        if not commits:
            return df
        if (key := self.sort_by[0]) in keys_df.columns:
            key_rows = keys_df.select(key).dropna().take(_MAX_PUSHDOWN_KEYS + 1)
            if len(key_rows) <= _MAX_PUSHDOWN_KEYS:
                df = df.filter(
                    _build_key_range_filter(
                        key, sorted({value for (value,) in key_rows})
                    )
                )
        return skew_safe_join(
            df, keys_df.distinct(), keys_df.columns, "left_semi"
        ).select(*df.columns)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` as `batch_id` (default: the next), unless the table has reached that ID."""
        prior_commits = self.commits()
        last_batch_id = prior_commits[-1].last if prior_commits else -1
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id <= last_batch_id:
            return
        self._write(df, self._new_commit(batch_id, batch_id))
        # Don't compact the new commit: a retry of its batch must still see the previous snapshot.
        if self.merge_above and len(prior_commits) >= self.merge_above:
            self._merge(self._small_tail(prior_commits))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table atomically. Readers see the old rows until the write commits."""
        self._write(df, self._new_commit(0, self.last_number() + 1))
        self.remove_superseded()

    def compact(self) -> None:
        """Compact the table into a single commit without changing its contents."""
        self._merge(self.commits())

    def superseded(self) -> list[str]:
        """List the commit directories that new readers no longer use."""
        active = self.commits()
        return sorted(
            commit.name for commit in self._finished() if commit not in active
        )

    def remove_superseded(self) -> None:
        """Delete the superseded commit directories written by this process."""
        for name in self.superseded():
            self.folder.remove_if_own(name)

    def _finished(self) -> list[Commit]:
        names = [
            marker.split("/")[0] for marker in self.folder.find("commit=*/_SUCCESS")
        ]
        return [
            Commit(*map(int, name.split("=")[1].split("_")[:2]), name) for name in names
        ]

    def _new_commit(self, first_batch_id: int, last_batch_id: int) -> str:
        return self.folder.new_child(f"commit={first_batch_id}_{last_batch_id}")

    def _load(self, commit_dirs: Sequence[str]) -> DataFrame:
        if not commit_dirs:
            return self.spark.sql("SELECT 1 WHERE false").to(self.schema.toNullable())
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        reader = reader.options(basePath=self.folder.path, **self.options)
        df = reader.load([f"{self.folder.path}/{name}" for name in commit_dirs])
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame, commit_dir: str, clustered: bool = False) -> None:
        df = df.to(self.schema)
        if self.split_by and not (clustered or self.clustered):
            df = df.hint("rebalance", *self.split_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.split_by, *self.sort_by)
        writer = (
            df.write.format(self.file_format).options(**self.options).mode("append")
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.split_by).save(f"{self.folder.path}/{commit_dir}")
        self._complete(commit_dir)

    def _complete(self, commit_dir: str) -> None:
        """Finalize a commit. A no-op here, since the success marker already makes it visible."""

    def _small_tail(self, commits: list[Commit]) -> list[Commit]:
        """Select commits to compact, starting at the first no larger than all later ones combined.

        This limits write amplification: a row is rewritten only when its commit at least doubles.
        """
        sizes = [self.folder.size_in_bytes(commit.name) for commit in commits]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return commits[next(start_indices, len(commits)) :]

    def _merge(self, commits: list[Commit]) -> None:
        if len(commits) < 2:
            return
        # Deletion lags one compaction behind so that in-flight queries can finish reading.
        self.remove_superseded()
        df = self._combined(commits)
        if self.split_by or self.sort_by:
            df = df.repartitionByRange(*self.split_by, *self.sort_by)
        self._write(
            df, self._new_commit(commits[0].first, commits[-1].last), clustered=True
        )

    def _combined(self, commits: list[Commit]) -> DataFrame:
        return self._load([commit.name for commit in commits])


class KeyedTable(Table):
    """A merge-on-read table: writes append row versions and reads return the latest per key.

    Write cost scales with the changes, not the table size. Compaction drops superseded versions
    but retains tombstones, so that a late-arriving older version cannot restore a deleted key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **kwargs
    ):
        storage_schema = f"{schema}, is_deleted boolean, version bigint"
        super().__init__(spark, path, storage_schema, sort_by=keys, **kwargs)
        self.keys = list(keys)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `changes` as `batch_id`. Rows where `is_deleted` is true delete their key.

        Without a `version` column, changes must have one row per key and supersede all earlier
        writes. With one, they may arrive in any order.
        """
        batch_id = self.last_number() + 1 if batch_id is None else batch_id
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", F.lit(False))
        if "version" in changes.columns:
            changes = latest_per_key(changes, self.keys, ["version"])
        else:
            changes = changes.withColumn("version", F.lit(batch_id))
        self.append(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return self._visible(self._combined(self.commits(before)))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns are some or all of the key columns.

        Versions are filtered with `matching` before they are resolved.
        """
        versions = self.matching(keys_df, before)
        if len(keys_df.columns) < len(self.keys):
            # A partial key can be skewed: one value, such as a busy flight, may match many rows.
            versions = versions.repartition(*self.keys)
        return self.resolve(versions)

    def difference(self, current_df: DataFrame, desired_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes that turn `current_df` into `desired_df`."""
        values = F.struct(
            *(name for name in current_df.columns if name not in self.keys)
        )
        old = current_df.select(*self.keys, values.alias("old"))
        new = desired_df.select(*self.keys, values.alias("new"))
        changes = new.join(old, self.keys, "full").filter(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        return changes.select(*self.keys, "new.*", F.isnull("new").alias("is_deleted"))

    def versions(self) -> DataFrame:
        """Return all stored row versions, including the `version` and `is_deleted` columns."""
        return super().read()

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Reduce a subset of `versions()` to the latest row per key, excluding deleted keys."""
        return self._visible(latest_per_key(versions, self.keys, ["version"]))

    def _combined(self, commits: list[Commit]) -> DataFrame:
        versions = super()._combined(commits)
        return (
            latest_per_key(versions, self.keys, ["version"])
            if len(commits) > 1
            else versions
        )

    @staticmethod
    def _visible(latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(~F.col("is_deleted")).drop("is_deleted", "version")


def save(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema.toNullable(), **kwargs)
    table.replace(df)
    return table.read()


def _build_key_range_filter(
    key: str, values: Sequence[str], depth: int = _RANGE_SPLITS
) -> Column:
    """Build a filter of key ranges covering the sorted `values`.

    File statistics allow data skipping for range predicates, but not for an IN list.
    """
    if not values:
        return F.lit(False)
    if len(values) == 1 or not depth:
        return F.col(key).between(values[0], values[-1])
    lower = values[: len(values) // 2]
    upper = values[len(values) // 2 :]
    return _build_key_range_filter(key, lower, depth - 1) | _build_key_range_filter(
        key, upper, depth - 1
    )
