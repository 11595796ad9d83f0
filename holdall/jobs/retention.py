"""Scan log storage and retention."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import as_utc, timestamp_lit, utc_date
from holdall.sources.schemas import SCAN_SCHEMA
from holdall.sources.tables import Table

RETENTION = timedelta(days=7)


class ScanLog(Table):
    """Scans partitioned by UTC ingest date. Each commit fully replaces the partitions it writes.

    Expiry is a regular commit containing the retained rows of the cutoff date and an empty
    partition for each older date. Later partitions are neither read nor modified.
    """

    def __init__(self, spark: SparkSession, output: str):
        layout = {
            "split_by": ["ingest_date"],
            "sort_by": ["ingest_time"],
            "merge_above": None,
        }
        super().__init__(
            spark, f"{output}/scan_log", f"{SCAN_SCHEMA}, ingest_date date", **layout
        )
        self._tallies = Table(
            spark, f"{output}/scan_log_tallies", "ingest_date date, rows bigint"
        )

    def store(self, scans: DataFrame) -> None:
        """Write the date partitions of `scans` that are new or exceed their peak row count."""
        self._tally_newest()
        dated_scans = scans.withColumn("ingest_date", utc_date("ingest_time"))
        if self.has(0):
            counts = (
                dated_scans.groupBy("ingest_date")
                .count()
                .join(self._stored(), "ingest_date", "left")
            )
            to_write = counts.filter(
                F.col("count") > F.zeroifnull("rows_stored")
            ).collect()
            if not to_write:
                return
            dated_scans = dated_scans.filter(
                F.col("ingest_date").isin([row.ingest_date for row in to_write])
            )
        self.append(dated_scans)
        self._tally_newest()
        self.remove_superseded()

    def expire(self, as_of: datetime, retention: timedelta = RETENTION) -> None:
        """Delete scans ingested more than `retention` before `as_of`."""
        self._tally_newest()
        cutoff = as_utc(as_of - retention)
        cutoff_partition = self.read().filter(F.col("ingest_date") == cutoff.date())
        is_retained = F.col("ingest_time") >= timestamp_lit(cutoff)
        affected_dates = [day for day in self.folders_by_date() if day < cutoff.date()]
        if not cutoff_partition.filter(~is_retained).isEmpty():
            affected_dates.append(cutoff.date())
        if not affected_dates:
            return
        commit_number = self.last_number() + 1
        commit = self._new_commit(commit_number, commit_number)
        for day in affected_dates:
            self.folder.create(f"{commit}/ingest_date={day}")
        self._write(
            cutoff_partition.filter(
                is_retained & F.col("ingest_date").isin(affected_dates)
            ),
            commit,
        )
        self._tally_newest()
        self.remove_superseded()

    def report(self) -> DataFrame:
        """Return the expired and retained row counts for every date ever stored."""
        retained_stats = (
            self.read()
            .groupBy("ingest_date")
            .agg(F.count("*").alias("kept"), F.min("ingest_time").alias("oldest_kept"))
        )
        return (
            self._stored()
            .join(retained_stats, "ingest_date", "left")
            .select(
                "ingest_date",
                "rows_stored",
                (F.col("rows_stored") - F.zeroifnull("kept")).alias("rows_expired"),
                F.zeroifnull("kept").alias("rows_kept"),
                "oldest_kept",
            )
        )

    def folders_by_date(self, before: int | None = None) -> dict[date, str]:
        """Map each date to its latest partition directory, omitting empty partitions."""
        partitions = {}
        for commit in self.commits(before):
            for path in self.folder.find(f"{commit.name}/ingest_date=*"):
                partitions[date.fromisoformat(path.rpartition("=")[2])] = path
        return {
            day: path
            for day, path in partitions.items()
            if self.folder.size_in_bytes(path)
        }

    def read(self, before: int | None = None) -> DataFrame:
        return self._load(list(self.folders_by_date(before).values()))

    def compact(self) -> None:
        """No-op: each date is already stored in a single directory."""

    def superseded(self) -> list[str]:
        all_paths = [
            p
            for c in self.commits()
            for p in self.folder.find(f"{c.name}/ingest_date=*")
        ]
        stale_paths = set(all_paths) - set(self.folders_by_date().values())
        return sorted(path for path in stale_paths if self.folder.size_in_bytes(path))

    def _stored(self) -> DataFrame:
        return (
            self._tallies.read()
            .groupBy("ingest_date")
            .agg(F.max("rows").alias("rows_stored"))
        )

    def _tally_newest(self) -> None:
        """Record the latest commit's row counts so they remain available after the rows expire."""
        commit_number = self.last_number()
        if not self._tallies.has(commit_number):
            by_date = self.written_by(commit_number).groupBy("ingest_date")
            self._tallies.append(by_date.agg(F.count("*").alias("rows")), commit_number)
