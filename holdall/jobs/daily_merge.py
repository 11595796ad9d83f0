"""Incremental batch merge into the latest-scan table, one ingestion date at a time."""

from datetime import date

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import utc_date
from holdall.operators.keyed import key_hash, latest_per_key
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans
from holdall.sources.folders import materialize, temporary_scratch
from holdall.sources.schemas import SCAN_SCHEMA
from holdall.sources.tables import KeyedTable, Table


class DailyMerge:
    """Merges daily batches into a table of the latest scan per bag, in order, and logs each merge.

    The table retains each bag's end-of-day scan, so its state before any day can be reconstructed.
    If a day's scan count has changed since its merge (for example, because the day was incomplete),
    that day and all later days are reprocessed. Merging unchanged input is a no-op.
    """

    _LOG = """
        load_date date, scans bigint, inserted bigint, updated bigint, stale bigint,
        table_rows bigint
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        schema = f"{SCAN_SCHEMA}, load_date date"
        self.table = Table(spark, f"{output}/bag_latest", schema, sort_by=["bag_id"])
        self.log = KeyedTable(spark, f"{output}/merge_log", self._LOG, ["load_date"])

    def merge(self, scans: DataFrame) -> None:
        """Merge the pending UTC ingestion dates in `scans`.

        The input must contain all scans for each date it includes. Pending dates are read once and
        staged by `load_date`, so each daily merge reads only its own partition.
        """
        valid_scans = filter_valid_scans(scans, "bag_id").withColumn(
            "load_date", utc_date("ingest_time")
        )
        scan_counts = dict(valid_scans.groupBy("load_date").count().collect())
        entries = sorted(self.log.versions().collect(), key=lambda entry: entry.version)
        log_by_date = {entry.load_date: entry for entry in entries}
        days = _days_to_merge(scan_counts, log_by_date)
        if not days:
            return
        scan_struct = F.struct(*(name for name in scans.columns if name != "bag_id"))
        daily_latest = (
            valid_scans.filter(F.col("load_date") >= days[0])
            .groupBy(key_hash(["bag_id"]), "load_date", "bag_id")
            .agg(F.max_by(scan_struct, F.struct(*SCAN_ORDER)).alias("scan"))
            .select("load_date", "bag_id", "scan.*")
        )
        insert_counts = {day: entry.inserted for day, entry in log_by_date.items()}
        with temporary_scratch():
            staged = materialize(daily_latest, "arrivals", split_by=["load_date"])
            for day in days:
                metrics = self._merge_day(day, staged.filter(F.col("load_date") == day))
                insert_counts[day] = metrics["inserted"]
                table_rows = sum(
                    count
                    for load_date, count in insert_counts.items()
                    if load_date <= day
                )
                entry = {
                    "load_date": day,
                    "scans": scan_counts[day],
                    **metrics,
                    "table_rows": table_rows,
                }
                log_cols = {name: F.lit(value) for name, value in entry.items()}
                log_df = self.spark.range(1, numPartitions=1).withColumns(log_cols)
                self.log.upsert(log_df, self.table.last_number())

    def latest_scans(self) -> DataFrame:
        return latest_per_key(self.table.read(), ["bag_id"], SCAN_ORDER).drop(
            "load_date"
        )

    def _merge_day(self, day: date, incoming: DataFrame) -> dict[str, int]:
        """Append scans newer than those stored, and return metrics relative to the previous day.

        Metrics are observed during the write, so the table is read only once. Each log entry
        shares the commit number of its table write. If a merge failed between the two, the retry
        writes to the table only if there are newer scans.
        """
        sort_key = F.struct(*SCAN_ORDER)
        existing = self.table.matching(incoming.select("bag_id")).filter(
            F.col("load_date") <= day
        )
        existing = existing.groupBy("bag_id").agg(
            F.max(F.when(F.col("load_date") < day, sort_key)).alias("before"),
            F.max(sort_key).alias("so_far"),
        )
        joined = incoming.join(existing, "bag_id", "left")
        is_newer = F.isnull("so_far") | (sort_key > F.col("so_far"))
        metric_exprs = [
            F.count_if(F.isnull("before")).alias("inserted"),
            F.count_if(sort_key > F.col("before")).alias("updated"),
            F.count_if(sort_key <= F.col("before")).alias("stale"),
        ]
        table_commit = self.table.last_number()
        log_commit = self.log.last_number()
        if table_commit > log_commit and joined.filter(is_newer).isEmpty():
            return joined.agg(*metric_exprs).first().asDict()
        observation = Observation()
        newer_scans = joined.observe(observation, *metric_exprs).filter(is_newer)
        self.table.append(newer_scans, max(table_commit, log_commit) + 1)
        return observation.get


def _days_to_merge(
    scan_counts: dict[date, int], log_by_date: dict[date, Row]
) -> list[date]:
    """Return all days starting from the first that is new, changed or logged out of order."""
    days, last_version = sorted(scan_counts), -1
    for index, day in enumerate(days):
        entry = log_by_date.get(day)
        if (
            entry is None
            or entry.scans != scan_counts[day]
            or entry.version < last_version
        ):
            return days[index:]
        last_version = entry.version
    return []
