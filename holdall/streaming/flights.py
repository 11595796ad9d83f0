"""Streaming jobs that compute per-flight metrics."""

from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import SECOND, as_utc, floor_time, timestamp_lit, utc_date
from holdall.functions.values import empty_if_null
from holdall.jobs.alerting import CutoffAlerter
from holdall.operators import fleet, funnel, kpis, latest
from holdall.operators.deliveries import MAX_OUT_OF_ORDERNESS
from holdall.operators.keyed import union_by_name
from holdall.operators.routing import current_schedules
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans
from holdall.sources.folders import materialize
from holdall.sources.streams import Source
from holdall.sources.tables import KeyedTable, Table
from holdall.sources.topics import Topic
from holdall.streaming.base import (
    ClockedJob,
    Evaluation,
    EvaluationLog,
    Outputs,
    StreamJob,
    TableReader,
)


class EventTimeKpiJob(StreamJob):
    """Counts scans per flight in event-time windows, with bounded state.

    `lateness` is the watermark delay. Once the watermark passes a window, its state is evicted and
    further scans for it are dropped. `holdall.operators.deliveries.late_scans` reports them.
    """

    name = "event_time_kpi_job"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        lateness: timedelta = MAX_OUT_OF_ORDERNESS,
    ):
        super().__init__(spark, source, output)
        self.lateness = lateness
        schema = """
            flight_id string, window_start timestamp, window_end timestamp,
            events bigint, loaded bigint, missing bigint
        """
        keys = ["flight_id", "window_start"]
        self.table = KeyedTable(spark, f"{output}/event_time_kpis", schema, keys)

    def outputs(self) -> Outputs:
        return [self.table]

    def stream(self) -> DataFrame:
        scans = self.scans("flight_id", "event_type", "event_time")
        return kpis.window_counts(scans, "event_time", lateness=self.lateness)

    def write(self, batch: DataFrame, number: int) -> None:
        self.table.upsert(batch, number)

    def result(self) -> DataFrame:
        return self.table.read()


class FleetCoverageJob(StreamJob):
    """Maintains bag coverage per flight, removing bags that are no longer on that flight.

    Removing a bag can lower a flight's latest event time, which a running aggregate cannot retract,
    so each batch recomputes the affected flights. Latest scans are stored twice, keyed by bag and
    by flight, so that both lookups match their table's sort order.
    """

    name = "fleet_coverage_job"

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        bag_schema = """
            flight_id string, bag_id string, event_type string,
            event_time timestamp, ingest_time timestamp, event_id string, message_id bigint
        """
        coverage_schema = """
            flight_id string, bags_total bigint, bags_on_plane bigint, bags_on_tray bigint,
            last_event_time timestamp
        """
        self.newest = KeyedTable(
            spark, f"{output}/newest_scans", bag_schema, ["bag_id"]
        )
        self.bags = KeyedTable(
            spark, f"{output}/flight_bags", bag_schema, ["flight_id", "bag_id"]
        )
        self.table = KeyedTable(
            spark, f"{output}/fleet_coverage", coverage_schema, ["flight_id"]
        )

    def outputs(self) -> Outputs:
        return [self.newest, self.bags, self.table]

    def stream(self) -> DataFrame:
        scans = self.scans("flight_id", "bag_id", "event_type", *SCAN_ORDER)
        return filter_valid_scans(scans, "bag_id").withColumn(
            "flight_id", empty_if_null("flight_id")
        )

    def write(self, batch: DataFrame, number: int) -> None:
        incoming = materialize(latest.bag_latest(batch), "newest-scans")
        stored = self.newest.lookup(incoming.select("bag_id"), before=number)
        self.newest.upsert(latest.bag_latest(stored.unionByName(incoming)), number)
        self.bags.upsert(
            self.bags.difference(stored, self.newest.written_by(number)), number
        )

        affected_flights = self.bags.written_by(number).select("flight_id").distinct()
        coverage = fleet.flight_coverage(self.bags.lookup(affected_flights))
        changes = affected_flights.join(coverage, "flight_id", "left").withColumns(
            {
                "last_event_time": floor_time("last_event_time", SECOND),
                "is_deleted": F.isnull("bags_total"),
            }
        )
        self.table.upsert(changes, number)

    def result(self) -> DataFrame:
        return self.table.read()


class FlightFunnelJob(ClockedJob):
    """Counts distinct bags at or past each stage, and snapshots the counts against the schedule.

    Each bag's highest stage rank per flight is stored, and each batch increments the flight totals
    for newly reached stages. If `raise_alerts` or an alert `topic` is set, each snapshot is also
    checked against the cutoff rules. A snapshot covers the flights returned by `schedules`, so a
    live run can restrict it to recent flights.
    """

    name = "flight_funnel_job"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        schedules: TableReader,
        raise_alerts: bool = False,
        topic: str | Topic | None = None,
    ):
        super().__init__(spark, source, output)
        self.schedules = schedules
        self.alerter = (
            CutoffAlerter(spark, output, topic) if raise_alerts or topic else None
        )
        stage_fields = ", ".join(f"{name} bigint" for name in funnel.FUNNEL_RANKS)
        rank_schema = "flight_id string, bag_id string, rank int, earlier_rank int"
        totals_schema = f"flight_id string, {stage_fields}, last_event_time timestamp"
        snapshot_schema = f"""
            flight_id string, dep_time timestamp, bag_cutoff_time timestamp, expected_bags int,
            {stage_fields}, loaded_pct double, missing bigint, freshness_sec bigint,
            snapshot_time timestamp, snapshot_no bigint, snapshot_date date
        """
        layout = {
            "split_by": ["snapshot_date"],
            "sort_by": ["flight_id", "snapshot_time"],
        }
        self.ranks = KeyedTable(
            spark, f"{output}/funnel_ranks", rank_schema, ["flight_id", "bag_id"]
        )
        self.totals = KeyedTable(
            spark, f"{output}/funnel_totals", totals_schema, ["flight_id"]
        )
        self.snapshots = Table(
            spark, f"{output}/funnel_kpis", snapshot_schema, **layout
        )
        self.latest = KeyedTable(
            spark, f"{output}/funnel_latest", snapshot_schema, ["flight_id"]
        )
        self.evaluations = EvaluationLog(self)

    def outputs(self) -> Outputs:
        return [self.ranks, self.totals]

    def stream(self) -> DataFrame:
        return self.scans("flight_id", "bag_id", "event_type", "event_time")

    def write(self, batch: DataFrame, number: int) -> None:
        incoming = materialize(funnel.max_stage_ranks(batch), "ranks")
        stored = self.ranks.lookup(incoming.select(*self.ranks.keys), before=number)
        previous_ranks = stored.select(
            *self.ranks.keys, F.col("rank").alias("earlier_rank")
        )
        joined = incoming.join(previous_ranks, self.ranks.keys, "left").fillna(
            0, ["earlier_rank"]
        )
        self.ranks.upsert(joined.filter(F.col("rank") > F.col("earlier_rank")), number)

        stage_increments = {
            name: ((F.col("earlier_rank") < rank) & (F.col("rank") >= rank)).cast(
                "long"
            )
            for name, rank in funnel.FUNNEL_RANKS.items()
        }
        partial_totals = union_by_name(
            self.totals.lookup(incoming.select("flight_id"), before=number),
            self.ranks.written_by(number).withColumns(stage_increments),
            incoming,
        )
        stage_sums = [
            F.zeroifnull(F.sum(name)).alias(name) for name in funnel.FUNNEL_RANKS
        ]
        last_event_time = F.max("last_event_time").alias("last_event_time")
        self.totals.upsert(
            partial_totals.groupBy("flight_id").agg(*stage_sums, last_event_time),
            number,
        )

    def evaluate(self, as_of: datetime) -> Self:
        previous = self.evaluations.last(as_of)
        current = Evaluation(as_utc(as_of), self.totals.last_number())
        # Snapshots are numbered by their evaluation log entry. Complete any interrupted snapshot first.
        if previous is not None:
            self._take_snapshot(previous, self.evaluations.last_number())
        if current != previous:
            self.evaluations.record(current)
            self._take_snapshot(current, self.evaluations.last_number())
        return self

    def result(self) -> DataFrame:
        """Return the latest snapshot for each flight."""
        return self.latest.read().drop("snapshot_time", "snapshot_no", "snapshot_date")

    def _take_snapshot(self, evaluation: Evaluation, number: int) -> None:
        if self.latest.has(number):
            return
        counts = self.totals.read()
        as_of = evaluation.as_of
        flights = funnel.flight_funnel(
            counts, current_schedules(self.schedules()), as_of
        )
        snapshot_columns = {
            "snapshot_time": timestamp_lit(as_of),
            "snapshot_no": F.lit(number),
            "snapshot_date": utc_date(timestamp_lit(as_of)),
        }
        self.snapshots.append(flights.withColumns(snapshot_columns), number)
        if self.alerter:
            self.alerter.evaluate(self.snapshots.written_by(number), as_of)
        self.latest.upsert(self.snapshots.written_by(number), number)
