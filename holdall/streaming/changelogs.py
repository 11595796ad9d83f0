"""The three jobs that turn raw scans into upsert changelogs.

Each is a streaming aggregation: scans are partially aggregated before the shuffle, and batch cost
scales with the number of affected keys. Changelogs are written to a folder under `output` unless
another folder or a Kafka topic is given.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.stages import is_problem_state, state_after_scan
from holdall.operators import kpis, latest
from holdall.operators.keyed import key_hash
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans
from holdall.sources.messages import encode_changes, field_names, resolve_changelog
from holdall.sources.schemas import (
    ALERT_FORMAT,
    BAG_LATEST_FORMAT,
    KPI_FORMAT,
    NOTIFICATION_FORMAT,
)
from holdall.sources.streams import Source
from holdall.sources.topics import Topic, open_topic
from holdall.streaming.base import Outputs, StreamJob, persisted


class BagLatestJob(StreamJob):
    """Maintains the latest scan for each bag. Scans are never dropped for arriving late."""

    name = "bag_latest_job"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        changelog: str | Topic | None = None,
    ):
        super().__init__(spark, source, output)
        self.changelog = open_topic(spark, changelog or f"{output}/topics/bag_latest")

    def outputs(self) -> Outputs:
        return [self.changelog]

    def stream(self) -> DataFrame:
        return latest.bag_latest(
            self.scans("event_id", *field_names(BAG_LATEST_FORMAT))
        )

    def write(self, batch: DataFrame, number: int) -> None:
        self.changelog.publish(encode_changes(batch, BAG_LATEST_FORMAT), number)

    def result(self) -> DataFrame:
        return resolve_changelog(self.changelog.read(), BAG_LATEST_FORMAT)


class FlightKpiAlertJob(StreamJob):
    """Computes per-flight KPIs over ten-second windows and raises an alert for each non-OK window.

    Windows use `ingest_time`, which makes replays deterministic, or wall-clock time if `wall_clock`
    is set. Ingest-time windows stay open indefinitely unless `close_after` sets a watermark delay.
    """

    name = "flight_kpi_alert_job"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        changelog: str | Topic | None = None,
        alert_changelog: str | Topic | None = None,
        wall_clock: bool = False,
        close_after: timedelta | None = None,
    ):
        super().__init__(spark, source, output)
        self.changelog = open_topic(spark, changelog or f"{output}/topics/flight_kpis")
        self.alert_changelog = open_topic(
            spark, alert_changelog or f"{output}/topics/alerts"
        )
        self.wall_clock = wall_clock
        self.close_after = (
            kpis.WINDOW if wall_clock and close_after is None else close_after
        )

    def outputs(self) -> Outputs:
        return [self.changelog, self.alert_changelog]

    def stream(self) -> DataFrame:
        scans = self.scans("flight_id", "event_type", "event_time")
        timestamped = kpis.with_processing_time(scans, self.wall_clock)
        windows = kpis.window_counts(
            timestamped, "processing_time", lateness=self.close_after
        )
        return kpis.score_windows(windows)

    def write(self, batch: DataFrame, number: int) -> None:
        # `missing` never decreases, so a window never returns to OK and alerts need no retraction.
        with persisted(batch) as windows:
            self.changelog.publish(encode_changes(windows, KPI_FORMAT), number)
            alerts = encode_changes(kpis.flight_alerts(windows), ALERT_FORMAT)
            self.alert_changelog.publish(alerts, number)

    def result(self) -> DataFrame:
        windows = resolve_changelog(self.changelog.read(), KPI_FORMAT)
        return windows.withColumn("freshness_sec", F.col("freshness_sec").cast("long"))

    def alerts(self) -> DataFrame:
        return resolve_changelog(self.alert_changelog.read(), ALERT_FORMAT)


class ItineraryStatusJob(StreamJob):
    """Publishes a notification for each itinerary in a problem state and deletes it on recovery."""

    name = "itinerary_status_job"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        changelog: str | Topic | None = None,
    ):
        super().__init__(spark, source, output)
        self.changelog = open_topic(
            spark, changelog or f"{output}/topics/notifications"
        )

    def outputs(self) -> Outputs:
        return [self.changelog]

    def stream(self) -> DataFrame:
        scans = self.scans("itinerary_id", "event_type", "airport", *SCAN_ORDER)
        latest_scan = F.max(
            F.struct(*latest.scan_order_columns(scans), "event_type", "airport")
        )
        keys = ["itinerary_id"]
        return (
            filter_valid_scans(scans, *keys)
            .groupBy(key_hash(keys), *keys)
            .agg(
                latest_scan.alias("newest"),
                F.bool_or(is_problem_state(state_after_scan())).alias("ever_troubled"),
            )
        )

    def write(self, batch: DataFrame, number: int) -> None:
        # An itinerary that never had a problem scan has no notification to retract.
        latest_scans = batch.filter("ever_troubled").select("itinerary_id", "newest.*")
        changes = latest.itinerary_state(latest_scans).withColumn(
            "is_deleted", ~is_problem_state()
        )
        self.changelog.publish(encode_changes(changes, NOTIFICATION_FORMAT), number)

    def result(self) -> DataFrame:
        return resolve_changelog(self.changelog.read(), NOTIFICATION_FORMAT)
