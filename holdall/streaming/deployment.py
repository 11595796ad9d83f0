"""End-to-end pipeline from raw scans to five serving tables, via three jobs and four changelogs."""

from datetime import datetime, timedelta
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.dashboards import Dashboards
from holdall.functions.times import as_utc
from holdall.jobs.monitoring import Monitors
from holdall.jobs.topic_cleaning import POLICIES, clean_topic
from holdall.operators.kpis import MONITOR_LOOKBACK
from holdall.sources.folders import Folder
from holdall.sources.messages import decode_changelog
from holdall.sources.schemas import DECODED_MESSAGE_SCHEMA
from holdall.sources.streams import (
    DecodedMessageFiles,
    FileSource,
    MessageFiles,
    Source,
)
from holdall.sources.topics import Feed
from holdall.streaming import loads
from holdall.streaming.base import JobGroup
from holdall.streaming.changelogs import (
    BagLatestJob,
    FlightKpiAlertJob,
    ItineraryStatusJob,
)

CLEANING_INTERVAL = timedelta(hours=1)


class _WindowUpsertLoad(loads.ServingLoad):
    """Upserts windows, because the KPI job re-emits a window each time it is updated."""

    def accepted(self) -> DataFrame:
        changes = decode_changelog(
            self.source.messages(self.spark, self.checkpoint), self.form
        )
        return changes.dropna(subset=self.form.keys)


class _KpiWindowsLoad(_WindowUpsertLoad, loads.FlightKpisLoad):
    keys = ["flight_id", "dep_time", "date"]


class _AlertWindowsLoad(_WindowUpsertLoad, loads.AlertsLoad):
    keys = ["flight_id", "window_start", "date"]


class Deployment(JobGroup):
    """Sets up and runs all jobs and loads under one `output` folder.

    Only the history load reads and parses the raw scans; the three jobs read its `decoded` topic.
    A running deployment checks the monitors every minute and cleans up its topics every hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        wall_clock: bool = False,
        close_after: timedelta | None = None,
    ):
        self.decoded = Feed(
            spark, f"{output}/topics/decoded_scans", DECODED_MESSAGE_SCHEMA
        )
        history_load, scan_source = _build_ingestion(
            spark, source, output, self.decoded
        )
        window_options = {"wall_clock": wall_clock, "close_after": close_after}
        bag_job = BagLatestJob(spark, scan_source, output)
        flight_job = FlightKpiAlertJob(spark, scan_source, output, **window_options)
        itinerary_job = ItineraryStatusJob(spark, scan_source, output)
        changelogs = {
            loads.BagLatestLoad: bag_job.changelog,
            _KpiWindowsLoad: flight_job.changelog,
            _AlertWindowsLoad: flight_job.alert_changelog,
            loads.ItineraryStatusLoad: itinerary_job.changelog,
        }
        serving_loads = [
            load_cls(spark, topic.as_source(), output)
            for load_cls, topic in changelogs.items()
        ]
        super().__init__(
            spark,
            source,
            [history_load],
            [bag_job, flight_job, itinerary_job],
            serving_loads,
        )
        self.topics = {
            load_cls.form.topic: topic for load_cls, topic in changelogs.items()
        }
        self.loads = [history_load, *serving_loads]
        self.monitors = Monitors(spark, output)
        self._next_cleaning: datetime | None = None

    def tick(self, as_of: datetime) -> None:
        self.check_monitors(as_of)
        self._next_cleaning = self._next_cleaning or as_of + CLEANING_INTERVAL
        if as_of >= self._next_cleaning:
            self._next_cleaning = as_of + CLEANING_INTERVAL
            self.clean_topics(as_of)

    def clean_topics(self, as_of: datetime) -> Self:
        """Apply each topic's compaction or retention policy. Safe to call while jobs are running."""
        for name, topic in {**self.topics, "scans": self.decoded}.items():
            clean_topic(topic, POLICIES[name], as_of)
        return self

    def check_monitors(self, as_of: datetime) -> Self:
        """Record monitor results at `as_of`, unless that minute has already been checked."""
        if self.monitors.are_due(as_of):
            self.monitors.check(
                self.dashboards(loaded_after=as_of - MONITOR_LOOKBACK), as_of
            )
        return self

    def dashboards(
        self, loaded_after: datetime | None = None, since: datetime | None = None
    ) -> Dashboards:
        """Build dashboards over the current tables, optionally filtered by `loaded_after`.

        If `since` is set, scan and window partitions from earlier UTC dates are pruned.
        """
        tables = {load.serves.name: load.rows(loaded_after) for load in self.loads}
        for name, df in tables.items():
            if since and "date" in df.columns:
                tables[name] = df.filter(F.col("date") >= as_utc(since).date())
        return Dashboards(**tables)

    def result(self) -> DataFrame:
        """Return a health summary: each table's row count, distinct ID count and latest timestamp."""
        summaries = [
            load.result().agg(
                F.lit(load.serves.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(load.form.id_field).alias("id_count"),
                F.max(load.serves.main_time).alias("newest_time"),
            )
            for load in self.loads
        ]
        return reduce(DataFrame.unionByName, summaries)


def open_dashboards(
    spark: SparkSession,
    output: str,
    loaded_after: datetime | None = None,
    since: datetime | None = None,
) -> Dashboards:
    """Open dashboards over the tables of a deployment, which may be running in another process."""
    # No queries are started, so the placeholder source is never read.
    deployment = Deployment(spark, MessageFiles(output), output)
    if not all(load.table.folder.exists() for load in deployment.loads):
        raise FileNotFoundError(f"{output} does not hold the tables of a deployment")
    return deployment.dashboards(loaded_after, since)


def _build_ingestion(
    spark: SparkSession, source: Source, output: str, decoded_feed: Feed
) -> tuple[loads.BagEventsLoad, Source]:
    """Return the history load and the scan source for downstream jobs."""
    history_load = loads.ForwardingEventsLoad(spark, source, output, decoded_feed)
    if (
        Folder(spark, history_load.checkpoint).exists()
        and not decoded_feed.folder.exists()
    ):
        # A checkpointed query cannot change source, so jobs started on raw scans keep reading them.
        return loads.BagEventsLoad(spark, source, output), source
    batch_bytes = source.batch_limit if isinstance(source, FileSource) else None
    return history_load, DecodedMessageFiles(
        decoded_feed.folder.path, batch_limit=batch_bytes
    )
