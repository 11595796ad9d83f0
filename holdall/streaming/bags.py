"""Streaming jobs that track individual bags and their scans."""

from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type, position, stage_name
from holdall.functions.times import (
    as_utc,
    from_epoch_micros,
    timestamp_lit,
    utc_date,
    whole_units_between,
)
from holdall.operators import deliveries, stalls
from holdall.operators.keyed import (
    KEY_HASH,
    key_hash,
    latest_per_key,
    union_by_name,
    top_n_per_key,
)
from holdall.operators.scans import (
    SCAN_ORDER,
    filter_positioned_scans,
    filter_valid_scans,
)
from holdall.sources.folders import materialize
from holdall.sources.messages import encode
from holdall.sources.schemas import BAG_STAGE_FORMAT, SCAN_SCHEMA
from holdall.sources.streams import Source
from holdall.sources.tables import KeyedTable, Table
from holdall.sources.topics import Feed, Topic, open_topic
from holdall.streaming.base import (
    ClockedJob,
    Evaluation,
    EvaluationLog,
    Outputs,
    StreamJob,
)
from holdall.vocabulary import LOADED, OFFLOADED


def _within_dedupe_window(incoming: DataFrame, memory: timedelta) -> Column:
    """Return a filter for rows ingested at most `memory` before the earliest `incoming` row."""
    min_ingest_micros = (
        incoming.agg(F.min(F.unix_micros("ingest_time"))).first()[0] or 0
    )
    cutoff = timestamp_lit(from_epoch_micros(min_ingest_micros) - memory)
    return (F.col("ingest_date") >= utc_date(cutoff)) & (F.col("ingest_time") >= cutoff)


class DedupeJob(StreamJob):
    """Deduplicates scans by event ID with a TTL of `memory`. Scans must arrive in ingest order.

    Recent output rows serve as the deduplication state, so IDs expire as ingest time advances.
    Spark's `dropDuplicatesWithinWatermark` would drop late first deliveries, and whether it emitted
    a duplicate would depend on micro-batch boundaries.
    """

    name = "dedupe_job"

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        memory: timedelta = deliveries.DEDUPE_TTL,
    ):
        super().__init__(spark, source, output)
        self.memory = memory
        schema = f"{SCAN_SCHEMA}, ingest_date date"
        self.table = Table(
            spark, f"{output}/unique_scans", schema, split_by=["ingest_date"]
        )

    def outputs(self) -> Outputs:
        return [self.table]

    def stream(self) -> DataFrame:
        return self.scans().drop("message_id")

    def write(self, batch: DataFrame, number: int) -> None:
        if self.table.has(number):
            return
        incoming = materialize(batch.select("event_id", "ingest_time"), "arrivals")
        has_id = F.isnotnull("event_id")
        inputs_with_id = batch.filter(has_id), incoming.filter(has_id)
        deduped = deliveries.dedupe_within_ttl(
            *inputs_with_id, self._remembered(incoming), self.memory
        )
        if not incoming.filter(~has_id).isEmpty():
            # Raw messages without an event ID cannot be identified as duplicates, so keep them.
            deduped = deduped.unionByName(batch.filter(~has_id))
        self.table.append(
            deduped.withColumn("ingest_date", utc_date("ingest_time")), number
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("ingest_date")

    def _remembered(self, incoming: DataFrame) -> DataFrame:
        is_recent = _within_dedupe_window(incoming, self.memory)
        seen_ids = self.table.read().filter(is_recent).select("event_id", "ingest_time")
        seen_ids = seen_ids.join(
            incoming.select("event_id").distinct(), "event_id", "left_semi"
        )
        return materialize(seen_ids, "remembered-ids")


class BagStageJob(StreamJob):
    """Maintains each bag's forward-only stage and a history with one record per stage advance.

    Scans are deduplicated by event ID, keeping the first delivery; scans without an ID are always
    kept. The history follows arrival order, so it is independent of micro-batch boundaries.

    The deduplication table stores only each scan's ID and ingest time. `memory` limits the lookback
    into that table. A duplicate outside the lookback is harmless if its payload matches the original.

    Changed records are also published to `topic`, if given. With `pass_on`, the deduplicated scans
    are written to a feed for downstream jobs.
    """

    name = "bag_stage_job"

    _RECORD = f"{BAG_STAGE_FORMAT.fields}, stage_rank int, event_id string, ingest_time timestamp"
    _SCAN = """
        event_id string, bag_id string, itinerary_id string, customer_id string, flight_id string,
        leg_index int, event_type string, event_time timestamp, ingest_time timestamp,
        scan_point_id string
    """
    _FURTHEST = ["leg_index", "stage_rank", "last_event_time", "event_id"]

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        memory: timedelta | None = None,
        topic: str | Topic | None = None,
        pass_on: bool = False,
    ):
        super().__init__(spark, source, output)
        self.memory = memory
        self.changelog = KeyedTable(
            spark, f"{output}/bag_stage", self._RECORD, ["bag_id"]
        )
        self.history = Table(
            spark,
            f"{output}/bag_stage_history",
            f"{self._RECORD}, ingest_date date",
            split_by=["ingest_date"],
            sort_by=["bag_id", "ingest_time"],
        )
        seen_schema = "event_id string, ingest_time timestamp, ingest_date date"
        self.seen = Table(
            spark, f"{output}/seen_event_ids", seen_schema, sort_by=["event_id"]
        )
        self.topic = open_topic(spark, topic) if topic else None
        feed = Feed(
            spark, f"{output}/first_deliveries", self._SCAN, sort_by=["flight_id"]
        )
        self.passed = feed if pass_on else None
        self._fields = feed.schema.names

    def outputs(self) -> Outputs:
        return [
            self.seen,
            self.history,
            self.changelog,
            *filter(None, [self.topic, self.passed]),
        ]

    def stream(self) -> DataFrame:
        return self.scans(*self._fields).drop("message_id")

    def write(self, batch: DataFrame, number: int) -> None:
        scans = self._stored(self._first_deliveries(batch, number), number)
        scans_with_id = scans.filter(F.isnotnull("event_id"))
        self.seen.append(
            scans_with_id.withColumn("ingest_date", utc_date("ingest_time")), number
        )
        self._advance(scans, number)
        if self.topic:
            self.topic.publish(
                encode(self.changelog.written_by(number), BAG_STAGE_FORMAT), number
            )

    def result(self) -> DataFrame:
        return self.changelog.read().drop("stage_rank", "event_id", "ingest_time")

    def _first_deliveries(self, batch: DataFrame, number: int) -> DataFrame:
        # Scans without an ID get a position-based surrogate key to avoid a second pass over the batch.
        # The key must be stable across task retries, but repartitioned input has no fixed row order.
        if self.source.partitions:
            batch = batch.sortWithinPartitions(*batch.columns)
        surrogate_key = F.when(F.isnull("event_id"), F.monotonically_increasing_id())
        keyed = batch.withColumn("own_key", surrogate_key)
        deduped = top_n_per_key(keyed, ["event_id", "own_key"], ["ingest_time"], 1)
        deduped = deduped.select(*batch.columns)
        if number == 0:
            return deduped
        deduped = materialize(deduped, "deliveries")
        scans_with_id = deduped.filter(F.isnotnull("event_id"))
        seen_ids = self.seen.matching(scans_with_id.select("event_id"), before=number)
        if self.memory is not None:
            seen_ids = seen_ids.filter(
                _within_dedupe_window(scans_with_id, self.memory)
            )
        new_scans = scans_with_id.join(seen_ids, "event_id", "left_anti")
        return new_scans.unionByName(deduped.filter(F.isnull("event_id")))

    def _stored(self, scans: DataFrame, number: int) -> DataFrame:
        """Materialize a batch's scans once, using the output feed as storage if `pass_on` is set."""
        if not self.passed:
            return materialize(scans, "first-deliveries")
        # Co-locate each flight's scans so consumers can pre-aggregate by bag before the shuffle.
        self.passed.publish(scans.hint("rebalance", "flight_id"), number)
        return self.passed.published(number)

    def _advance(self, scans: DataFrame, number: int) -> None:
        column_renames = {
            "scan_point_id": "last_scan_point",
            "event_time": "last_event_time",
        }
        records = filter_positioned_scans(scans).withColumn(
            "stage", stage_name("stage_rank")
        )
        records = records.withColumnsRenamed(column_renames).select(
            *self.history.schema.names[:-1]
        )
        bag_ids = records.select("bag_id").distinct()
        stored = materialize(self.changelog.lookup(bag_ids, before=number), "bags")
        advances = self._advances(records, stored)
        self.history.append(
            advances.withColumn("ingest_date", utc_date("ingest_time")), number
        )
        self.changelog.upsert(self._improved(records, stored), number)

    @staticmethod
    def _advances(records: DataFrame, stored: DataFrame) -> DataFrame:
        """Return records that advance a bag past all previously ingested positions.

        A bag has at most seven stages per leg.
        """
        stage_keys = ["bag_id", "leg_index", "stage_rank"]
        first_per_stage = top_n_per_key(
            records, stage_keys, ["ingest_time", "event_id"], 1
        )
        ingest_window = Window.partitionBy(KEY_HASH, "bag_id").orderBy(
            "ingest_time", *stage_keys[1:]
        )
        previous_max = F.max(position()).over(
            ingest_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        joined = first_per_stage.join(
            stored.select("bag_id", position().alias("stored")), "bag_id", "left"
        )
        joined = joined.select("*", key_hash(["bag_id"]))
        with_reached = joined.withColumn("reached", F.greatest(previous_max, "stored"))
        is_advance = F.isnull("reached") | (position() > F.col("reached"))
        return with_reached.filter(is_advance).select(*records.columns)

    def _improved(self, records: DataFrame, stored: DataFrame) -> DataFrame:
        """Return each bag's most advanced record if it ranks strictly above the stored record."""
        candidates = union_by_name(records, stored.withColumn("is_stored", F.lit(True)))
        furthest_per_bag = latest_per_key(
            candidates, ["bag_id"], [*self._FURTHEST, "is_stored"]
        )
        return furthest_per_bag.filter(F.isnull("is_stored"))


class LoadOffloadMatchJob(StreamJob):
    """Matches load and offload scans per bag and flight, and reports unmatched scans.

    Uses an aggregation rather than a stream-stream join: it stores two timestamps per key instead
    of every scan, emits unmatched rows immediately, and needs no watermark to bound lateness.
    """

    name = "load_offload_match_job"
    keeps_state = True

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        schema = """
            bag_id string, flight_id string, loaded_at timestamp, offloaded_at timestamp,
            outcome string, aboard_sec bigint
        """
        self.table = KeyedTable(
            spark, f"{output}/load_matches", schema, ["bag_id", "flight_id"]
        )

    def outputs(self) -> Outputs:
        return [self.table]

    def stream(self) -> DataFrame:
        keys = ["bag_id", "flight_id"]
        scans = filter_valid_scans(self.scans(*keys, "event_type", "event_time"), *keys)
        scan_times = (
            scans.filter(has_event_type(LOADED, OFFLOADED))
            .groupBy(*keys)
            .agg(
                F.min(F.when(has_event_type(LOADED), F.col("event_time"))).alias(
                    "loaded_at"
                ),
                F.min(F.when(has_event_type(OFFLOADED), F.col("event_time"))).alias(
                    "offloaded_at"
                ),
            )
        )
        in_order = F.col("loaded_at") <= F.col("offloaded_at")
        outcome = (
            F.when(F.isnull("offloaded_at"), "load_only")
            .when(F.isnull("loaded_at"), "offload_only")
            .when(in_order, "matched")
            .otherwise("out_of_order")
        )
        aboard_sec = F.when(in_order, whole_units_between("loaded_at", "offloaded_at"))
        return scan_times.withColumns({"outcome": outcome, "aboard_sec": aboard_sec})

    def write(self, batch: DataFrame, number: int) -> None:
        self.table.upsert(batch, number)

    def result(self) -> DataFrame:
        return self.table.read()


class StalledBagsJob(ClockedJob):
    """Flags inactive bags in the sorting system. Late scans shorten or retract a stall.

    Evaluation is incremental: it reprocesses only bags that have new scans or have crossed the
    inactivity threshold since the previous evaluation.
    """

    name = "stalled_bags_job"
    keeps_state = True

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        scan_fields = "event_type string, scan_point_id string"
        slot_schema = f"bag_id string, slot timestamp, first_time timestamp, last_time timestamp, {scan_fields}"
        stall_schema = (
            f"bag_id string, stalled_at timestamp, {scan_fields}, resumed_at timestamp"
        )
        self.slots = KeyedTable(
            spark, f"{output}/bag_activity", slot_schema, ["bag_id", "slot"]
        )
        self.table = KeyedTable(
            spark, f"{output}/stalls", stall_schema, ["bag_id", "stalled_at"]
        )
        self.evaluations = EvaluationLog(self)

    def outputs(self) -> Outputs:
        return [self.slots]

    def stream(self) -> DataFrame:
        scans = self.scans("bag_id", "event_type", "scan_point_id", *SCAN_ORDER)
        return stalls.activity_slots(scans)

    def write(self, batch: DataFrame, number: int) -> None:
        self.slots.upsert(batch, number)

    def evaluate(self, as_of: datetime) -> Self:
        previous = self.evaluations.last(as_of)
        current = Evaluation(as_utc(as_of), self.slots.last_number())
        if previous == current:
            return self
        if previous is None:
            slots = self.slots.read()
            stored_stalls = self.table.read()
        else:
            timeout_bounds = [
                timestamp_lit(ts - stalls.INACTIVITY_THRESHOLD)
                for ts in (previous.as_of, as_of)
            ]
            is_due = (F.col("version") > previous.scan_batch) | F.col(
                "last_time"
            ).between(*timeout_bounds)
            due_bag_ids = materialize(
                self.slots.versions().filter(is_due).select("bag_id"), "due-bags"
            )
            slots = self.slots.lookup(due_bag_ids)
            stored_stalls = self.table.lookup(due_bag_ids)
        changes = self.table.difference(
            stored_stalls, stalls.detect_stalls(slots, as_of)
        )
        changes = materialize(changes, "stall-changes")
        if not changes.isEmpty():
            self.table.upsert(changes)
        self.evaluations.record(current)
        return self

    def result(self) -> DataFrame:
        return self.table.read()
