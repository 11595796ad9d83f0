"""Streaming jobs that track itinerary state and notify passengers of changes."""

from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import as_utc, timestamp_lit, utc_date
from holdall.operators import journeys, notifications
from holdall.operators.journey_history import journey_history
from holdall.operators.keyed import latest_per_key, union_by_name
from holdall.operators.routing import current_assignments, current_schedules
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans
from holdall.sources.folders import materialize
from holdall.sources.messages import to_json_object
from holdall.sources.streams import Source
from holdall.sources.tables import KeyedTable, Table
from holdall.sources.topics import Topic, open_topic
from holdall.streaming.base import (
    ClockedJob,
    Evaluation,
    EvaluationLog,
    Outputs,
    StreamJob,
    TableReader,
)


class NotificationChangelogJob(StreamJob):
    """Writes a versioned changelog of each itinerary's scan-based state, including retractions.

    Scans must arrive in ingest order, and scans with the same ingest time must be in one batch.
    """

    name = "notification_changelog_job"

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        changelog_schema = """
            itinerary_id string, version_no int, journey_state string, previous_state string,
            change_kind string, changed_at timestamp, event_id string, notification_id string,
            change_date date
        """
        state_schema = """
            itinerary_id string, version_no int,
            newest struct<event_time: timestamp, ingest_time: timestamp, event_id: string,
                          state: string>
        """
        layout = {
            "split_by": ["change_date"],
            "sort_by": ["itinerary_id", "version_no"],
        }
        self.table = Table(spark, f"{output}/notifications", changelog_schema, **layout)
        self.known = KeyedTable(
            spark, f"{output}/notified_states", state_schema, ["itinerary_id"]
        )

    def outputs(self) -> Outputs:
        return [self.table, self.known]

    def stream(self) -> DataFrame:
        return filter_valid_scans(
            self.scans("itinerary_id", "event_type", *SCAN_ORDER), "itinerary_id"
        )

    def write(self, batch: DataFrame, number: int) -> None:
        arrivals = materialize(notifications.itinerary_arrivals(batch), "arrivals")
        prior_states = self.known.lookup(arrivals.select("itinerary_id"), before=number)
        changes = notifications.state_changes(arrivals, prior_states)
        self.table.append(
            changes.withColumn("change_date", utc_date("changed_at")), number
        )

        new_versions = self.table.written_by(number).select(
            "itinerary_id", "version_no"
        )
        new_scans = arrivals.select("itinerary_id", F.col("scan").alias("newest"))
        max_exprs = [F.max(name).alias(name) for name in ("version_no", "newest")]
        self.known.upsert(
            union_by_name(prior_states, new_versions, new_scans)
            .groupBy("itinerary_id")
            .agg(*max_exprs),
            number,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("change_date")


class JourneyStatusJob(ClockedJob):
    """Records each itinerary's transfer-aware journey state whenever it changes.

    Every evaluation reloads assignments and schedules, so reroutes, delays and approaching cutoffs
    take effect without a new scan. Changes are detected against the current-state table, never the
    history. A tick with no new scan, plan change or passed deadline does not read any bag data.
    """

    name = "journey_status_job"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        assignments: TableReader,
        schedules: TableReader,
    ):
        super().__init__(spark, source, output)
        self.assignments = assignments
        self.schedules = schedules
        facts_schema = """
            bag_id string, position struct<leg_index: int, stage_rank: int>,
            had_alarm boolean, transfer_in_leg int
        """
        status_schema = """
            itinerary_id string, customer_id string, bags_total bigint, journey_state string,
            current_leg_index int, risk_flag boolean, at_risk_after timestamp,
            delayed_after timestamp, previous_state string, version_no int, by_clock boolean,
            evaluated_at timestamp, evaluation bigint, status_date date
        """
        layout = {
            "split_by": ["status_date"],
            "sort_by": ["evaluation", "itinerary_id"],
        }
        self.facts = KeyedTable(spark, f"{output}/bag_facts", facts_schema, ["bag_id"])
        self.status = Table(spark, f"{output}/journey_status", status_schema, **layout)
        self.states = KeyedTable(
            spark, f"{output}/journey_states", status_schema, ["itinerary_id"]
        )
        self.evaluations = EvaluationLog(self)

    def outputs(self) -> Outputs:
        return [self.facts]

    def stream(self) -> DataFrame:
        return journeys.bag_facts(
            self.scans("bag_id", "leg_index", "event_type", "event_time")
        )

    def write(self, batch: DataFrame, number: int) -> None:
        self.facts.upsert(batch, number)

    def backfill(self, scans: DataFrame, as_of: datetime) -> Self:
        """Backfill all state changes from historical `scans`, before the first evaluation.

        The job then continues as if it had been running from the start. Assignments and schedules
        must be provided as version histories. This is a no-op once any status has been recorded.
        """
        if not self.evaluations.has(0):
            self.evaluations.record(Evaluation(as_of, scan_batch=-1))
        if not self.status.has(0):
            history = journey_history(
                scans, self.assignments(), self.schedules(), as_of
            )
            metadata_columns = {
                "evaluation": F.lit(0),
                "status_date": utc_date("evaluated_at"),
            }
            self.status.append(history.withColumns(metadata_columns), 0)
            self._update_states()
        return self

    def evaluate(self, as_of: datetime) -> Self:
        previous = self.evaluations.last(as_of)
        self._update_states()
        plan = self.assignments(), self.schedules()
        digest = journeys.plan_digest(*plan, as_of)
        current = Evaluation(as_utc(as_of), self.facts.last_number(), digest)
        if previous is None or previous._replace(as_of=current.as_of) != current:
            self._record_changes(*plan, as_of)
        if previous != current:
            self.evaluations.record(current)
        return self

    def last_states(self) -> DataFrame:
        return self.states.read()

    def result(self) -> DataFrame:
        return (
            self.last_states()
            .filter(F.col("bags_total") > 0)
            .select(
                "itinerary_id",
                "bags_total",
                "journey_state",
                "current_leg_index",
                "risk_flag",
            )
        )

    def _record_changes(
        self, assignments: DataFrame, schedules: DataFrame, as_of: datetime
    ) -> None:
        plan = current_assignments(assignments), current_schedules(schedules)
        states = journeys.journey_states(self.facts.read(), *plan, as_of)
        evaluation_id = self.status.last_number() + 1
        metadata_columns = {
            "evaluated_at": timestamp_lit(as_of),
            "evaluation": F.lit(evaluation_id),
            "status_date": utc_date(timestamp_lit(as_of)),
        }
        changes = materialize(
            journeys.journey_changes(states, self.last_states()), "journeys"
        )
        if not changes.isEmpty():
            self.status.append(changes.withColumns(metadata_columns), evaluation_id)
            self._update_states()

    def _update_states(self) -> None:
        """Upsert the latest history batch into the current-state table, unless already applied."""
        evaluation_id = self.status.last_number()
        if not self.states.has(evaluation_id):
            changes = self.status.written_by(evaluation_id)
            self.states.upsert(
                latest_per_key(changes, self.states.keys, ["version_no"]), evaluation_id
            )


class JourneyNotificationJob(JourneyStatusJob):
    """Also emits a notification per journey state change, keyed by itinerary, state and version.

    Notifications are derived from the stored status rows, so the next evaluation catches up after
    an interrupted one. They are appended to a table and, if `topic` is given, published to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        assignments: TableReader,
        schedules: TableReader,
        topic: str | Topic | None = None,
    ):
        super().__init__(spark, source, output, assignments, schedules)
        schema = """
            notification_id string, itinerary_id string, customer_id string, version_no int,
            journey_state string, previous_state string, by_clock boolean, created_at timestamp,
            payload string, created_date date
        """
        layout = {
            "split_by": ["created_date"],
            "sort_by": ["itinerary_id", "version_no"],
        }
        self.table = Table(spark, f"{output}/journey_notifications", schema, **layout)
        self.topic = open_topic(spark, topic) if topic else None

    def evaluate(self, as_of: datetime) -> Self:
        super().evaluate(as_of)
        evaluation_id = self.status.last_number()
        if self.table.has(evaluation_id):
            return self
        pending = self.status.read().filter(
            F.col("evaluation") > self.table.last_number()
        )
        detail_columns = [
            "journey_state",
            "previous_state",
            "bags_total",
            "current_leg_index",
        ]
        messages = pending.filter(
            ~F.col("journey_state").eqNullSafe(F.col("previous_state"))
        ).select(
            "*",
            notifications.notification_id(),
            F.col("evaluated_at").alias("created_at"),
            F.col("status_date").alias("created_date"),
            to_json_object(
                "itinerary_id", "version_no", *detail_columns, "evaluated_at"
            ).alias("payload"),
        )
        if self.topic:
            topic_records = messages.selectExpr(
                "'journey_notifications' AS topic",
                "notification_id AS message_key",
                "payload AS message_value",
            )
            self.topic.publish(topic_records, evaluation_id)
        self.table.append(messages, evaluation_id)
        return self

    def result(self) -> DataFrame:
        return self.table.read().drop("created_date")
