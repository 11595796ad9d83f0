"""Write assigned bag counts back to the schedule for use by the cutoff rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.times import timestamp_lit
from holdall.operators.keyed import with_global_row_number
from holdall.operators.routing import (
    current_assignments,
    current_schedules,
    with_assigned_bags,
)
from holdall.sources.folders import materialize, temporary_scratch
from holdall.sources.messages import encode, field_names
from holdall.sources.schemas import SCHEDULE_FORMAT, SCHEDULE_SCHEMA
from holdall.sources.tables import Table
from holdall.sources.topics import Topic, open_topic

_PRODUCER = "recount"


class ExpectedBagsWriter:
    """Maintains a log of source schedule versions and later versions with updated bag counts.

    Updated versions are flagged as `republished` and also published to the schedule topic.
    """

    _SCHEMA = f"""
        version_id bigint, published_at timestamp, {SCHEDULE_SCHEMA},
        previous_expected_bags int, republished boolean, given_version_id bigint
    """

    def __init__(
        self, spark: SparkSession, output: str, topic: str | Topic | None = None
    ):
        self.log = Table(
            spark, f"{output}/schedule_log", self._SCHEMA, sort_by=["version_id"]
        )
        self.topic = open_topic(
            spark, topic or f"{output}/topics/{SCHEDULE_FORMAT.topic}"
        )

    def run(
        self, schedules: DataFrame, assignments: DataFrame, as_of: datetime
    ) -> None:
        """Append a version, published at `as_of`, for each flight with a null or stale bag count.

        `schedules` is either a version log or an unversioned prepared schedule. If neither it nor
        the assignments have changed since the last run, nothing is written or published.
        """
        self._send_newest()
        with temporary_scratch():
            self._append(
                self._unlogged(schedules, as_of).withColumn("republished", F.lit(False))
            )
            flights = with_assigned_bags(
                self.current(), current_assignments(assignments)
            )
            changed = flights.filter(
                ~F.col("expected_bags").eqNullSafe(F.col("assigned_bags"))
            )
            updates = {
                "previous_expected_bags": F.col("expected_bags"),
                "expected_bags": F.col("assigned_bags").cast("int"),
                "republished": F.lit(True),
            }
            self._append(self._versioned(changed.withColumns(updates), as_of))
        self._send_newest()

    def current(self) -> DataFrame:
        """Return each flight's latest schedule, with `previous_expected_bags` from before the recount."""
        replaced_count = F.when(F.col("republished"), F.col("previous_expected_bags"))
        flights = current_schedules(self.log.read()).drop("given_version_id")
        previous_count = replaced_count.otherwise(F.col("expected_bags"))
        return flights.withColumn("previous_expected_bags", previous_count)

    def _unlogged(self, schedules: DataFrame, as_of: datetime) -> DataFrame:
        """Return rows not yet logged, offsetting version IDs if recounts have already used them."""
        source_versions = self.log.read().filter(~F.col("republished"))
        if "version_id" not in schedules.columns:
            fields = field_names(SCHEDULE_FORMAT)
            incoming, existing = (
                current_schedules(df).select(*fields)
                for df in (schedules, source_versions)
            )
            return self._versioned(incoming.subtract(existing), as_of)
        new_versions = schedules.withColumn("given_version_id", F.col("version_id"))
        new_versions = new_versions.join(
            source_versions, "given_version_id", "left_anti"
        )
        if not self.log.has(0):
            return new_versions
        min_id = new_versions.agg(F.min("version_id")).first()[0] or 0
        id_offset = max(self._last_id() + 1 - min_id, 0)
        return new_versions.withColumn("version_id", F.col("version_id") + id_offset)

    def _versioned(self, flights: DataFrame, as_of: datetime) -> DataFrame:
        numbered = with_global_row_number(
            materialize(flights, "new-versions"), field_names(SCHEDULE_FORMAT)
        )
        version = F.col("row_no").cast("long") + self._last_id()
        return numbered.withColumns(
            {"version_id": version, "published_at": timestamp_lit(as_of)}
        )

    def _last_id(self) -> int:
        return self.log.read().agg(F.max("version_id")).first()[0] or 0

    def _append(self, versions: DataFrame) -> None:
        if not versions.isEmpty():
            self.log.append(versions)

    def _send_newest(self) -> None:
        self.topic.create()
        commit_number = self.log.last_number()
        if commit_number >= 0 and not self.topic.has(commit_number, _PRODUCER):
            updated_versions = self.log.written_by(commit_number).filter("republished")
            if not updated_versions.isEmpty():
                encoded = encode(updated_versions, SCHEDULE_FORMAT)
                messages = encoded.withColumnRenamed("version_id", "message_id")
                self.topic.publish(messages, commit_number, _PRODUCER)
