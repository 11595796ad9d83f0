"""A deployment that runs the stage-, routing- and cutoff-aware jobs together."""

from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.functions.stages import is_problem_state
from holdall.functions.times import SECOND, floor_time, timestamp_lit
from holdall.journey_boards import JourneyBoards
from holdall.operators.keyed import latest_per_key, union_by_name
from holdall.operators.routing import current_assignments
from holdall.sources.messages import resolve_changelog
from holdall.sources.schemas import BAG_STAGE_FORMAT, MessageFormat
from holdall.sources.streams import ScanFiles, Source
from holdall.sources.topics import Topic
from holdall.streaming.bags import BagStageJob
from holdall.streaming.base import JobGroup, TableReader
from holdall.streaming.flights import FlightFunnelJob
from holdall.streaming.itineraries import JourneyNotificationJob

# The fields a consumer needs to determine the active alerts and current journey states.
_ALERT_FORMAT = MessageFormat(
    "alerts", "flight_id string, rule_id string, now timestamp", ("flight_id",)
)
_NOTIFICATION_FORMAT = MessageFormat(
    "notifications",
    "itinerary_id string, journey_state string, version_no int",
    ("itinerary_id",),
)


class JourneyDeployment(JobGroup):
    """Runs the stage, funnel and journey jobs, and publishes their results to three topics.

    The stage job deduplicates scans and forwards them to the other two jobs. Bag records go to
    `changelog`, cutoff alerts to `alert_changelog` and notifications to `topic`; each defaults to
    a directory under `output`. The jobs also append to five `tables`, partitioned by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        assignments: TableReader,
        schedules: TableReader,
        changelog: str | Topic | None = None,
        alert_changelog: str | Topic | None = None,
        topic: str | Topic | None = None,
    ):
        bag_topic = changelog or f"{output}/topics/bag_stage"
        notification_topic = topic or f"{output}/topics/journey_notifications"
        self.stages = BagStageJob(spark, source, output, topic=bag_topic, pass_on=True)
        deduped_source = ScanFiles(self.stages.passed.folder.path)
        self.funnel = FlightFunnelJob(
            spark, deduped_source, output, schedules, True, alert_changelog
        )
        self.journeys = JourneyNotificationJob(
            spark, deduped_source, output, assignments, schedules, notification_topic
        )
        super().__init__(spark, source, [self.stages], [self.funnel, self.journeys])
        self.tables = {
            "bag_latest": self.stages.history,
            "flight_kpis": self.funnel.snapshots,
            "alerts": self.funnel.alerter.table,
            "itinerary_status": self.journeys.status,
            "notifications": self.journeys.table,
        }

    def evaluate(self, as_of: datetime) -> Self:
        """Evaluate the cutoff and connection rules at `as_of`. Reruns publish no duplicates."""
        self.funnel.evaluate(as_of)
        self.journeys.evaluate(as_of)
        return self

    def tick(self, as_of: datetime) -> None:
        self.evaluate(as_of)

    def boards(self) -> JourneyBoards:
        return JourneyBoards(
            bags=self.stages.changelog.read(),
            funnels=self.funnel.latest.read(),
            journeys=self.journeys.last_states(),
            assignments=current_assignments(self.journeys.assignments()),
            snapshots=self.funnel.snapshots.read(),
            scans=self.stages.passed.read(),
        )

    def result(self) -> DataFrame:
        """Return a topic consumer's view of bag stages, active alerts and disrupted journeys."""
        bags = resolve_changelog(self.stages.topic.read(), BAG_STAGE_FORMAT)
        alerts = resolve_changelog(self.funnel.alerter.topic.read(), _ALERT_FORMAT)
        notifications = resolve_changelog(
            self.journeys.topic.read(), _NOTIFICATION_FORMAT
        )
        journeys = latest_per_key(
            notifications, ["itinerary_id"], ["version_no"]
        ).filter(is_problem_state())
        return union_by_name(
            _select_topic_states(bags, "bag_latest", "bag_id", "stage"),
            _select_topic_states(
                alerts.filter(self._is_current()),
                _ALERT_FORMAT.topic,
                "flight_id",
                "rule_id",
            ),
            _select_topic_states(
                journeys, _NOTIFICATION_FORMAT.topic, "itinerary_id", "journey_state"
            ),
        )

    def _is_current(self) -> Column:
        """Match alerts from the latest evaluation, since every evaluation re-emits active ones."""
        last_evaluation = self.funnel.evaluations.last()
        if last_evaluation is None:
            return F.lit(False)
        return floor_time("now", SECOND) == floor_time(
            timestamp_lit(last_evaluation.as_of), SECOND
        )


def open_journey_boards(
    spark: SparkSession, output: str, assignments: TableReader
) -> JourneyBoards:
    """The panels over the tables that a journey deployment, perhaps in another process, keeps."""
    # No job is started or evaluated, so the scan source and schedules are never read.
    deployment = JourneyDeployment(
        spark, ScanFiles(output), output, assignments, schedules=None
    )
    if not deployment.stages.passed.folder.exists():
        raise FileNotFoundError(
            f"{output} does not hold the tables of a journey deployment"
        )
    return deployment.boards()


def _select_topic_states(
    df: DataFrame, topic: str, id_column: str, state_column: str
) -> DataFrame:
    return df.select(F.lit(topic), id_column, state_column).toDF(
        "topic", "subject_id", "state"
    )
