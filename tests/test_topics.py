"""Integration tests for publishers, topics and consumers."""

from datetime import timedelta
from pathlib import Path

import pytest

from holdall import vocabulary as V
from holdall.jobs.publishing import DueScanPublisher, FeedPublisher
from holdall.jobs.topic_cleaning import Compact, Retain, clean_topic
from holdall.jobs.write_back import ExpectedBagsWriter
from holdall.sources import folders
from holdall.sources.folders import Folder
from holdall.sources.schemas import MESSAGE_SCHEMA
from holdall.sources.tables import Table
from holdall.sources.topics import FolderTopic
from holdall.streaming import loads
from holdall.streaming.base import StreamJob
from holdall.streaming.deployment import Deployment
from tests.comparing import collect_sorted_tuples
from tests.rows import (
    NOON,
    assignment,
    assignments,
    at,
    create_df,
    scan,
    scans,
    schedule,
    schedules,
)

MINUTES_PER_DAY = 24 * 60


class RecordingConsumer(StreamJob):
    """Consumer that appends every message to a table so duplicate reads can be detected."""

    name = "consumer"

    def __init__(self, spark, topic: FolderTopic, output: Path):
        super().__init__(spark, topic.as_source(), str(output))
        self.table = Table(spark, f"{output}/read", MESSAGE_SCHEMA)

    def outputs(self):
        return [self.table]

    def stream(self):
        return self.source.messages(self.spark, self.checkpoint)

    def write(self, batch_df, number):
        self.table.append(batch_df, number)

    def result(self):
        return self.table.read()

    def positions(self) -> list[int]:
        return positions(self.drain().result())


def positions(messages_df) -> list[int]:
    return [offset for (offset,) in collect_sorted_tuples(messages_df, "message_id")]


def interrupted(*_):
    raise OSError("interruption made up for the test")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def send(spark, topic):
    """Return a function that publishes (offset, minutes, key, value) rows as a single file."""

    def publish(*rows):
        columns = ["message_id", "received_at", "message_key", "message_value"]
        messages = [
            dict(zip(columns, (offset, at(minutes), *rest)))
            for offset, minutes, *rest in rows
        ]
        topic.publish(
            create_df(spark, "plan_messages", messages).coalesce(1), rows[-1][0]
        )

    return publish


def test_consumer_ignores_uncommitted_writes(spark, topic, send, tmp_path, monkeypatch):
    consumer = RecordingConsumer(spark, topic, tmp_path / "consumer")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "reveal", interrupted)
        send((1, 0, "key", "value"))
    assert list(tmp_path.glob("topic/.*/*.parquet"))
    assert consumer.positions() == []
    send((1, 0, "key", "value"))
    assert consumer.positions() == [1]


def test_consumer_resumes_after_compaction(spark, topic, send, tmp_path):
    consumer = RecordingConsumer(spark, topic, tmp_path / "early")
    send(
        (1, -9 * MINUTES_PER_DAY, "a", "old"),
        (2, -9 * MINUTES_PER_DAY, "", "kept"),
        (3, 0, None, "no key"),
    )
    send(
        (4, -9 * MINUTES_PER_DAY, "b", "deleted"), (5, -MINUTES_PER_DAY - 1, "b", None)
    )
    assert consumer.positions() == [1, 2, 3, 4, 5]
    send((6, 0, "a", "newer"), (7, 0, "a", "newest"), (8, -MINUTES_PER_DAY, "c", None))

    clean_topic(topic, Compact(), NOON)
    paths_before_rerun = set(tmp_path.glob("topic/**/*"))
    clean_topic(topic, Compact(), NOON)
    assert set(tmp_path.glob("topic/**/*")) == paths_before_rerun
    assert len(list(tmp_path.glob("topic/*"))) == 2

    topic.append(
        spark.sql("SELECT 'd' AS message_key, 'after the clean-up' AS message_value")
    )
    assert consumer.positions() == [1, 2, 3, 4, 5, 7, 8, 9]
    assert RecordingConsumer(spark, topic, tmp_path / "late").positions() == [
        2,
        7,
        8,
        9,
    ]


def test_interrupted_compaction_does_not_restore_deleted_keys(topic, send, monkeypatch):
    send((1, -9 * MINUTES_PER_DAY, "a", "deleted"), (2, 0, "b", "kept"))
    send((3, -2 * MINUTES_PER_DAY, "a", None))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "swap_own_file", interrupted)
        clean_topic(topic, Compact(), NOON)
    assert positions(topic.read()) == [1, 2, 3]
    clean_topic(topic, Compact(), NOON)
    assert positions(topic.read()) == [2]


def test_retention_skips_files_written_by_another_process(
    topic, send, monkeypatch, caplog
):
    send((1, -99, "a", "from an earlier process"))
    monkeypatch.setattr(folders, "_made", set())
    send((2, -61, "a", "expired"), (3, -60, None, None))
    clean_topic(topic, Retain(timedelta(hours=1)), NOON)
    assert positions(topic.read()) == [1, 3]
    assert "from another process" in caplog.text


def test_load_jobs_and_deployment_consume_from_both_publishers(spark, tmp_path):
    schedules_df = schedules(spark, schedule("F1", 5), schedule("F1", 9))
    assignments_df = assignments(spark, assignment("B1", "F1"), assignment("B2", "F1"))
    output = str(tmp_path)
    feed_publisher = FeedPublisher(spark, f"{output}/feeds")
    feed_publisher.run(
        schedules_df,
        assignments_df.filter("bag_id = 'B1'"),
        scans(spark, scan(V.INDUCTED, -9)),
    )
    scan_publisher = DueScanPublisher(
        spark, f"{output}/due", feed_publisher.outbox.topics
    )
    scan_publisher.run(
        scans(spark, scan(V.LOADED, bag_id="B2"), scan(V.LOADED, 5)),
        schedules_df,
        assignments_df,
        NOON,
    )

    sources = {
        name: topic.as_source() for name, topic in scan_publisher.outbox.topics.items()
    }
    flights_df = (
        loads.SchedulesLoad(spark, sources["schedule"], output).drain().result()
    )
    bags_df = (
        loads.AssignmentsLoad(spark, sources["assignment"], output).drain().result()
    )
    bag_latest_df = (
        Deployment(spark, sources["scans"], output).drain(2).dashboards().bag_latest
    )
    assert collect_sorted_tuples(flights_df, "flight_id", "dep_time") == [("F1", at(9))]
    assert collect_sorted_tuples(bags_df, "bag_id") == [("B1",), ("B2",)]
    assert collect_sorted_tuples(bag_latest_df, "bag_id", "event_type") == [
        ("B1", V.INDUCTED),
        ("B2", V.LOADED),
    ]


def test_expected_bags_write_back_to_unversioned_schedule_is_loaded_once(
    spark, tmp_path
):
    schedules_df = schedules(
        spark, schedule("F1", expected_bags=0), schedule("F2", expected_bags=0)
    )
    unversioned_df = schedules_df.drop("version_id", "published_at")
    assignment_rows = [assignment("B1", "F1")]
    writer = ExpectedBagsWriter(spark, str(tmp_path / "writer"))
    writer.run(unversioned_df, assignments(spark, *assignment_rows), NOON)
    paths_before_rerun = set(tmp_path.rglob("*"))
    writer.run(unversioned_df, assignments(spark, *assignment_rows), at(1))
    assert set(tmp_path.rglob("*")) == paths_before_rerun

    writer.run(
        unversioned_df,
        assignments(spark, *assignment_rows, assignment("B1", "F2")),
        at(2),
    )
    assert collect_sorted_tuples(
        writer.log.read(), "version_id", "flight_id", "expected_bags"
    ) == [
        (1, "F1", 0),
        (2, "F2", 0),
        (3, "F1", 1),
        (4, "F1", 0),
        (5, "F2", 1),
    ]
    load_job = loads.SchedulesLoad(
        spark, writer.topic.as_source(), str(tmp_path / "load")
    ).drain()
    assert collect_sorted_tuples(load_job.result(), "flight_id", "expected_bags") == [
        ("F1", 0),
        ("F2", 1),
    ]
