"""Tests for the output that batch jobs write to disk."""

import json
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from holdall import vocabulary as V
from holdall.jobs import publishing, topic_upkeep
from holdall.jobs.alerting import CutoffAlerter
from holdall.jobs.daily_merge import DailyMerge
from holdall.jobs.retention import ScanLog
from holdall.jobs.schedule import NoFlightsError, prepare_schedule
from holdall.operators import funnel
from holdall.plans import feeds
from holdall.sources.dataset import read_table
from tests.comparing import collect_records, collect_sorted_tuples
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


def on_the_wire(row: dict) -> str:
    """Serialize a row to its expected JSON payload, with keys sorted for comparison."""
    fields = {
        name: v for name, v in row.items() if name not in ("version_id", "published_at")
    }
    return json.dumps(
        fields,
        sort_keys=True,
        default=lambda t: t.isoformat(timespec="milliseconds") + "+00:00",
    )


def test_published_messages_deserialize_to_source_rows(
    spark, hostile_dir, hostile_tables, tmp_path
):
    topics = {
        "flight_schedules": ("schedule", "flight_id"),
        "bag_assignments": ("assignment", "bag_id"),
        "bag_scans": ("scans", "bag_id"),
    }
    tables = [read_table(spark, hostile_dir, name) for name in topics]
    messages_df, report_df = publishing.publish_topics(*tables, str(tmp_path))

    expected_messages, expected_counts = [], []
    for name, (topic, key) in topics.items():
        keyed_rows = [row for row in hostile_tables[name] if row[key]]
        expected_messages += [(topic, row[key], on_the_wire(row)) for row in keyed_rows]
        expected_counts.append(
            (topic, len(keyed_rows), len(hostile_tables[name]) - len(keyed_rows))
        )
    published = [
        (topic, key, on_the_wire(json.loads(value)))
        for topic, key, value in collect_sorted_tuples(messages_df)
    ]
    assert Counter(published) == Counter(expected_messages)
    assert collect_sorted_tuples(report_df) == sorted(expected_counts)
    partition_dirs = {path.name for path in tmp_path.glob("outbox_feeds/*/topic=*")}
    assert partition_dirs == {"topic=schedule", "topic=assignment", "topic=scans"}


def test_published_timestamps_and_entry_counts_match_json_payload(spark, hostile_dir):
    for row in collect_records(feeds.publish_topics(spark, hostile_dir)):
        payload = json.loads(row["message_value"])
        assert row["time_text"] == (
            payload.get("dep_time") or payload.get("event_time")
        )
        assert row["entry_count"] == len(
            payload.get("legs") or payload.get("attributes") or ()
        )


def test_export_writes_json_lines_and_overwrites_previous_export(
    spark, hostile_dir, hostile_tables, tmp_path
):
    publishing.export_scans(scans(spark, scan("from an earlier export")), str(tmp_path))
    publishing.export_scans(read_table(spark, hostile_dir, "bag_scans"), str(tmp_path))

    exported = []
    for file in tmp_path.rglob("*.json"):
        records = [json.loads(line) for line in file.read_bytes().splitlines()]
        event_times = [record["event_time"] or "" for record in records]
        assert event_times == sorted(event_times)
        exported += records
    source_rows = hostile_tables["bag_scans"]
    assert Counter(map(on_the_wire, exported)) == Counter(map(on_the_wire, source_rows))
    assert publishing.read_export(spark, str(tmp_path)).count() == len(source_rows)


def test_due_scans_are_published_once_in_event_time_order_per_bag(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table_names = ["bag_scans", "flight_schedules", "bag_assignments"]
    tables = [read_table(session, sample_dir, name) for name in table_names]
    for as_of in (at(-MINUTES_PER_DAY), at(-MINUTES_PER_DAY), at(-2 * MINUTES_PER_DAY)):
        publishing.DueScanPublisher(session, str(tmp_path)).run(*tables, as_of)

    files = sorted(tmp_path.glob("outbox_due/*/topic=scans/*.parquet"))
    payloads = [
        value
        for file in files
        for value in pq.read_table(file)["message_value"].to_pylist()
    ]
    published = [
        (row["bag_id"], row["event_time"]) for row in map(json.loads, payloads)
    ]
    due_scans = [
        row
        for row in collect_records(
            tables[0].filter("bag_id <> '' AND event_time IS NOT NULL")
        )
        if datetime(1970, 1, 1) < row["event_time"] <= at(-MINUTES_PER_DAY, 30)
    ]
    assert len(files) > 1
    assert published == sorted(published)
    assert len(published) == len(due_scans)


def test_late_arriving_scans_are_published_in_next_run(spark, tmp_path):
    initial_scan = scan(V.INDUCTED, -1)
    late_scans = [
        initial_scan,
        scan(V.CHECKED_IN, -5, ingest_time=at(1)),
        scan(V.LOADED, -MINUTES_PER_DAY, bag_id="B2"),
    ]
    plan_logs = schedules(spark, schedule("F1", version_id=7)), assignments(spark)
    publisher = publishing.DueScanPublisher(spark, str(tmp_path))
    publisher.run(scans(spark, initial_scan), *plan_logs, NOON)
    for as_of in (at(2), at(2), at(3)):
        publisher.run(scans(spark, initial_scan, *late_scans), *plan_logs, as_of)

    assert collect_sorted_tuples(publisher.result()) == [
        (NOON, "scans", "B1", 1, None),
        (NOON, "schedule", "F1", 1, 7),
        (at(2), "scans", "B1", 2, None),
        (at(2), "scans", "B2", 1, None),
        (at(2), "schedule", "F1", 1, 7),
    ]
    assert publisher.outbox.topics["scans"].read().count() == 4


def test_newly_due_scans_do_not_trigger_reconciliation(spark, tmp_path, monkeypatch):
    captured = {}
    original_materialize = publishing.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        captured[purpose] = collect_records(materialized_df)
        return materialized_df

    monkeypatch.setattr(publishing, "materialize", materialize_spy)
    same_hour_df = scans(spark, scan(V.INDUCTED, 1), scan(V.LOADED, 9, flight_id="F2"))
    publisher = publishing.DueScanPublisher(spark, str(tmp_path))
    for as_of in (at(5), at(10)):
        publisher.run(same_hour_df, schedules(spark), assignments(spark), as_of)

    assert captured["changed-hours"] == []
    assert [row["flight_id"] for row in captured["due-scans"]] == ["F2"]


def test_edge_case_scans_at_run_boundary_are_published_once(spark, tmp_path):
    special_char_id = 'F"2\\'
    at_boundary = scan(V.INDUCTED, event_time=at(0, 30), flight_id=None)
    after_boundary = scan(
        None, event_time=at(0, 30.000001), bag_id="B2", flight_id=special_char_id
    )
    invalid_scans = [scan(V.LOADED, 1, bag_id=bag_id) for bag_id in (None, "")] + [
        scan(None, event_time=None)
    ]
    rows = [at_boundary, at_boundary, after_boundary, after_boundary, *invalid_scans]
    plan_logs = (
        schedules(
            spark,
            schedule(special_char_id, version_id=7),
            schedule(None),
            schedule("F1"),
        ),
        assignments(spark, assignment("B1", version_id=8), assignment(None)),
    )
    publisher = publishing.DueScanPublisher(spark, str(tmp_path))
    for as_of in (NOON, at(2), NOON):
        publisher.run(scans(spark, *rows), *plan_logs, as_of)
    for as_of in (at(1), at(3)):
        publisher.run(scans(spark, *rows, after_boundary), *plan_logs, as_of)

    assert collect_sorted_tuples(publisher.result()) == [
        (NOON, "assignment", "B1", 1, 8),
        (NOON, "scans", "B1", 2, None),
        (at(1), "scans", "B2", 1, None),
        (at(1), "schedule", special_char_id, 1, 7),
        (at(2), "scans", "B2", 2, None),
        (at(2), "schedule", special_char_id, 1, 7),
    ]


def test_rerun_overwrites_schedule_unless_feed_has_no_flights(
    spark, sample_dir, tmp_path
):
    table_names = ["departure_feed", "destinations", "aircraft_types"]
    feed_df, *lookups = [read_table(spark, sample_dir, name) for name in table_names]
    prepare_schedule(feed_df, *lookups, str(tmp_path), date(2026, 3, 10))
    schedules_df = prepare_schedule(
        feed_df, *lookups, str(tmp_path), date(2026, 12, 31), days=2
    )

    malformed_feed_df = create_df(
        spark, "departure_feed", [{"page_id": 1, "airport": "AAA", "page_json": "[{"}]
    )
    with pytest.raises(NoFlightsError):
        prepare_schedule(malformed_feed_df, *lookups, str(tmp_path), date(2026, 3, 10))

    flights = collect_records(schedules_df)
    assert {row["dep_time"].date() for row in flights} == {
        date(2026, 12, 31),
        date(2027, 1, 1),
    }
    assert {row["expected_bags"] for row in flights} == {0}


def test_alerts_are_written_to_table_and_topic_once_per_evaluation_time(
    spark, tmp_path
):
    flights_df = funnel.with_loaded_count(
        schedules(spark, schedule("F1", 50)), scans(spark)
    )
    for as_of in (NOON, NOON, at(0, 10)):
        alerter = CutoffAlerter(spark, str(tmp_path))
        alerter.evaluate(flights_df, as_of)

    alerts = collect_sorted_tuples(alerter.table.read(), "alert_id", "payload")
    assert alerts == collect_sorted_tuples(
        alerter.topic.read(), "message_key", "message_value"
    )
    assert [alert_id for alert_id, _ in alerts] == [
        "F1|LOW_LOAD_RATE|2026-03-10T12:00:00Z",
        "F1|LOW_LOAD_RATE|2026-03-10T12:00:10Z",
    ]
    assert json.loads(alerts[0][1]) == {
        "flight_id": "F1",
        "severity": "WARN",
        "rule_id": "LOW_LOAD_RATE",
        "now": "2026-03-10T12:00:00.000+00:00",
        "expected_bags": 1,
        "loaded": 0,
        "missing": 1,
        "cutoff_time": "2026-03-10T12:05:00.000+00:00",
    }


def test_in_place_compaction_is_idempotent(spark, hostile_dir, tmp_path):
    log_df = read_table(spark, hostile_dir, "plan_messages")
    compacted_df = topic_upkeep.compact_topics(log_df, str(tmp_path))
    expected = collect_sorted_tuples(compacted_df, *log_df.columns)
    assert (
        collect_sorted_tuples(
            topic_upkeep.compact_topics(compacted_df, str(tmp_path)), *log_df.columns
        )
        == expected
    )
    assert len(list(tmp_path.glob("compacted/*"))) == 1


def test_quarantine_report_reconciles_with_input_counts(
    spark, hostile_dir, hostile_tables, tmp_path
):
    table_names = ["scan_messages", "changelog_messages"]
    topics = [read_table(spark, hostile_dir, name) for name in table_names]
    rejected_df, report_df = topic_upkeep.quarantine_messages(*topics, str(tmp_path))

    received = Counter(
        row["topic"] for name in table_names for row in hostile_tables[name]
    )
    tombstones = Counter(
        r["topic"] for r in hostile_tables[table_names[1]] if r["message_value"] is None
    )
    quarantined = Counter(
        topic for (topic,) in collect_sorted_tuples(rejected_df, "topic")
    )
    accepted = received - tombstones - quarantined
    assert collect_sorted_tuples(report_df) == sorted(
        (t, accepted[t], tombstones[t], quarantined[t]) for t in received
    )
    assert list(tmp_path.glob("quarantine/*/topic=scans/reason=bad_field/*.parquet"))


def test_incremental_daily_merges_match_full_recompute(spark, tmp_path):
    first_day = [scan(V.INDUCTED, 0), scan(V.INDUCTED, 0, bag_id="B2")]
    second_day = [
        scan(V.LOADED, MINUTES_PER_DAY),
        scan(V.CHECKED_IN, -5, bag_id="B2", ingest_time=at(MINUTES_PER_DAY)),
        *[scan(V.CHECKED_IN, MINUTES_PER_DAY, bag_id="B3")] * 2,
    ]
    for batch in (first_day, second_day, second_day):
        job = DailyMerge(spark, str(tmp_path))
        job.merge(scans(spark, *batch))

    assert collect_sorted_tuples(job.log.read()) == [
        (date(2026, 3, 10), 2, 2, 0, 0, 2),
        (date(2026, 3, 11), 4, 1, 1, 1, 3),
    ]
    latest_scans = collect_sorted_tuples(job.latest_scans(), "bag_id", "event_type")
    assert latest_scans == [("B1", V.LOADED), ("B2", V.INDUCTED), ("B3", V.CHECKED_IN)]


def test_rerun_completes_partially_merged_day(spark, tmp_path):
    morning_scans = [scan(V.CHECKED_IN, -60)]
    afternoon_scans = [scan(V.LOADED, 60), scan(V.INDUCTED, 60, bag_id="B2")]
    new_scans = [*afternoon_scans, scan(V.LOADED, MINUTES_PER_DAY, bag_id="B3")]
    job = DailyMerge(spark, str(tmp_path))
    job.merge(scans(spark, *morning_scans))
    job.merge(scans(spark, *morning_scans, *new_scans))
    paths_before_rerun = set(tmp_path.rglob("*"))
    job.merge(scans(spark, *morning_scans, *new_scans))

    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert collect_sorted_tuples(job.log.read()) == [
        (date(2026, 3, 10), 3, 2, 0, 0, 2),
        (date(2026, 3, 11), 1, 1, 0, 0, 3),
    ]
    latest_scans = collect_sorted_tuples(job.latest_scans(), "bag_id", "event_type")
    assert latest_scans == [("B1", V.LOADED), ("B2", V.INDUCTED), ("B3", V.LOADED)]


@pytest.mark.parametrize("same_process", [True, False])
def test_retention_rewrites_only_the_cutoff_partition(
    spark, tmp_path, monkeypatch, same_process
):
    ingest_times = [
        at(-9 * MINUTES_PER_DAY),
        at(-7 * MINUTES_PER_DAY, -0.000001),
        at(-7 * MINUTES_PER_DAY),
        NOON,
    ]
    log = ScanLog(spark, str(tmp_path))
    log.store(
        scans(spark, *(scan(V.INDUCTED, ingest_time=time) for time in ingest_times))
    )
    retained_files = set(tmp_path.glob("**/ingest_date=2026-03-10/*"))

    if not same_process:
        monkeypatch.setattr("holdall.sources.folders._made", set())
    log = ScanLog(spark, str(tmp_path))
    log.expire(NOON)
    assert collect_sorted_tuples(log.read(), "ingest_time") == [
        (at(-7 * MINUTES_PER_DAY),),
        (NOON,),
    ]
    assert set(tmp_path.glob("**/ingest_date=2026-03-10/*")) == retained_files
    assert (
        bool(list(tmp_path.glob("**/ingest_date=2026-03-01/*.parquet"))) != same_process
    )
    assert len(log.superseded()) == (0 if same_process else 2)

    paths_before_rerun = set(tmp_path.rglob("*"))
    log.expire(NOON)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
