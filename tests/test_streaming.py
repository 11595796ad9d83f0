"""Tests for streaming job output across micro-batches and for subscribing to sources."""

import json
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from holdall import vocabulary as V
from holdall.plans import inputs, journeys, notifications
from holdall.sources.streams import (
    KafkaSource,
    MessageFiles,
    NdjsonFiles,
    from_kafka_records,
)
from holdall.sources.topics import ScanReplay, open_topic
from holdall.streaming import bags, changelogs, flights, itineraries, loads
from holdall.streaming.base import await_queries
from holdall.streaming.deployment import Deployment
from tests.comparing import collect_records, run_sql, collect_sorted_tuples
from tests.rows import (
    NOON,
    as_json,
    assignment,
    assignments,
    at,
    append_input_file,
    make_message,
    scan,
    schedule,
    schedules,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def topic(tmp_path):
    return append_input_file(tmp_path, "scan_messages", [])


@pytest.fixture
def send(tmp_path):
    """Return a function that publishes scans to the input topic."""
    return lambda *rows: append_input_file(
        tmp_path, "scan_messages", [make_message(row) for row in rows]
    )


@pytest.fixture
def job_of(spark, topic, output):
    return lambda job_cls, *args, **kwargs: job_cls(
        spark, MessageFiles(topic), output, *args, **kwargs
    )


def test_bag_changelog_contains_full_record(job_of, send):
    send(
        scan(V.INDUCTED, 1, attributes={"gate": "B3", "dest": "BBB"}),
        scan(V.CHECKED_IN),
    )
    ((key, value),) = collect_sorted_tuples(
        job_of(changelogs.BagLatestJob).drain().changelog.read(),
        "message_key",
        "message_value",
    )
    assert json.loads(key) == {"bag_id": "B1"}
    assert json.loads(value)["attributes"] == {"gate": "B3", "dest": "BBB"}


def test_emits_tombstone_when_itinerary_is_no_longer_at_risk(job_of, send):
    job = job_of(changelogs.ItineraryStatusJob)
    send(scan(V.TRANSFER_IN), scan(V.LOADED, itinerary_id="never troubled"))
    assert collect_sorted_tuples(
        job.drain().result(), "itinerary_id", "journey_state"
    ) == [("I1", V.AT_RISK)]

    send(scan(V.LOADED, 30))
    assert job.drain().result().isEmpty()
    tombstones = collect_sorted_tuples(
        job.changelog.written_by(1), "message_key", "message_value"
    )
    assert tombstones == [('{"itinerary_id":"I1"}', None)]
    assert job.changelog.read().count() == 2


def test_alerts_match_windows_with_non_ok_severity(spark, sample_dir, output):
    source = inputs.message_feed(spark, sample_dir, "scan_messages")
    job = changelogs.FlightKpiAlertJob(spark, source, output).drain()
    alerts_df, windows_df = job.alerts(), job.result()
    assert 0 < alerts_df.count() < windows_df.count()
    assert collect_sorted_tuples(alerts_df) == collect_sorted_tuples(
        windows_df.filter("severity <> 'OK'"), *alerts_df.columns
    )


def test_kpi_windows_support_processing_time(job_of, send):
    send(
        scan(
            V.INDUCTED,
            event_time=datetime(2020, 1, 1),
            ingest_time=datetime(2020, 1, 1),
        )
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    (window,) = collect_records(
        job_of(changelogs.FlightKpiAlertJob, wall_clock=True).drain().result()
    )
    assert started_at < window["window_end"] < started_at + timedelta(minutes=10)
    assert window["severity"] == V.CRITICAL


def test_bag_events_are_partitioned_by_date_and_sorted(spark, sample_dir, output):
    source = inputs.message_feed(spark, sample_dir, "scan_messages")
    files = loads.BagEventsLoad(spark, source, output).drain().result().inputFiles()
    (partition_file,) = [path for path in files if "/date=2026-03-05/" in path][:1]
    sort_keys = [
        (row["bag_id"], row["event_time"])
        for row in collect_records(spark.read.parquet(partition_file))
    ]
    assert sort_keys == sorted(sort_keys)
    assert {event_time.day for _, event_time in sort_keys} == {5}


def test_running_deployment_propagates_scans_to_dashboards(job_of, send):
    deployment = job_of(Deployment)
    queries = deployment.start(timedelta(milliseconds=200), state_partitions=2)

    def send_and_get_dashboards(*rows):
        send(*rows)
        for query in queries:
            query.processAllAvailable()
        return deployment.dashboards()

    try:
        dashboards = send_and_get_dashboards(scan(V.TRANSFER_IN))
        assert collect_sorted_tuples(
            dashboards.itineraries_at_risk(), "risk_reason"
        ) == [("transfer_in",)]
        dashboards = send_and_get_dashboards(scan(V.LOADED, event_time=at(0, 1)))
    finally:
        for query in queries:
            query.stop()
    assert dashboards.itineraries_at_risk().isEmpty()
    assert collect_sorted_tuples(dashboards.flight("F1").on_plane_pct()) == [(100.0,)]
    assert collect_sorted_tuples(dashboards.windows_by_missing(), "loaded_pct") == [
        (0.5,)
    ]
    assert collect_sorted_tuples(dashboards.bag_history("B1"), "stage") == [
        (V.LOADED,),
        (V.TRANSFER_IN,),
    ]
    assert dashboards.alert_log().count() == 1

    now = datetime.now(UTC)
    assert collect_sorted_tuples(
        deployment.dashboards(now - timedelta(hours=1)).alerts
    ) == collect_sorted_tuples(dashboards.alerts)
    assert deployment.dashboards(loaded_after=now).alerts.isEmpty()
    per_minute_df = dashboards.flight("F1").scans_per_minute(at(-5), at(5))
    assert collect_sorted_tuples(per_minute_df) == [(NOON, 2)]
    assert (
        "PartitionFilters: [isnotnull(date"
        in per_minute_df._jdf.queryExecution().toString()
    )

    since_today, since_tomorrow = (
        deployment.dashboards(since=at(days * 24 * 60)) for days in (0, 1)
    )
    assert (since_today.flight_kpis.count(), since_today.alerts.count()) == (1, 1)
    for windows_df in (since_tomorrow.flight_kpis, since_tomorrow.alerts):
        assert (
            "PartitionFilters: [isnotnull(date"
            in windows_df._jdf.queryExecution().toString()
        )
        assert windows_df.isEmpty()

    deployment.clean_topics(now + timedelta(days=8))
    retained_counts = {
        name: topic.read().count() for name, topic in deployment.topics.items()
    }
    assert retained_counts == {
        "bag_latest": 1,
        "flight_kpis": 0,
        "alerts": 0,
        "notifications": 0,
    }


def test_deployment_reads_raw_scans_once_without_data_loss(
    spark, topic, output, tmp_path
):
    # The data quality issues in these messages are synthetic.
    duplicate_scan = scan(V.INDUCTED, event_time=at(0, 0.0015))
    payloads = [
        duplicate_scan,
        duplicate_scan,
        scan(V.TRANSFER_IN, 1, bag_id=None, itinerary_id="I2"),
        scan(V.INDUCTED, 2, bag_id="B2", confidence="high"),
        scan(None, 3, bag_id="B3", event_id=None, flight_id=None, itinerary_id=""),
        scan(V.INDUCTED, 4, bag_id="B4", ingest_time=None),
        as_json(scan(V.INDUCTED, 5, bag_id="B5", confidence="high"))[:-1]
        + ', "airport": "BBB"}',
        "{not json",
        None,
    ]
    append_input_file(
        tmp_path, "scan_messages", [make_message(payload) for payload in payloads]
    )
    raw_source = MessageFiles(topic)
    persisted_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    deployment = Deployment(spark, raw_source, output).drain(2)

    assert [job.name for job in deployment.jobs if job.source == raw_source] == [
        "load_bag_events"
    ]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdd_ids
    valid_bag_ids = [("B1",), ("B1",), ("B3",), ("B4",)]
    assert (
        collect_sorted_tuples(deployment.dashboards().bag_events, "bag_id")
        == valid_bag_ids
    )
    parsed_df = deployment.decoded.read().filter(
        "scan IS NOT NULL AND message_value IS NULL"
    )
    assert collect_sorted_tuples(parsed_df.select("scan.bag_id")) == valid_bag_ids
    for job in deployment.tiers[1]:
        standalone_job = type(job)(spark, raw_source, str(tmp_path / "alone")).drain(2)
        assert (
            collect_sorted_tuples(job.result())
            == collect_sorted_tuples(standalone_job.result())
            != []
        )


def test_decoded_scan_retention_is_based_on_republish_time(job_of, tmp_path):
    old_message = {
        **make_message(scan(V.INDUCTED)),
        "received_at": datetime(2020, 1, 1),
    }
    append_input_file(tmp_path, "scan_messages", [old_message])
    deployment = job_of(Deployment)
    now = datetime.now(UTC)
    deployment.jobs[0].drain()
    assert deployment.clean_topics(now).decoded.read().count() == 1
    assert deployment.clean_topics(now + timedelta(days=8)).decoded.read().isEmpty()


def test_deployment_started_on_raw_source_resumes_from_raw_source(job_of, send):
    send(scan(V.INDUCTED))
    job_of(changelogs.BagLatestJob).drain(2)
    send(scan(V.LOADED, bag_id="B2"))
    job_of(loads.BagEventsLoad).drain()
    dashboards = job_of(Deployment).drain(2).clean_topics(NOON).dashboards()

    assert collect_sorted_tuples(dashboards.bag_latest, "bag_id") == [("B1",), ("B2",)]
    assert collect_sorted_tuples(dashboards.bag_events, "bag_id") == [("B1",), ("B2",)]
    assert not job_of(Deployment).decoded.folder.exists()


def test_bag_history_is_monotonic_regardless_of_batch_boundaries(
    spark, hostile_dir, tmp_path
):
    source = inputs.scan_feed(spark, hostile_dir)
    single_run_job = bags.BagStageJob(spark, source, str(tmp_path / "whole")).drain()
    replay = ScanReplay(inputs.scans(spark, hostile_dir), str(tmp_path / "feed"))
    incremental_job = bags.BagStageJob(spark, replay.source, str(tmp_path / "steps"))
    for minutes in (-200, -60, 10_000):
        replay.advance_to(at(minutes))
        incremental_job.drain()

    history = collect_sorted_tuples(
        single_run_job.history.read(),
        "bag_id",
        "ingest_time",
        "leg_index",
        "stage_rank",
    )
    assert len(history) > single_run_job.result().count()
    assert all(
        prev[0] != curr[0] or prev[2:] < curr[2:]
        for prev, curr in zip(history, history[1:])
    )
    assert collect_sorted_tuples(
        incremental_job.history.read()
    ) == collect_sorted_tuples(single_run_job.history.read())


def test_stage_job_dedup_state_stores_only_ids_and_expires_them(job_of, send, tmp_path):
    job = job_of(bags.BagStageJob, memory=timedelta(hours=48))
    loaded_scan = scan(V.LOADED, 5)
    send(scan(V.INDUCTED), loaded_scan, loaded_scan)
    assert job.drain().seen.read().columns == ["event_id", "ingest_time", "ingest_date"]
    assert not list(tmp_path.glob("output/**/state"))

    for hours, stage in [(47, "LOADED"), (49, "OFFLOADED")]:
        send({**loaded_scan, "event_type": V.OFFLOADED, "ingest_time": at(hours * 60)})
        assert collect_sorted_tuples(job.drain().result(), "stage") == [(stage,)]
    assert job.history.read().count() == 3


def test_scans_with_null_event_id_are_not_deduplicated(job_of, send):
    send(scan(V.INDUCTED, event_id=None), scan(V.LOADED, 1, event_id=None))
    assert job_of(bags.DedupeJob).drain().result().count() == 2
    assert job_of(bags.BagStageJob).drain().history.read().count() == 2


def test_stage_job_reads_batch_once_and_writes_scans_once(job_of, send, monkeypatch):
    read_counts = {}

    def with_read_count(write):
        def wrapper(writer, path):
            plan = writer._df._jdf.queryExecution().sparkPlan().toString()
            read_counts[path] = plan.count("Scan ExistingRDD")
            return write(writer, path)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_read_count(getattr(DataFrameWriter, name))
        )
    send(scan(V.INDUCTED), scan(V.LOADED, 1, event_id=None))
    job = job_of(bags.BagStageJob, pass_on=True).drain()

    assert [
        (job.passed.folder.path in path, n) for path, n in read_counts.items() if n
    ] == [(True, 1)]
    scratch_dirs = [
        path.rpartition("/")[2] for path in read_counts if job.output not in path
    ]
    assert [name.partition("_")[0] for name in scratch_dirs] == ["bags"]


@pytest.mark.parametrize("partitions", [None, 2])
def test_stage_job_forwards_all_scans_except_duplicates(
    spark, topic, output, send, partitions
):
    source = MessageFiles(topic, partitions=partitions)
    job = bags.BagStageJob(spark, source, output, timedelta(hours=1), pass_on=True)
    inducted_scan = scan(V.INDUCTED)
    null_id_scan = scan(V.MAKEUP_ARRIVED, 1, event_id=None, flight_id=None)
    send(
        inducted_scan,
        inducted_scan,
        null_id_scan,
        null_id_scan,
        scan(None, bag_id=None),
    )
    job.drain()
    late_scan = scan(V.LOADED, 2, ingest_time=at(9))
    send(
        inducted_scan,
        null_id_scan,
        late_scan,
        scan(V.LOADED, 3),
        scan(V.LOADED, 4),
        scan(V.CHECKED_IN, 5),
    )
    job.drain()

    ids = collect_sorted_tuples(job.passed.read(), "event_id")
    assert (len(ids), ids.count((None,)), ids.count((inducted_scan["event_id"],))) == (
        9,
        3,
        1,
    )
    assert collect_sorted_tuples(job.history.read(), "last_event_time") == [
        (at(0),),
        (at(1),),
        (at(3),),
    ]
    assert collect_sorted_tuples(job.result(), "stage", "last_event_time") == [
        ("LOADED", at(4))
    ]


def test_event_id_is_deduplicated_for_48_hours_after_it_is_emitted(job_of, send):
    def make_duplicates(*ingest_hours):
        original = scan(V.INDUCTED, event_id="e", event_time=None)
        return [{**original, "ingest_time": at(60 * hour)} for hour in ingest_hours]

    job = job_of(bags.DedupeJob)
    for batch in (
        make_duplicates(0, 0, 47),
        make_duplicates(48),
        make_duplicates(49, 97, 98, 147, 200, 201),
    ):
        send(*batch)
        job.drain()
    assert collect_sorted_tuples(job.result(), "ingest_time") == [
        (at(60 * h),) for h in (0, 49, 98, 147, 200)
    ]


def test_watermark_evicts_closed_windows_and_drops_only_late_scans(job_of, send):
    job = job_of(flights.EventTimeKpiJob)
    send(*(scan(V.INDUCTED, minute) for minute in (0, 1, 2, 55, 60)))
    query = job.start(None)
    await_queries([query])
    assert query.lastProgress["stateOperators"][0]["numRowsRemoved"] == 3

    send(scan(V.LOADED, 0, ingest_time=at(61)), scan(V.LOADED, 55, ingest_time=at(61)))
    counts = dict(collect_sorted_tuples(job.drain().result(), "window_start", "events"))
    assert counts == {at(0): 1, at(1): 1, at(2): 1, at(55): 2, at(60): 1}


def test_transferred_bag_is_removed_from_previous_flight(job_of, send):
    job = job_of(flights.FleetCoverageJob)
    send(scan(V.LOADED, 5), scan(V.INDUCTED, 1, bag_id="B2"))
    assert collect_sorted_tuples(job.drain().result()) == [("F1", 2, 1, 0, at(5))]
    send(scan(V.TRANSFER_IN, 90, flight_id="F2"))
    assert collect_sorted_tuples(job.drain().result()) == [
        ("F1", 1, 0, 0, at(1)),
        ("F2", 1, 0, 0, at(90)),
    ]
    send(scan(V.LOADED, 95, bag_id="B2", flight_id="F2"))
    assert collect_sorted_tuples(job.drain().result()) == [("F2", 2, 1, 0, at(95))]


def test_stall_is_raised_on_timeout_and_closed_or_retracted_by_scans(job_of, send):
    job = job_of(bags.StalledBagsJob)

    def evaluate_stalls(as_of):
        return collect_sorted_tuples(
            job.evaluate(as_of).result(), "stalled_at", "resumed_at"
        )

    send(scan(V.INDUCTED, 0))
    job.drain()
    assert evaluate_stalls(at(30)) == []
    assert evaluate_stalls(at(31)) == [(NOON, None)]
    send(scan(V.MAKEUP_ARRIVED, 50))
    job.drain()
    assert evaluate_stalls(at(51)) == [(NOON, at(50))]
    send(scan(V.SCREENED_CLEARED, 25, ingest_time=at(52)))
    job.drain()
    assert evaluate_stalls(at(53)) == []
    with pytest.raises(ValueError, match="cannot go back"):
        job.evaluate(NOON)


def test_funnel_emits_snapshots_and_alerts_without_new_scans(spark, job_of, send):
    schedules_df = schedules(spark, schedule("F1", departs=90, expected_bags=2))
    job = job_of(flights.FlightFunnelJob, lambda: schedules_df, raise_alerts=True)
    job.evaluate(at(-10))
    send(scan(V.LOADED, -1))
    job.drain().evaluate(NOON).evaluate(at(50)).evaluate(at(50))

    assert collect_sorted_tuples(
        job.snapshots.read(), "snapshot_time", "loaded", "freshness_sec"
    ) == [
        (at(-10), 0, None),
        (NOON, 1, 60),
        (at(50), 1, 51 * 60),
    ]
    assert collect_sorted_tuples(job.alerter.result(), "rule_id") == [
        ("LOW_LOAD_RATE",),
        ("MISSED_CUTOFF",),
    ]
    assert (
        "current_timestamp"
        not in job.stream()._jdf.queryExecution().analyzed().toString()
    )
    with pytest.raises(ValueError, match="cannot go back"):
        job.evaluate(NOON)


def test_evaluate_skips_reads_when_idle_and_rejects_earlier_time(
    spark, job_of, send, monkeypatch
):
    assignments_df = assignments(spark, assignment("B1", "F1", "F2"))
    schedules_df = schedules(spark, schedule("F2", bag_cutoff_time=at(100)))
    job = job_of(
        itineraries.JourneyNotificationJob, lambda: assignments_df, lambda: schedules_df
    )
    send(scan(V.LOADED))
    job.drain().evaluate(at(1))

    with monkeypatch.context() as patcher:
        for table in (job.facts, job.status, job.states):
            patcher.setattr(
                table, "_load", lambda _: pytest.fail("an idle tick read a table")
            )
        job.evaluate(at(55))
    with pytest.raises(ValueError, match="cannot go back"):
        job.evaluate(at(54))
    assert collect_sorted_tuples(
        job.evaluate(at(55, 1)).last_states(), "journey_state"
    ) == [(V.AT_RISK,)]


def test_running_job_is_evaluated_at_wall_clock_time(spark, job_of, monkeypatch):
    job = job_of(bags.StalledBagsJob)
    evaluation_times = []

    def interrupt_on_second_call(as_of):
        evaluation_times.append(as_of)
        if len(evaluation_times) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(job, "evaluate", interrupt_on_second_call)
    job.drain()
    with pytest.raises(KeyboardInterrupt):
        job.run(timedelta(milliseconds=300))
    assert (
        time.time() - 600
        < evaluation_times[0].timestamp()
        < evaluation_times[1].timestamp()
    )
    assert spark.streams.active == []


def test_monitors_are_checked_once_a_minute(spark, topic, output, tmp_path, caplog):
    late_scan = scan(V.INDUCTED, -10, ingest_time=NOON)
    append_input_file(
        tmp_path,
        "scan_messages",
        [make_message(late_scan), make_message(scan(V.INDUCTED, flight_id="F2"))],
    )
    deployment = Deployment(spark, MessageFiles(topic), output).drain()
    loaded_at = max(
        row["created_at"] for row in collect_records(deployment.dashboards().alerts)
    )
    for minutes in (0, 0, 2):
        deployment.check_monitors(loaded_at + timedelta(minutes=minutes))

    assert collect_sorted_tuples(deployment.monitors.result()) == [
        (loaded_at, 1, 1, 610, True),
        (loaded_at + timedelta(minutes=2), 0, 0, 0, False),
    ]
    assert caplog.text.count("monitors fired") == 1


def test_notifications_trigger_on_scans_timers_and_schedule_changes(
    spark, job_of, send, tmp_path
):
    assignments_df = assignments(
        spark, assignment("B1", "F1", "F2"), assignment("B2", "F1", "F2")
    )
    schedule_versions = [schedule("F2", bag_cutoff_time=at(100))]
    job = job_of(
        itineraries.JourneyNotificationJob,
        lambda: assignments_df,
        lambda: schedules(spark, *schedule_versions),
        topic=str(tmp_path / "topic"),
    )
    send(scan(V.LOADED))
    job.drain().evaluate(at(1))
    send(scan(V.LOADED, 2, bag_id="B2"))
    job.drain()
    for minutes in (3, 56, 57, 101):
        job.evaluate(at(minutes))
    schedule_versions.append(schedule("F2", bag_cutoff_time=at(300)))
    job.evaluate(at(102))

    expected = [
        (at(1), "I1|ON_FLIGHT|1", False),
        (at(56), "I1|AT_RISK_FOR_CONNECTION|2", True),
        (at(101), "I1|DELAYED_OR_REROUTED|3", True),
        (at(102), "I1|ON_FLIGHT|4", False),
    ]
    assert (
        collect_sorted_tuples(job.result(), "created_at", "notification_id", "by_clock")
        == expected
    )
    assert collect_sorted_tuples(job.topic.read(), "message_key") == sorted(
        (key,) for _, key, _ in expected
    )
    assert job.status.read().count() == 5


def test_replayed_notifications_are_sequential_and_end_at_current_state(
    spark, sample_dir
):
    notification_rows = collect_records(
        notifications.journey_notifications(spark, sample_dir).orderBy("version_no")
    )
    latest_by_itinerary = {}
    for row in notification_rows:
        version, state = latest_by_itinerary.get(row["itinerary_id"], (0, None))
        assert (row["version_no"], row["previous_state"]) == (version + 1, state)
        assert row["journey_state"] != state
        latest_by_itinerary[row["itinerary_id"]] = (
            row["version_no"],
            row["journey_state"],
        )

    expected_states = run_sql(sample_dir, journeys.JOURNEY_STATUS_JOB_SQL)
    notified_states = sorted(
        (itinerary, state) for itinerary, (_, state) in latest_by_itinerary.items()
    )
    assert notified_states == collect_sorted_tuples(
        expected_states, "itinerary_id", "journey_state"
    )
    assert any(row["by_clock"] for row in notification_rows)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("earliest", ["new", "old", "older"]),
        (at(-1), ["new", "old"]),
        ("latest", ["new"]),
    ],
)
def test_start_position_persists_across_restarts(
    spark, tmp_path, output, start, expected
):
    def publish_scan(bag_id: str, minutes: int) -> str:
        row = {
            **make_message(scan(V.INDUCTED, bag_id=bag_id)),
            "received_at": at(minutes),
        }
        return append_input_file(tmp_path, "scan_messages", [row])

    publish_scan("older", -2)
    source = MessageFiles(publish_scan("old", -1), start=start, batch_limit=1)
    loads.BagEventsLoad(spark, source, output).drain()
    publish_scan("new", 0)
    job = loads.BagEventsLoad(spark, source, output).drain()
    assert collect_sorted_tuples(job.result(), "bag_id") == [
        (bag_id,) for bag_id in expected
    ]
    assert job.table.last_number() == 2


def test_job_reads_ndjson_source(spark, tmp_path, output):
    lines = [as_json(scan(V.CHECKED_IN)), "not json", as_json(scan(V.INDUCTED, 1))]
    (tmp_path / "scans.ndjson").write_text("\n".join(lines))
    job = changelogs.BagLatestJob(
        spark, NdjsonFiles(str(tmp_path / "scans.ndjson")), output
    )
    assert collect_sorted_tuples(job.drain().result(), "event_type") == [(V.INDUCTED,)]


def test_kafka_url_is_parsed_into_connector_options(spark):
    # The broker names are placeholders; no connection is made.
    url = "kafka://one:9092,two:9092/scans"
    client_config = {"security.protocol": "SSL"}
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    assert KafkaSource(url, client_config, batch_limit=5_000).options() == {
        **common_options,
        "subscribe": "scans",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5000",
    }
    assert (
        KafkaSource(url, start=NOON).options()["startingTimestamp"] == "1773144000000"
    )
    assert open_topic(spark, url, client_config).writer_options() == {
        **common_options,
        "topic": "scans",
    }
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        KafkaSource("kafka://one:9092").options()
    with pytest.raises(ValueError, match="start must be"):
        KafkaSource(url, start="yesterday")

    kafka_df = spark.sql(
        "SELECT binary('B1') key, binary(NULL) value, 'scans' topic, 7L offset, now() timestamp"
    )
    assert collect_sorted_tuples(from_kafka_records(kafka_df).drop("received_at")) == [
        (7, "scans", "B1", None)
    ]
