"""Tests that jobs stay correct with incremental input and crashes between any two writes."""

import random
from datetime import datetime

import pytest

from holdall import plans
from holdall.plans import inputs
from holdall.sources.tables import Table
from tests.comparing import assert_results_equal, run_sql, collect_sorted_tuples
from tests.rows import at, append_input_file, scan, write_tables

CATALOG = plans.catalog()

ORDER_INDEPENDENT_JOBS = {
    "bag_latest_job": "scan_messages",
    "flight_kpi_alert_job": "scan_messages",
    "itinerary_status_job": "scan_messages",
    "serving_tables_end_to_end": "scan_messages",
    "load_bag_events": "scan_messages",
    "load_bag_latest": "changelog_messages",
    "load_flight_kpis": "changelog_messages",
    "load_alerts": "changelog_messages",
    "load_itinerary_status": "changelog_messages",
    "load_schedules": "plan_messages",
    "load_assignments": "plan_messages",
    "flight_funnel_job": "bag_scans",
    "merge_bag_latest_daily": "bag_scans",
    "scan_history_retention": "bag_scans",
    "journey_status_job": "bag_scans",
    "stream_fleet_coverage": "bag_scans",
    "stream_load_offload_match": "bag_scans",
    "stream_stalled_bags": "bag_scans",
}
INGEST_ORDERED_JOBS = [
    "bag_stage_history",
    "bag_stage_job",
    "designed_jobs_end_to_end",
    "stream_dedupe_scans",
    "stream_notification_changelog",
]
BATCH_JOBS = [
    "cutoff_alerts",
    "maintain_live_topics",
    "merge_bag_latest_daily",
    "publish_due_scans",
    "scan_history_retention",
    "write_back_expected_bags",
]
SIMULATED_CRASH_MESSAGE = "crash made up for the test"


@pytest.fixture(scope="module")
def run_crashing(spark):
    """Yield a runner that crashes a plan after each completed write and retries until it succeeds."""
    original_write, crash_paths = Table._write, set()

    def write_then_crash(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if any(output in table.folder.path for output in tuple(crash_paths)):
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    def run(name, data_dir, output):
        crash_paths.add(output)
        for crash_count in range(40):
            try:
                result_df = CATALOG[name](spark, data_dir, output)
            except Exception as error:
                assert SIMULATED_CRASH_MESSAGE in str(error)
            else:
                crash_paths.remove(output)
                assert crash_count > 0
                return result_df
        raise AssertionError("the job writes again at every restart")

    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(Table, "_write", write_then_crash)
        yield run


@pytest.fixture
def check_in_pieces(spark, run_crashing, hostile_tables, tmp_path):
    def check(name, table, first_batch, second_batch, third_batch):
        plan = CATALOG[name]
        output = str(tmp_path / name / "output")
        data_dir = write_tables(
            tmp_path / name / "tables", **{**hostile_tables, table: first_batch}
        )
        plan(spark, data_dir, output)
        append_input_file(data_dir, table, second_batch)
        run_crashing(name, data_dir, output)
        append_input_file(data_dir, table, third_batch)
        assert_results_equal(
            plan(spark, data_dir, output),
            run_sql(data_dir, plans.get_reference_sql(plan)),
        )

    return check


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_result_is_independent_of_arrival_order(
    side_by_side, check_in_pieces, hostile_tables, name
):
    def check(name):
        rows = hostile_tables[ORDER_INDEPENDENT_JOBS[name]]
        rows = random.Random(1).sample(rows, len(rows))
        check_in_pieces(
            name, ORDER_INDEPENDENT_JOBS[name], rows[0::3], rows[1::3], rows[2::3]
        )

    side_by_side(check)


@pytest.mark.parametrize("name", INGEST_ORDERED_JOBS)
def test_result_is_independent_of_batch_boundaries(
    side_by_side, check_in_pieces, hostile_tables, name
):
    bounds = [datetime.min, at(-120), at(48 * 60 - 120), datetime.max]
    batches = [
        [
            row
            for row in hostile_tables["bag_scans"]
            if start < row["ingest_time"] <= end
        ]
        for start, end in zip(bounds, bounds[1:])
    ]
    side_by_side(lambda name: check_in_pieces(name, "bag_scans", *batches))


@pytest.mark.parametrize(
    "name",
    ["stream_dedupe_scans", "stream_event_time_kpis", "stream_notification_changelog"],
)
def test_result_is_unchanged_when_input_exceeds_batch_size_limit(
    spark, hostile_tables, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    data_dir = write_tables(tmp_path)
    for file_index in range(3):
        append_input_file(
            data_dir, "bag_scans", hostile_tables["bag_scans"][file_index::3]
        )
    assert_results_equal(
        CATALOG[name](spark, data_dir),
        run_sql(data_dir, plans.get_reference_sql(CATALOG[name])),
    )


def test_no_double_counting_when_input_grows_past_batch_size_limit(
    spark, monkeypatch, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables", bag_scans=[scan("Inducted"), scan("Inducted", 1)]
    )
    CATALOG["stream_event_time_kpis"](spark, data_dir, str(tmp_path / "output"))
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    append_input_file(data_dir, "bag_scans", [scan("Inducted", 1)])
    windows_df = CATALOG["stream_event_time_kpis"](
        spark, data_dir, str(tmp_path / "output")
    )
    assert collect_sorted_tuples(windows_df, "window_start", "events") == [
        (at(0), 1),
        (at(1), 2),
    ]


def test_publish_and_serve_rerun_processes_only_new_rows(
    spark, hostile_tables, tmp_path
):
    source_tables = ["bag_scans", "flight_schedules", "bag_assignments"]
    data_dir = write_tables(
        tmp_path / "tables", **{t: hostile_tables[t][::2] for t in source_tables}
    )
    plan = CATALOG["publish_and_serve"]
    output = str(tmp_path / "output")
    plan(spark, data_dir, output)
    for table in source_tables:
        append_input_file(data_dir, table, hostile_tables[table][1::2])
    assert_results_equal(
        plan(spark, data_dir, output), run_sql(data_dir, plans.get_reference_sql(plan))
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_recovers_from_crashes(
    side_by_side, run_crashing, hostile_dir, tmp_path, name
):
    def check(name):
        result_df = run_crashing(name, hostile_dir, str(tmp_path / name))
        assert_results_equal(
            result_df, run_sql(hostile_dir, plans.get_reference_sql(CATALOG[name]))
        )

    side_by_side(check)


def test_crashes_do_not_lose_or_duplicate_notifications(
    spark, run_crashing, hostile_dir, tmp_path
):
    recovered_df = run_crashing("journey_notifications", hostile_dir, str(tmp_path))
    assert_results_equal(
        recovered_df, CATALOG["journey_notifications"](spark, hostile_dir)
    )
