"""Tests for journey state history against handwritten cases and a full recompute at each tick."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from holdall import vocabulary as V
from holdall.functions.times import timestamp_lit
from holdall.operators import journeys, routing
from holdall.operators.journey_history import FAN_IN, journey_history
from holdall.plans import notifications
from holdall.sources.streams import ScanFiles
from holdall.streaming.itineraries import JourneyNotificationJob, JourneyStatusJob
from tests.comparing import assert_results_equal, run_sql, collect_sorted_tuples
from tests.rows import (
    NOON,
    assignment,
    assignments,
    at,
    append_input_file,
    create_df,
    scan,
    scans,
    schedule,
    schedules,
    write_tables,
)

STATE_CHANGE_COLUMNS = ("itinerary_id", "evaluated_at", "journey_state", "by_clock")


def test_scans_deadlines_and_cutoff_updates_take_effect_at_next_tick(spark):
    history_df = journey_history(
        scans(
            spark,
            scan(V.LOADED),
            scan(V.MAKEUP_ARRIVED, 110, leg_index=1, ingest_time=at(160)),
        ),
        assignments(spark, assignment("B1", "F1", "F2")),
        schedules(
            spark,
            schedule("F2", bag_cutoff_time=at(100)),
            schedule("F2", bag_cutoff_time=at(100), published_at=at(55, 10)),
            schedule("F2", bag_cutoff_time=at(170), published_at=at(130)),
        ),
        at(170),
    )
    assert collect_sorted_tuples(history_df, *STATE_CHANGE_COLUMNS) == [
        ("I1", at(0, 10), "ON_FLIGHT", False),
        ("I1", at(55, 10), V.AT_RISK, True),
        ("I1", at(100, 10), V.DELAYED, True),
        ("I1", at(130), V.AT_RISK, False),
        ("I1", at(160), "IN_TRANSFER_PROCESSING", False),
    ]


def test_reassigning_bag_moves_exception_state_to_new_itinerary(spark):
    alarm_scans = [
        scan(V.INDUCTED, bag_id="B2"),
        scan(V.SCREENED_ALARM, 1, bag_id="B2"),
    ]
    initial_assignments = [assignment("B1", "F1"), assignment("B2", "F1")]
    reassignment = assignment("B2", "F1", itinerary_id="I2", published_at=at(5))
    history_df = journey_history(
        scans(spark, scan(V.LOADED), *alarm_scans),
        assignments(spark, *initial_assignments, reassignment),
        schedules(spark),
        at(10),
    )
    assert collect_sorted_tuples(history_df, *STATE_CHANGE_COLUMNS) == [
        ("I1", at(0, 10), "IN_ORIGIN_PROCESSING", False),
        ("I1", at(1, 10), V.EXCEPTION, False),
        ("I1", at(5), "ON_FLIGHT", False),
        ("I2", at(5), V.EXCEPTION, False),
    ]


def test_history_matches_full_recompute_at_every_tick(spark, hostile_tables):
    tick = timedelta(hours=1)
    evaluation_times = [NOON - hours * tick for hours in (4, 3, 2, 1, 0)]
    time_cols = dict.fromkeys(["bag_assignments", "flight_schedules"], "published_at")
    time_cols = {"bag_scans": "ingest_time", **time_cols}
    logs = [
        create_df(spark, name, hostile_tables[name])
        .withColumn(time_col, F.greatest(time_col, timestamp_lit(evaluation_times[0])))
        .filter(F.col(time_col) <= timestamp_lit(NOON))
        for name, time_col in time_cols.items()
    ]
    expected, last_states = [], {}
    for as_of in evaluation_times:
        snapshots = [
            df.filter(df[time_col] <= timestamp_lit(as_of))
            for df, time_col in zip(logs, time_cols.values())
        ]
        current_plan = routing.current_assignments(
            snapshots[1]
        ), routing.current_schedules(snapshots[2])
        states_df = journeys.journey_states(
            journeys.bag_facts(snapshots[0]), *current_plan, as_of
        )
        for itinerary_id, state, bag_count in collect_sorted_tuples(
            states_df, "itinerary_id", "journey_state", "bags_total"
        ):
            if last_states.get(itinerary_id) != state:
                expected.append((itinerary_id, as_of, state, bag_count))
            last_states[itinerary_id] = state

    assert len(expected) > len(last_states) > 0
    assert collect_sorted_tuples(
        journey_history(*logs, NOON, tick), *STATE_CHANGE_COLUMNS[:3], "bags_total"
    ) == sorted(expected)


def test_multi_level_merge_of_large_itinerary_matches_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    bag_ids = [f"B{index}" for index in range(FAN_IN**2 + 5)]
    steps = [(0, V.CHECKED_IN), (0, V.LOADED), (1, V.MAKEUP_ARRIVED), (1, V.LOADED)]
    unassignments = [
        assignment(bag_id, itinerary_id="", published_at=at(-rng.randrange(400)))
        for bag_id in bag_ids
    ]
    data_dir = write_tables(
        tmp_path,
        bag_scans=[
            scan(
                event_type,
                -400 + 80 * step + rng.randrange(60),
                bag_id=bag_id,
                leg_index=leg,
            )
            for bag_id in bag_ids
            for step, (leg, event_type) in enumerate(steps)
        ],
        bag_assignments=[
            *(
                assignment(bag_id, "F1", "F2", version_id=-index)
                for index, bag_id in enumerate(bag_ids)
            ),
            *unassignments[::7],
        ],
        flight_schedules=[schedule("F2", bag_cutoff_time=at(-150))],
    )
    expected = run_sql(data_dir, notifications.JOURNEY_NOTIFICATIONS_SQL)
    assert len(expected) >= 6
    assert_results_equal(notifications.journey_notifications(spark, data_dir), expected)


def test_job_resumes_from_end_of_backfill(spark, tmp_path):
    historical_scans = [scan(V.CHECKED_IN, -30), scan(V.LOADED)]
    job = JourneyNotificationJob(
        spark,
        ScanFiles(append_input_file(tmp_path, "bag_scans", historical_scans)),
        str(tmp_path / "output"),
        lambda: assignments(spark, assignment("B1", "F1", "F2")),
        lambda: schedules(spark, schedule("F2", bag_cutoff_time=at(100))),
    )
    for minutes in (10, 60):
        job.backfill(scans(spark, *historical_scans), at(minutes)).drain().evaluate(
            at(minutes)
        )

    assert collect_sorted_tuples(
        job.result(), "created_at", "notification_id", "by_clock"
    ) == [
        (at(-30, 10), "I1|CHECKED_IN|1", False),
        (at(0, 10), "I1|ON_FLIGHT|2", False),
        (at(60), "I1|AT_RISK_FOR_CONNECTION|3", True),
    ]


def test_resumed_job_matches_full_recompute(spark, hostile_tables, tmp_path):
    all_rows = {
        name: sorted(hostile_tables[name], key=lambda row: row.get("version_id", 0))
        for name in ("bag_scans", "bag_assignments", "flight_schedules")
    }
    ingested_rows = {
        name: rows[: len(rows) * 4 // 5] for name, rows in all_rows.items()
    }
    job = JourneyStatusJob(
        spark,
        ScanFiles(append_input_file(tmp_path, "bag_scans", ingested_rows["bag_scans"])),
        str(tmp_path / "output"),
        lambda: assignments(spark, *ingested_rows["bag_assignments"]),
        lambda: schedules(spark, *ingested_rows["flight_schedules"]),
    )
    before = collect_sorted_tuples(job.drain().evaluate(at(-120)).result())
    for updated_table in (None, *all_rows):
        if updated_table == "bag_scans":
            append_input_file(
                tmp_path,
                updated_table,
                all_rows[updated_table][len(ingested_rows[updated_table]) :],
            )
            job.drain()
        if updated_table:
            ingested_rows[updated_table] = all_rows[updated_table]
        result_df = job.evaluate(NOON).result()
        expected_df = journeys.journey_states(
            journeys.bag_facts(scans(spark, *ingested_rows["bag_scans"])),
            routing.current_assignments(job.assignments()),
            routing.current_schedules(job.schedules()),
            NOON,
        )
        after = collect_sorted_tuples(result_df)
        assert before != after == collect_sorted_tuples(expected_df, *result_df.columns)
        before = after
