"""Test each report against hand-computed results, independently of the reference SQL."""

import json
import math
from datetime import date

import pytest

from holdall import plans
from holdall import vocabulary as V
from tests.comparing import collect_sorted_tuples
from tests.rows import NOON, assignment, at, make_message, scan, schedule, write_tables

CATALOG = plans.catalog()


def make_case(expected: list[tuple], **inputs) -> tuple[list[tuple], dict]:
    """Pair expected rows with `inputs`: rows by table name and any `options` for the plan."""
    return expected, inputs


def with_duplicate(row: dict, **overrides) -> list[dict]:
    return [row, {**row, **overrides}]


def make_dwell_time_scans(*dwell_minutes: float) -> list[dict]:
    """Build check-in and induction scans for one bag per dwell time."""
    return [
        scan(event_type, minutes, bag_id=f"B{bag_index}")
        for bag_index, dwell in enumerate(dwell_minutes)
        for event_type, minutes in [(V.CHECKED_IN, 0), (V.INDUCTED, dwell)]
    ]


BOARD_ITEM = {
    "identification": {"number": {"default": "XX1"}},
    "airport": {
        "destination": {"code": {"iata": "BBB"}},
        "origin": {"info": {"gate": "G1"}},
    },
    "time": {"scheduled": {"departure": 1773144000, "arrival": 0}},
}
# B1 connects, B2 is rerouted, B3 reaches make-up early but misses F2, and B4 is never loaded on F1.
TRANSFER_TABLES = {
    "flight_schedules": [
        schedule("F1", -300, -200),
        schedule("F2", -60, airport_origin="BBB"),
    ],
    "bag_assignments": [
        *(assignment(bag_id, "F1", "F2") for bag_id in ("B1", "B2", "B3", "B4")),
        assignment("B2", "F1", "F3"),
    ],
    "bag_scans": [
        *(scan(V.LOADED, -310, bag_id=bag_id) for bag_id in ("B1", "B2", "B3")),
        scan(V.LOADED, -110, flight_id="F2", leg_index=1),
        scan(V.MAKEUP_ARRIVED, -180, bag_id="B3", flight_id="F2", leg_index=1),
    ],
}
BAG_LOADING_TABLES = {
    "flight_schedules": [
        schedule("F1", 40, expected_bags=2),
        schedule("F2", 360, expected_bags=4),
        schedule("F3", 361, expected_bags=None),
    ],
    "bag_scans": [
        scan(V.LOADED, -30),
        scan(V.OFFLOADED, -20),
        scan(V.LOADED, -3, bag_id="B2"),
        scan(V.SCREENED_CLEARED, -2, bag_id="B3", flight_id="F2"),
    ],
}

CASES = {
    "late_scans": make_case(
        [("late", at(40), "B1", at(19), at(30), 660_000)],
        bag_scans=[
            scan(V.INDUCTED, 30),
            scan(
                V.INDUCTED, 0, event_id="arrives with the mark", ingest_time=at(30, 5)
            ),
            scan(V.INDUCTED, 20, event_id="just in time", ingest_time=at(40)),
            *with_duplicate(scan(V.INDUCTED, 19, event_id="late", ingest_time=at(40))),
        ],
    ),
    "audit_feed": make_case(
        [
            ("expected_bags_mismatch", "F1", 2, 1),
            ("ingested_early", "e", 3000, None),
            ("no_legs", "B2", 0, None),
        ],
        bag_scans=with_duplicate(scan(V.INDUCTED, event_id="e"), ingest_time=at(0, -3)),
        bag_assignments=[
            assignment("B1", "F1", "F2", "F1"),
            assignment("B2", "F2"),
            assignment("B2"),
        ],
        flight_schedules=[schedule("F1"), schedule("F2")],
    ),
    "dedupe_scans": make_case(
        [("e", None, "F1", V.INDUCTED, NOON, at(0, 5), 3, at(9000))],
        bag_scans=[
            scan(V.LOADED, event_id="e", ingest_time=at(9000)),
            *with_duplicate(scan(V.INDUCTED, event_id="e", bag_id=None)),
        ],
    ),
    "flatten_departure_feed": make_case(
        [
            (1, 1, "AAA", "XX1", "XX", "BBB", NOON, None, None, "G1", None, None),
            (1, 2, "AAA", None, "XX", *[None] * 6, "no_number"),
            (3, 0, "AAA", *[None] * 8, "broken_page"),
        ],
        departure_feed=[
            {"page_id": page_id, "airport": "AAA", "page_json": page}
            for page_id, page in enumerate(
                [json.dumps([{"flight": BOARD_ITEM}, {}]), "[]", "[{"], 1
            )
        ],
    ),
    "expected_bags_per_flight": make_case(
        [("F1", 4, 0), ("F2", 3, 3)], **TRANSFER_TABLES
    ),
    "enrich_bag_legs": make_case(
        [
            ("B1", "I1", "C1", 0, 5, 2, "F1", 1, "F2", at(55)),
            ("B2", "I1", "C1", 1, 2, 1, None, None, None, None),
        ],
        bag_scans=[
            scan(V.LOADED),
            scan(V.INDUCTED, 1),
            scan(V.INDUCTED, bag_id="B2", leg_index=1),
        ],
        bag_assignments=[
            assignment("B1", "F1", "F2"),
            assignment("B2", "F1"),
            assignment("B3"),
        ],
        flight_schedules=[schedule("F2", 10), schedule("F2", 100)],
    ),
    "missing_bags": make_case(
        [
            ("F1", "B4", "I1", "C1", None, None, None),
            ("F2", "B3", "I1", "C1", "MAKEUP", None, at(-180)),
            ("F2", "B4", "I1", "C1", None, None, None),
            ("F3", "B2", "I1", "C1", None, None, None),
        ],
        **TRANSFER_TABLES,
    ),
    "itinerary_bags": make_case(
        [
            ("I1", "B1", 1, "LOADED", 4, False),
            ("I1", "B2", 0, "LOADED", 4, True),
            ("I1", "B3", 1, "MAKEUP", 4, True),
            ("I1", "B4", None, None, 4, True),
        ],
        **TRANSFER_TABLES,
    ),
    "missed_connections": make_case(
        [("F1", "F2", 3, 2, 1, 140 * 60)], **TRANSFER_TABLES
    ),
    "connection_rule_backtest": make_case(
        [("BBB", 3, 2, 2, 1, 0.5, 0.5)], **TRANSFER_TABLES
    ),
    "route_delivery_rollup": make_case(
        [
            ("day", "2026-03-10", "__all", "__all", 2, 7, 4, pytest.approx(3000 / 7)),
            ("origin", "2026-03-10", "AAA", "__all", 1, 4, 3, 250),
            ("origin", "2026-03-10", "BBB", "__all", 1, 3, 1, pytest.approx(2000 / 3)),
            ("route", "2026-03-10", "AAA", "BBB", 1, 4, 3, 250),
            ("route", "2026-03-10", "BBB", "BBB", 1, 3, 1, pytest.approx(2000 / 3)),
            ("total", "__all", "__all", "__all", 2, 7, 4, pytest.approx(3000 / 7)),
        ],
        **TRANSFER_TABLES,
    ),
    "flight_funnel": make_case(
        [
            ("F1", at(40), at(-5), 2, 2, 2, 2, 2, 2, 1.0, 0, 180),
            ("F2", at(360), at(315), 4, 1, 1, 1, 0, 0, 0.0, 4, 120),
            ("F3", at(361), at(316), None, 0, 0, 0, 0, 0, None, None, None),
        ],
        **BAG_LOADING_TABLES,
    ),
    "upcoming_flights": make_case(
        [(1, "F2", at(360), 4, 0, 0.0, 4), (2, "F1", at(40), 2, 2, 1.0, 0)],
        **BAG_LOADING_TABLES,
    ),
    "flight_load_curve": make_case(
        [("F1", at(-30, 10), 1, 1, 0.5), ("F1", at(-3, 10), 1, 2, 1.0)],
        **BAG_LOADING_TABLES,
    ),
    "cutoff_alert_replay": make_case(
        [
            ("F1", "LOW_LOAD_RATE", at(-25, 10), at(-3), 22 * 6, False),
            ("F1", "MISSED_CUTOFF", at(-5, 10), at(-3), 2 * 6, False),
        ],
        **BAG_LOADING_TABLES,
    ),
    "alert_monitors": make_case(
        [(at(-2), 1, 0, 130, True), (at(-1), 1, 1, 130, True), (NOON, 0, 1, 10, False)],
        bag_scans=[
            scan(V.INDUCTED, -5, ingest_time=at(-3)),
            scan(V.INDUCTED, -2),
            scan(V.LOADED, -1),
        ],
        options={"since": at(-2)},
    ),
    "schedule_version_history": make_case(
        [
            ("F1", 1, at(0), at(60), at(-45), 1, at(-99), at(-97), 2, None),
            ("F1", 3, at(10), at(70), at(-35), 1, at(-97), at(-96), 1, 600),
            ("F1", 4, at(0), at(60), at(-45), 1, at(-96), None, 1, -600),
        ],
        flight_schedules=[
            schedule(
                "F1", dep_minutes, version_id=version, published_at=at(version - 100)
            )
            for version, dep_minutes in enumerate([0, 0, 10, 0], 1)
        ],
    ),
    "loads_after_known_cutoff": make_case(
        [("F1", 4, 1, 1, 300)],
        flight_schedules=[
            schedule("F1", 45, published_at=at(-10)),
            schedule("F1", 145, published_at=at(6)),
        ],
        bag_scans=[
            scan(V.LOADED, minutes, bag_id=f"B{minutes}") for minutes in (-11, 0, 5, 6)
        ],
    ),
    "scan_point_quality": make_case(
        [("", "", 4, 1, 1, 1, 2, 0.75)],
        bag_scans=[
            *with_duplicate(scan(V.INDUCTED, ingest_time=at(0, 121), confidence=1.0)),
            scan(V.INDUCTED, bag_id="", ingest_time=at(2), confidence=0.25),
            scan(V.INDUCTED, ingest_time=at(-1), confidence=1.5),
        ],
    ),
    "stage_dwell_times": make_case(
        [("AAA", 1, 4, 240, 120, 600, 600)],
        bag_scans=make_dwell_time_scans(0, 1, 2, 3, 10),
    ),
    "fit_dwell_lognormal": make_case(
        [
            (
                "AAA",
                1,
                2,
                *map(
                    pytest.approx, [math.log(120), math.log(2), 120, 120 * 2**1.2815516]
                ),
            )
        ],
        bag_scans=make_dwell_time_scans(1, 4),
    ),
    "hub_transfer_times": make_case(
        [("HUB", 2, 1, 2100, 2160, False)],
        bag_scans=[
            *(
                scan(V.OFFLOADED, bag_id=f"B{minutes}", airport="HUB")
                for minutes in (-1, 35, 36)
            ),
            *(
                scan(V.MAKEUP_ARRIVED, t, bag_id=f"B{t}", leg_index=1)
                for t in (-1, 35, 36)
            ),
        ],
    ),
    "carousel_delivery_times": make_case(
        [("F1", 2, at(70), at(80), at(60), 600, 1200)],
        flight_schedules=[schedule("F1")],
        bag_scans=[
            scan(V.CAROUSEL_ARRIVED, minutes, bag_id=f"B{minutes % 20}")
            for minutes in (70, 80, 90)
        ],
    ),
    "container_manifest": make_case(
        [("F1", "K2", 2, 1, at(2), at(3))],
        bag_scans=[
            scan(V.MAKEUP_ARRIVED, 1, attributes={"container_id": "K1"}),
            scan(V.MAKEUP_ARRIVED, 2, attributes={"container_id": "K2"}),
            scan(V.MAKEUP_ARRIVED, 3, attributes={"container_id": "K2"}, bag_id="B2"),
            scan(V.MAKEUP_ARRIVED, 4, attributes={"container_id": ""}, bag_id="B2"),
            scan(V.OFFLOADED, 90),
        ],
    ),
    "scan_path_variants": make_case(
        [("CheckedIn>Inducted", 3, 0.75, 120), ("Inducted>CheckedIn", 1, 0.25, 60)],
        bag_scans=make_dwell_time_scans(-1, 0, 2, 4),
    ),
    "airport_backlog_peaks": make_case(
        [
            ("AAA", date(2026, 3, 9), 1, 1, at(-800)),
            ("AAA", date(2026, 3, 10), 2, 2, NOON),
        ],
        bag_scans=[
            scan(V.INDUCTED, minutes, bag_id=bag_id)
            for bag_id, interval in {
                "overnight": (-800, 20),
                "B1": (0, 10),
                "B2": (10, 30),
            }.items()
            for minutes in interval
        ],
    ),
    "audit_routings": make_case(
        [
            ("F1", "early", 1, "lands_after_cutoff", -60),
            ("F1", "tight", 1, "too_tight", 44 * 60),
            ("F1", "unknown", 1, "unscheduled_flight", None),
        ],
        bag_assignments=[
            assignment(f, "F1", f) for f in ("early", "tight", "fine", "unknown")
        ],
        flight_schedules=[
            schedule(flight_id, dep_minutes, airport_origin="BBB")
            for flight_id, dep_minutes in {
                "F1": 0,
                "early": 104,
                "tight": 149,
                "fine": 150,
            }.items()
        ],
    ),
    "unscreened_loads": make_case(
        [
            ("B2", "F1", at(10), "open_alarm", at(2)),
            ("B3", "F1", at(10), "not_screened", None),
        ],
        bag_scans=[
            *(scan(V.LOADED, 10, bag_id=bag_id) for bag_id in ("B1", "B2", "B3")),
            *(scan(V.SCREENED_ALARM, 2, bag_id=bag_id) for bag_id in ("B1", "B2")),
            *(
                scan(V.SCREENED_CLEARED, t, bag_id=f"B{n}")
                for n, t in enumerate([3, 1, 11], 1)
            ),
        ],
    ),
    "journey_transitions": make_case(
        [
            (V.AT_RISK, V.DELAYED, 1, 1, 45 * 60, 1),
            ("ON_FLIGHT", V.AT_RISK, 1, 1, 35 * 60, 1),
        ],
        bag_scans=[scan(V.LOADED, -100)],
        bag_assignments=[assignment("B1", "F1", "F2")],
        flight_schedules=[schedule("F2", bag_cutoff_time=at(-20))],
    ),
    "write_back_expected_bags": make_case(
        [
            (
                "F1",
                3,
                NOON,
                "AAA",
                "BBB",
                at(40),
                at(100),
                at(-5),
                2,
                0,
                True,
                1,
                V.CRITICAL,
            ),
            (
                "F2",
                2,
                at(-10_000),
                "AAA",
                "BBB",
                at(50),
                at(110),
                at(5),
                1,
                1,
                False,
                0,
                V.WARN,
            ),
        ],
        flight_schedules=[
            schedule("F1", 40, version_id=1, expected_bags=0),
            schedule("F2", 50, version_id=2),
        ],
        bag_assignments=[assignment("B1", "F1", "F2"), assignment("B2", "F1")],
        bag_scans=[scan(V.LOADED, -10)],
    ),
    "topic_schema_drift": make_case(
        [
            ("alerts", field_name, json_type, is_declared, count, count / 2, NOON, NOON)
            for field_name, json_type, is_declared, count in [
                ("Severity", "array", False, 1),
                ("flight_id", "null", True, 1),
                ("flight_id", "string", True, 1),
                ("missing", "number", True, 1),
                ("missing", "string", True, 1),
                ("severity", "absent", True, 1),
                ("severity", "object", True, 1),
                ("window_end", "absent", True, 2),
                ("window_start", "absent", True, 2),
            ]
        ],
        changelog_messages=[
            make_message(payload, "alerts")
            for payload in [
                r'{"flight_id": "a \" {", "missing": "3", "Severity": [{"a": 1, "a": 2}]}',
                '{"missing": true,\n "missing": -1e999, "flight_id": null, "severity": {}}',
                '{"missing": 1} and more',
                "[{}]",
                "null",
                None,
            ]
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_plan_output_matches_hand_computed_rows(side_by_side, spark, tmp_path, name):
    def check_case(name):
        expected, inputs = CASES[name]
        data_dir = write_tables(tmp_path / name, **inputs)
        assert (
            collect_sorted_tuples(
                CATALOG[name](spark, data_dir, **inputs.get("options", {}))
            )
            == expected
        )

    side_by_side(check_case)
