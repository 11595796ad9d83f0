"""Boundary tests for stage transitions, connection rules and cutoff rules."""

from holdall import vocabulary as V
from holdall.operators import audits, funnel, journeys, network, progress, routing
from tests.comparing import collect_sorted_tuples
from tests.rows import (
    NOON,
    assignment,
    assignments,
    at,
    scan,
    scans,
    schedule,
    schedules,
)

TWO_LEG_JOURNEY = [
    (0, V.CHECKED_IN, "CHECKED_IN"),
    (0, V.INDUCTED, "IN_ORIGIN_PROCESSING"),
    (0, V.LOADED, "ON_FLIGHT"),
    (1, V.TRANSFER_IN, "ARRIVED_AT_HUB"),
    (0, V.OFFLOADED, "IN_TRANSFER_PROCESSING"),
    (1, V.MAKEUP_ARRIVED, "IN_TRANSFER_PROCESSING"),
    (1, V.LOADED, "LOADED_ON_NEXT_FLIGHT"),
    (1, V.OFFLOADED, "ARRIVED_AT_DESTINATION"),
    (1, V.CAROUSEL_ARRIVED, "ON_CAROUSEL"),
    (0, V.INDUCTED, "ON_CAROUSEL"),
    (0, V.SCREENED_ALARM, "EXCEPTION"),
]


def test_latest_scan_from_earlier_stage_does_not_regress_stage(spark):
    scans_df = scans(
        spark, scan(V.CHECKED_IN, 0), scan(V.LOADED, 1), scan(V.INDUCTED, 2)
    )
    assert collect_sorted_tuples(
        progress.stage_progress(scans_df), "stage", "stages_skipped"
    ) == [("LOADED", 2)]
    transitions = collect_sorted_tuples(
        progress.stage_changes(scans_df), "from_stage", "to_stage"
    )
    assert transitions == [(None, "CHECKED_IN"), ("CHECKED_IN", "LOADED")]
    out_of_sequence = collect_sorted_tuples(progress.latest_behind_stage(scans_df))
    assert out_of_sequence == [("B1", 0, V.INDUCTED, at(2), 0, V.LOADED, at(1))]


def test_journey_state_after_each_scan_of_two_leg_journey(spark):
    case_ids = [f"after-{step:02}" for step in range(len(TWO_LEG_JOURNEY))]
    rows = [
        scan(event_type, minute, bag_id=case_id, leg_index=leg)
        for step, case_id in enumerate(case_ids)
        for minute, (leg, event_type, _) in enumerate(TWO_LEG_JOURNEY[: step + 1])
    ]
    states_df = journeys.journey_states(
        journeys.bag_facts(scans(spark, *rows)),
        assignments(
            spark,
            *(
                assignment(case_id, "F1", "F2", itinerary_id=case_id)
                for case_id in case_ids
            ),
        ),
        schedules(spark, schedule("F2", departs=600)),
        NOON,
    )
    expected = [
        (case_id, state) for case_id, (_, _, state) in zip(case_ids, TWO_LEG_JOURNEY)
    ]
    assert collect_sorted_tuples(states_df, "itinerary_id", "journey_state") == expected


def test_connection_risk_boundary_conditions(spark):
    cases = {
        "45 minutes left": (at(45), V.INDUCTED, "ON_TRACK"),
        "just under 45": (at(45, -1), V.INDUCTED, V.AT_RISK),
        "at the cutoff": (NOON, V.INDUCTED, V.AT_RISK),
        "packed in time": (NOON, V.MAKEUP_ARRIVED, "ON_TRACK"),
        "past the cutoff": (at(0, -1), V.MAKEUP_ARRIVED, V.DELAYED),
        "no cutoff": (None, V.INDUCTED, "UNKNOWN"),
        "aboard": (at(-60), V.LOADED, None),
    }
    rows = [
        scan(event_type, bag_id=name, leg_index=1)
        for name, (_, event_type, _) in cases.items()
    ]
    risks_df = journeys.connection_risk(
        progress.bag_positions(scans(spark, *rows)),
        assignments(spark, *(assignment(name, "F1", name) for name in cases)),
        schedules(
            spark,
            *(
                schedule(name, bag_cutoff_time=cutoff)
                for name, (cutoff, _, _) in cases.items()
            ),
        ),
        NOON,
    )
    expected = {name: risk for name, (_, _, risk) in cases.items() if risk}
    assert dict(collect_sorted_tuples(risks_df, "bag_id", "risk")) == expected


def test_cutoff_alert_boundary_conditions(spark):
    cases = {
        "20 minutes left": (at(20), 20, 0, []),
        "at the cutoff": (NOON, 20, 18, ["LOW_LOAD_RATE"]),
        "95 percent aboard": (at(-1), 20, 19, ["MISSED_CUTOFF"]),
        "never scanned": (at(-1), 20, 0, ["LOW_LOAD_RATE", "MISSED_CUTOFF"]),
        "all aboard": (at(-1), 2, 2, []),
        "nothing expected": (at(-1), 0, 0, []),
    }
    flights, load_scans = [], []
    for name, (cutoff, expected_bags, loaded_bags, _) in cases.items():
        flights.append(
            schedule(name, bag_cutoff_time=cutoff, expected_bags=expected_bags)
        )
        load_scans += [
            scan(V.LOADED, flight_id=name, bag_id=f"B{n}") for n in range(loaded_bags)
        ] * 2
    status_df = funnel.with_loaded_count(
        schedules(spark, *flights), scans(spark, *load_scans)
    )
    alerts = collect_sorted_tuples(
        funnel.cutoff_alerts(status_df, NOON), "flight_id", "rule_id"
    )
    assert alerts == sorted(
        (name, rule) for name, case in cases.items() for rule in case[3]
    )


def test_fully_scanned_journey_passes_completeness_audit(spark):
    rows = [
        scan(event_type, leg_index=leg) for leg in (0, 1) for event_type in V.STAGES
    ]
    assignments_df = assignments(spark, assignment("B1", "F1", "F2"))
    assert (
        collect_sorted_tuples(
            audits.scan_completeness(scans(spark, *rows), assignments_df)
        )
        == []
    )
    missing_scans = collect_sorted_tuples(
        audits.scan_completeness(scans(spark, *rows[:-2]), assignments_df)
    )
    assert missing_scans == [("B1", 1, "Offloaded,CarouselArrived", 2)]


def test_misload_is_reported_despite_later_reroute(spark):
    initial_assignment = assignment("B1", "F2")
    assignments_df = assignments(
        spark, initial_assignment, assignment("B1", "F1", published_at=at(0, 1))
    )
    misloaded_df = audits.find_misloaded_bags(
        scans(spark, scan(V.LOADED, 0), scan(V.LOADED, 5)), assignments_df
    )
    assert collect_sorted_tuples(misloaded_df) == [
        ("B1", "F1", NOON, "wrong_flight", initial_assignment["version_id"])
    ]


def test_airport_falls_back_to_upcoming_flights_only_when_none_are_active(spark):
    schedules_df = schedules(
        spark,
        *(schedule(f"busy{m}", m) for m in (-61, -60, 180, 181)),
        *(
            schedule(f"quiet{m}", m, airport_origin="QQQ")
            for m in (-61, 181, 182, 183, 184)
        ),
    )
    assert collect_sorted_tuples(
        routing.active_flights(schedules_df, NOON, limit=3), "flight_id", "is_fallback"
    ) == [
        ("busy-60", False),
        ("busy180", False),
        ("quiet181", True),
        ("quiet182", True),
        ("quiet183", True),
    ]


def test_hold_propagates_through_connections_until_absorbed_by_slack(spark):
    flights = [
        schedule("A", 0),
        schedule("B", 120),
        schedule("C", 280),
        schedule("D", 600),
    ]
    holds_df = network.connection_holds(
        assignments(spark, assignment("B1", *"ABC"), assignment("B2", *"CDA")),
        schedules(spark, *flights),
    )
    assert collect_sorted_tuples(holds_df) == [
        ("A", 0, None, 0),
        ("B", 30 * 60, "A", 1),
        ("C", 20 * 60, "B", 2),
        ("D", 0, None, 0),
    ]


def test_reroute_prefers_earliest_arrival_then_fewest_flights(spark):
    def make_flight(route: str, dep_minutes: int, arr_minutes: int) -> dict:
        origin, dest = route
        airports = {"airport_origin": origin, "airport_dest": dest}
        return schedule(f"{route}{dep_minutes}", dep_minutes, arr_minutes, **airports)

    def make_stranded_assignment(dest: str) -> dict:
        leg = {"leg_index": 0, "flight_id": "AZ-1", "origin": "A", "dest": dest}
        return assignment(f"to {dest}", legs=[leg])

    schedules_df = schedules(
        spark,
        make_flight("AZ", -1, 60),
        make_flight("AB", 88, 95),
        make_flight("AB", 89, 100),
        make_flight("BC", 190, 200),
        make_flight("CD", 290, 300),
        make_flight("AD", 100, 301),
        make_flight("DE", 390, 400),
        make_flight("BE", 200, 400),
        make_flight("EA", 490, 500),
    )
    assignments_df = assignments(spark, *map(make_stranded_assignment, "ABDEZ"))
    stranded_df = network.stranded_bags(
        scans(spark), assignments_df, schedules_df, NOON
    )
    rerouted_df = network.earliest_arrivals(stranded_df, schedules_df)
    assert collect_sorted_tuples(
        rerouted_df, "final_dest", "earliest_arrival", "flights_needed"
    ) == [
        ("A", at(500), 3),
        ("B", at(100), 1),
        ("D", at(300), 3),
        ("E", at(400), 2),
        ("Z", None, None),
    ]
