"""Tests for filtered dashboard queries and the business rules of their source tables."""

import pytest

from holdall.dashboards import Dashboards
from holdall.operators import kpis, latest
from tests.comparing import collect_records, collect_sorted_tuples
from tests.rows import NOON, at, scan, scans


def collect_tuples(result) -> list[tuple]:
    return [tuple(row.values()) for row in collect_records(result)]


@pytest.fixture(scope="module")
def boards(spark):
    def make_flight_scans(flight_id: str, **bag_counts_by_type: int) -> list[dict]:
        event_types = [
            event_type
            for event_type, n_bags in bag_counts_by_type.items()
            for _ in range(n_bags)
        ]
        ids = {"flight_id": flight_id, "customer_id": "", "itinerary_id": None}
        return [
            scan(event_type, -60, bag_id=f"{flight_id}-{n}", **ids)
            for n, event_type in enumerate(event_types)
        ]

    rows = [
        *make_flight_scans("SIXTEEN", LoadedOnAircraft=1, Inducted=15),
        *make_flight_scans("TEN", LoadedOnAircraft=9, Offloaded=1),
        *make_flight_scans("LANDED", CarouselArrived=1, Offloaded=1),
        scan(
            "LoadedOnAircraft",
            -8 * 24 * 60,
            bag_id="B0",
            flight_id="OLD",
            customer_id="C0",
        ),
        scan("CheckedIn", -30, confidence=0.9325, attributes={"terminal": "2"}),
        scan("MakeupArrived", -20, attributes={"container_id": "K1"}),
        scan("TransferIn", -1, bag_id="B2", flight_id="F2", itinerary_id="I2"),
        scan(
            "Inducted",
            -5,
            bag_id="B3",
            customer_id="C3",
            itinerary_id="",
            ingest_time=at(-1),
        ),
    ]
    return Dashboards.from_scans(scans(spark, *rows))


def test_filter_options(boards):
    assert collect_tuples(boards.bag_ids())[:2] == [("B0",), ("B1",)]
    assert [
        f for (f,) in collect_tuples(boards.flight_ids())
    ] == "F1 F2 LANDED OLD SIXTEEN TEN".split()
    assert collect_tuples(boards.passenger_ids()) == [("C0",), ("C1",), ("C3",)]
    assert collect_tuples(boards.passenger("C1").flights()) == [("F1",), ("F2",)]


def test_bag_panels(boards):
    assert collect_tuples(boards.bag_state("B1")) == [
        (
            "B1",
            "I1",
            "F1",
            "AAA",
            "MakeupArrived",
            at(-20),
            at(-20, 5),
            [("container_id", "K1")],
        )
    ]
    assert collect_tuples(boards.bag_itinerary("B2")) == [
        ("I2", "AT_RISK_FOR_CONNECTION", "TransferIn", at(-1), "AAA", "transfer_in")
    ]
    assert collect_tuples(boards.bag_history("B1")) == [
        (
            "2026-03-10 11:30:00",
            "CheckedIn",
            "AAA",
            "F1",
            0,
            "",
            0.932,
            "",
            "",
            "",
            "2",
        ),
        (
            "2026-03-10 11:40:00",
            "MakeupArrived",
            "AAA",
            "F1",
            0,
            "",
            0.0,
            "K1",
            "",
            "",
            "",
        ),
    ]


def test_flight_panels(boards):
    flight = boards.flight("SIXTEEN")
    assert collect_tuples(flight.total_bags()) == [(16,)]
    assert collect_tuples(flight.on_plane_pct()) == [(6.2,)]
    assert collect_tuples(flight.carousel_pct()) == [(0.0,)]
    assert collect_tuples(flight.stage_mix()) == [(0, 15, 1, 0, 0)]
    assert collect_tuples(flight.stage_totals()) == [
        ("in_transit", 15),
        ("on_plane", 1),
    ]
    assert [row[0] for row in collect_tuples(flight.latest_bags(2))] == [
        "SIXTEEN-0",
        "SIXTEEN-1",
    ]
    assert collect_tuples(flight.scans_per_minute(at(-60), NOON)) == [(at(-60), 16)]


def test_unknown_flight_returns_zero_counts_and_null_percentage(boards):
    flight = boards.flight("' OR 1=1 --")
    assert collect_tuples(flight.total_bags()) == [(0,)]
    assert collect_tuples(flight.on_plane_pct()) == [(None,)]
    assert collect_tuples(flight.stage_mix()) == [(0, 0, 0, 0, 0)]
    assert collect_tuples(flight.stage_totals()) == []


def test_passenger_panels_with_and_without_flight_filter(boards):
    all_flights = boards.passenger("C1")
    single_flight = boards.passenger("C1", "F1")
    assert collect_tuples(all_flights.stage_mix()) == [(0, 1, 0, 0, 1)]
    assert [row[0] for row in collect_tuples(all_flights.itineraries())] == ["I2", "I1"]
    assert [row[0] for row in collect_tuples(single_flight.itineraries())] == ["I1"]
    assert collect_tuples(single_flight.latest_bags()) == [
        ("B1", "F1", "in_transit", "AAA", "MakeupArrived", at(-20))
    ]
    assert collect_tuples(single_flight.scans_per_minute(at(-25), NOON)) == [
        (at(-20), 1)
    ]


def test_fleet_lists_overlap_and_ninety_percent_loaded_meets_target(boards):
    assert collect_tuples(boards.fleet_headline(NOON)) == [(5, 1, 1)]
    pre_departure_ids = [
        row[0] for row in collect_tuples(boards.fleet_pre_departure(NOON))
    ]
    assert pre_departure_ids == ["F1", "F2", "SIXTEEN", "TEN"]
    assert collect_tuples(boards.fleet_in_flight(NOON)) == [
        ("SIXTEEN", 16, 1, 6.2),
        ("TEN", 10, 9, 90.0),
    ]
    assert collect_tuples(boards.fleet_arrived(NOON)) == [("LANDED", 2, 1, 50.0, 0)]


def test_operations_panels(boards):
    assert collect_tuples(boards.windows_by_missing())[0] == (
        "SIXTEEN",
        at(-60),
        1 / 16,
        15,
        10,
    )
    assert collect_tuples(boards.latest_bags(1)) == [
        ("B2", "F2", "AAA", "TransferIn", at(-1))
    ]
    assert [row[0] for row in collect_tuples(boards.itineraries_at_risk())] == [
        "I2",
        "I1",
    ]
    window_bounds = (
        '"window_start":"2026-03-10 11:59:00","window_end":"2026-03-10 11:59:10"'
    )
    payload = f'{{"missing":1,{window_bounds}}}'
    assert collect_tuples(boards.alert_log())[0] == (
        "2026-03-10 11:59:10",
        "F1",
        "CRITICAL",
        payload,
    )


@pytest.mark.parametrize(
    ("clock", "expected"),
    [
        (at(-1), (0, 0, 0)),
        (at(-1, 10), (1, 1, 250)),
        (at(1, 9), (1, 1, 250)),
        (at(1, 10), (0, 0, 0)),
    ],
)
def test_monitor_lookback_is_under_two_minutes(boards, clock, expected):
    monitors = boards.monitor_critical, boards.monitor_warn, boards.monitor_freshness
    assert (
        tuple(collect_tuples(monitor(clock))[0][0] for monitor in monitors) == expected
    )


def test_latest_scan_is_selected_by_event_time_then_ingest_time_then_id(spark):
    scans_df = scans(
        spark,
        scan("wins", 1, bag_id="time"),
        scan("loses", 0, bag_id="time", ingest_time=at(9)),
        scan("wins", 0, bag_id="arrival", ingest_time=at(9)),
        scan("loses", 0, bag_id="arrival"),
        scan("wins", 0, bag_id="id", event_id="b"),
        scan("loses", 0, bag_id="id", event_id="a"),
    )
    assert (
        collect_sorted_tuples(latest.bag_latest(scans_df), "event_type")
        == [("wins",)] * 3
    )


def test_window_is_critical_only_when_stale_with_non_load_scans(spark):
    def make_scan_ingested_at_noon(
        event_type: str, age_seconds: float, flight_id: str
    ) -> dict:
        return scan(
            event_type,
            flight_id=flight_id,
            event_time=at(0, 10 - age_seconds),
            ingest_time=NOON,
        )

    scans_df = scans(
        spark,
        make_scan_ingested_at_noon("Inducted", 120.999, "a"),
        make_scan_ingested_at_noon(None, 121, "b"),
        make_scan_ingested_at_noon("LoadedOnAircraft", 500, "c"),
        make_scan_ingested_at_noon("Inducted", -20.5, "d"),
    )
    kpis_df = kpis.flight_kpis(scans_df)
    assert collect_sorted_tuples(
        kpis_df, "flight_id", "window_start", "freshness_sec", "severity"
    ) == [
        ("a", NOON, 120, "WARN"),
        ("b", NOON, 121, "CRITICAL"),
        ("c", NOON, 500, "OK"),
        ("d", NOON, -20, "WARN"),
    ]


def test_alert_episode_spans_gaps_of_exactly_two_minutes(spark):
    scans_df = scans(
        spark, scan("Inducted", 0), scan("Inducted", 2), scan("Inducted", 4.2)
    )
    episodes_df = kpis.alert_episodes(kpis.flight_kpis(scans_df))
    assert collect_sorted_tuples(episodes_df, "episode_start", "alerts") == [
        (NOON, 2),
        (at(4, 10), 1),
    ]
