"""Generators for small random tables with the dirty data and edge cases that inputs may contain.

All data is synthetic, including the malformed JSON. IDs are drawn from small pools and timestamps
from a coarse grid with microsecond-precision jitter, so ties and exact boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from holdall import vocabulary as V
from tests.rows import NOON

AIRPORTS = ["AAA", "BBB", "CCC", "DDD", "aaa"]
FLIGHTS = [f"XX{n}|2026-03-10|AAA->BBB" for n in range(20)] + [
    "BELT",
    "X|Y",
    "X|Y|A->B->C|Z",
    "é",
]
BAGS = [f"B{n}" for n in range(40)] + [" B1", "b1", "\U0001f9f3", "\uffff"]
ITINERARIES = [f"I{n}" for n in range(25)]
CUSTOMERS = ["C1", "C2", "C3", "c1", "123"]
OTHER_EVENT_TYPES = [V.TRANSFER_IN, V.REASSOCIATED, "offloaded", "TagReprinted"]
STATES = [*V.DISRUPTED_STATES, "ON_TIME", "exception"]
SPECIAL_CHARS_REMARK = 'line one\nsaid "café" \\ \u2028 \U0001f9f3\r\n'
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "42",
    '"text"',
    "offline",
    "{'bag_id': 'B1'}",
    "[{}]",
]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2026",
    "12:00:00",
    "2026-03-10",
    "2026-02-30T00:00:00Z",
    1773144000,
]


class _DirtyDataGenerator(random.Random):
    def dirty(self, value, replacement=""):
        draw = self.random()
        return None if draw < 0.04 else replacement if draw < 0.07 else value

    def text(self, pool):
        return self.dirty(self.choice(pool))

    def nudged(self, timestamp: datetime) -> datetime:
        jitter_micros = self.choice(
            [0] * 8 + [1, -1, 1_000, 999_999, 10_000_000, 120_000_000]
        )
        return timestamp + timedelta(microseconds=jitter_micros)

    def time(self, start_minutes: int = -300, end_minutes: int = 10) -> datetime:
        days_ago = self.choice([0] * 12 + [2, 7])
        return self.nudged(
            NOON
            + timedelta(
                -days_ago, minutes=self.randrange(start_minutes, end_minutes, 5)
            )
        )

    def time_text(self, timestamp: datetime) -> str:
        tz = self.choice(
            [None, *(timezone(timedelta(hours=hours)) for hours in (0, 8, -3.5))]
        )
        local_time = timestamp.replace(tzinfo=UTC).astimezone(tz) if tz else timestamp
        return local_time.isoformat(self.choice("T ")).replace(
            "+00:00", self.choice(["Z", "+00:00"])
        )

    def json_text(self, record: dict) -> str:
        fields = {"unknown": {"bag_id": [1, "two"]}}
        for name, value in record.items():
            if isinstance(value, datetime):
                value = (
                    self.choice(INVALID_TIMESTAMPS)
                    if self.random() < 0.04
                    else self.time_text(value)
                )
            elif isinstance(value, (int, float)) and self.random() < 0.05:
                value = self.choice(["unknown", "3", "NaN", True, [1]])
            elif isinstance(value, str) and self.random() < 0.02:
                value = self.choice([7, False, {"a": "b"}])
            if self.random() > 0.02:
                fields[name] = value
        text = json.dumps(
            fields, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            text[: self.randrange(len(text))],
            text + " x",
            text + text,
            *NON_OBJECT_PAYLOADS,
        ]
        return self.choice(malformed) if self.random() < 0.1 else text


def tables(seed: int) -> dict[str, list[dict]]:
    rng = _DirtyDataGenerator(seed)
    schedules = _add_version_fields(
        rng, [_generate_schedule(rng) for _ in range(45)] * 2
    )
    assignments = _add_version_fields(
        rng, [_generate_assignment(rng) for _ in range(110)]
    )
    scans = _scans(rng, assignments)
    plan_records = [("schedule", row["flight_id"], row) for row in schedules]
    plan_records += [("assignment", row["bag_id"], row) for row in assignments]
    return {
        "bag_scans": scans,
        "flight_schedules": schedules,
        "bag_assignments": assignments,
        "scan_messages": _generate_messages(
            rng, [("scans", None, row) for row in scans[:500]]
        ),
        "plan_messages": _generate_messages(rng, plan_records),
        "changelog_messages": _generate_messages(
            rng, [c for r in scans[:120] for c in _generate_changelog_records(rng, r)]
        ),
        "departure_feed": [_generate_page(rng, page_id) for page_id in range(25)],
        "destinations": [
            {
                "airport": "AAA",
                "long_haul": True,
                "medium_haul": True,
                "block_minutes": None,
            },
            {
                "airport": "BBB",
                "long_haul": False,
                "medium_haul": True,
                "block_minutes": None,
            },
            {
                "airport": "CCC",
                "long_haul": False,
                "medium_haul": False,
                "block_minutes": 95,
            },
        ],
        "aircraft_types": [{"aircraft_code": "T1", "seats": 120}],
    }


def _add_version_fields(rng: _DirtyDataGenerator, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-50_000, 50_000), len(rows))
    return [
        {**row, "version_id": i, "published_at": rng.time(-600)}
        for i, row in zip(ids, rows)
    ]


def _generate_schedule(rng: _DirtyDataGenerator) -> dict:
    departure = rng.time(-500, 500) if rng.random() < 0.6 else rng.time(30, 100)
    return {
        "flight_id": rng.text(FLIGHTS),
        "airport_origin": rng.text(AIRPORTS[:3]),
        "airport_dest": rng.text(AIRPORTS[:4]),
        "dep_time": rng.dirty(departure, None),
        "arr_time": rng.dirty(
            departure + timedelta(minutes=rng.choice([-45, 30, 60, 90])), None
        ),
        "bag_cutoff_time": rng.dirty(departure - timedelta(minutes=45), None),
        "expected_bags": rng.dirty(rng.choice([-1, 2, 4, 6, 8, 20]), 0),
    }


def _generate_assignment(rng: _DirtyDataGenerator) -> dict:
    legs = [
        {
            "leg_index": rng.dirty(index, rng.choice([-1, 0, 1])),
            "flight_id": rng.text(FLIGHTS),
            "origin": rng.text(AIRPORTS),
            "dest": rng.text(AIRPORTS),
        }
        for index in range(rng.randint(1, 4))
    ]
    return {
        "bag_id": rng.text(BAGS),
        "itinerary_id": rng.text(ITINERARIES),
        "customer_id": rng.text(CUSTOMERS),
        "bags_in_itinerary": rng.dirty(2, 0),
        "legs": rng.dirty(
            rng.choice([legs] * 5 + [legs[::-1], legs * 2, [None, *legs]]), []
        ),
    }


def _scans(rng: _DirtyDataGenerator, assignments: list[dict]) -> list[dict]:
    rows = []
    for assignment in assignments:
        legs = [leg for leg in assignment["legs"] or [] if leg]
        journey = [(leg, event_type) for leg in legs for event_type in V.STAGES]
        event_time = rng.time()
        for leg, event_type in journey[: rng.randint(0, 14)]:
            event_time = rng.nudged(
                event_time + timedelta(minutes=rng.choice([-5, 0, 1, 2, 10, 30, 35]))
            )
            event_type = rng.choices(
                [event_type, rng.choice(OTHER_EVENT_TYPES), V.SCREENED_ALARM],
                [84, 15, 1],
            )[0]
            rows.append(
                _generate_scan(
                    rng, f"e{len(rows)}", assignment, leg, event_type, event_time
                )
            )
    for row in rng.sample(rows, len(rows) // 8):
        for hours in rng.sample([1, 24, 48, 49, 96, 98], rng.randint(1, 3)):
            overrides = rng.choice(
                [{}, {}, {"bag_id": rng.text(BAGS)}, {"event_type": V.LOADED}]
            )
            redelivery_time = row["ingest_time"] + timedelta(hours=hours)
            rows.append({**row, **overrides, "ingest_time": redelivery_time})
    rows += rng.sample(rows, len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _generate_scan(
    rng: _DirtyDataGenerator,
    event_id: str,
    assignment: dict,
    leg: dict,
    event_type: str,
    event_time: datetime,
) -> dict:
    attributes = {
        "container_id": rng.text(["K1", "K2"]),
        "belt": "4",
        "remark": SPECIAL_CHARS_REMARK,
    }
    ingest_delay = timedelta(
        seconds=rng.choice([-30, 0, 0, 5, 60, 110, 120, 121, 600, 7200])
    )
    return {
        "event_id": event_id,
        "bag_id": rng.dirty(assignment["bag_id"]),
        "itinerary_id": rng.dirty(assignment["itinerary_id"]),
        "customer_id": rng.dirty(assignment["customer_id"]),
        "flight_id": rng.dirty(leg["flight_id"]),
        "leg_index": rng.dirty(leg["leg_index"], rng.choice([-1, -1, 0, 2**31 - 1])),
        "airport": rng.dirty(leg["origin"]),
        "event_type": rng.dirty(event_type),
        "event_time": rng.dirty(
            event_time, rng.choice([datetime(1970, 1, 1), datetime(1969, 12, 31)])
        ),
        "ingest_time": event_time + ingest_delay,
        "scan_point_id": rng.text(["P1", "P2", "P3"]),
        "reader_type": rng.text(["RFID", "Barcode"]),
        "confidence": rng.dirty(rng.choice([0.9995, 0.9325, 1.0, 1.5, -0.1]), 0.0),
        "attributes": rng.dirty(dict(rng.sample(sorted(attributes.items()), 2)), {}),
    }


def _generate_changelog_records(rng: _DirtyDataGenerator, scan: dict) -> list[tuple]:
    window = {
        "flight_id": scan["flight_id"],
        "window_start": scan["event_time"],
        "window_end": rng.dirty(scan["ingest_time"], None),
        "missing": rng.dirty(rng.randint(-2, 5), 0),
        "severity": rng.text([V.WARN, V.CRITICAL, "critical"]),
    }
    metrics = {
        "events": rng.dirty(rng.randint(-1, 3), 0),
        "loaded": rng.dirty(rng.randint(-1, 4), 0),
        "freshness_sec": rng.dirty(rng.choice([-3.5, 0.75, 17, 121.5]), 0),
    }
    status = {
        "itinerary_id": scan["itinerary_id"],
        "journey_state": rng.text(STATES),
        "last_event_type": scan["event_type"],
        "last_airport": scan["airport"],
        "last_event_time": scan["event_time"],
        "updated_at": scan["ingest_time"],
    }

    def make_keyed_record(topic: str, key_field: str, record: dict) -> tuple:
        return (
            topic,
            rng.dirty(json.dumps({key_field: record[key_field]}), record[key_field]),
            record,
        )

    return [
        make_keyed_record("bag_latest", "bag_id", {**scan, "confidence": None}),
        make_keyed_record("flight_kpis", "flight_id", {**window, **metrics}),
        make_keyed_record("alerts", "flight_id", window),
        make_keyed_record("notifications", "itinerary_id", status),
    ]


def _generate_messages(rng: _DirtyDataGenerator, records: list[tuple]) -> list[dict]:
    ids = rng.sample(range(10 * len(records)), len(records))
    return [
        {
            "message_id": message_id,
            "received_at": rng.time(),
            "topic": topic,
            "message_key": key,
            "message_value": None if rng.random() < 0.1 else rng.json_text(record),
        }
        for message_id, (topic, key, record) in zip(ids, records)
    ]


def _generate_page(rng: _DirtyDataGenerator, page_id: int) -> dict:
    def nest_value(path: str, value: object) -> object:
        for name in reversed(path.split(".")):
            value = (
                {name: value} if rng.random() > 0.03 else rng.choice([None, {}, "text"])
            )
        return value

    def generate_item() -> object:
        departure = 1_772_900_000 + rng.randrange(0, 4 * 86_400, 3_200)
        info = {"terminal": rng.text(["1"]), "gate": rng.text(["B3"])}
        times = {
            "departure": rng.dirty(departure, 0),
            "arrival": rng.choice([0, departure + 60]),
        }
        flight = {
            "identification": nest_value("number.default", rng.text(["XX1", "XX2"])),
            "airline": nest_value("code.iata", rng.text(["QQ"])),
            "aircraft": nest_value("model.code", rng.text(["T1", "t1"])),
            "airport": {
                "origin": nest_value("info", info),
                "destination": nest_value("code.iata", rng.text(AIRPORTS)),
            },
            "time": nest_value("scheduled", times),
        }
        return rng.dirty({"flight": flight}, 5)

    text = json.dumps([generate_item() for _ in range(rng.randint(0, 8))])
    malformed = rng.choice(
        [None, "", text[:-1], text + "]", '{"error": "busy"}', "null"]
    )
    return {
        "page_id": page_id,
        "fetched_at": NOON,
        "airport": rng.choice(AIRPORTS),
        "page_json": malformed if rng.random() < 0.25 else text,
    }
