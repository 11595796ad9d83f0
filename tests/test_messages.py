"""Tests for message decoding and encoding. The malformed messages are synthetic."""

import json

from holdall.sources import messages, schemas
from holdall.sources.decoding import decode
from tests.comparing import collect_records, collect_sorted_tuples
from tests.rows import as_json, at, create_df, make_message, scan, scans


def decoded(spark, schema, *payloads):
    raw_df = create_df(
        spark, "scan_messages", [make_message(payload) for payload in payloads]
    )
    return collect_records(decode(raw_df, schema).orderBy("message_id"))


def test_decode_accepts_only_a_single_complete_json_object(spark):
    payload = '{"bag_id": "B1", "legs": [{"leg_index": 0}]}'
    invalid = [payload[:end] for end in range(len(payload))]
    invalid += [
        payload + suffix for suffix in (" x", "}", "]", ",", payload, ', "end": true')
    ]
    invalid += [payload + '],"end":true} junk', payload + '],"end":0}']
    invalid += [
        None,
        "null",
        "7",
        f"[{payload}]",
        "{'bag_id': 'B1'}",
        '{"bag_id": "B1", "n": NaN}',
    ]
    invalid += ['{"legs": [oops], "bag_id": "B1"}', '{"bag_id": "B1",}']
    valid = [payload, f"\n {payload} \n", "{}", '{"legs": "none"}']

    rows = decoded(spark, schemas.ASSIGNMENT_SCHEMA, *invalid, *valid)

    assert [row["is_object"] for row in rows] == [False] * len(invalid) + [True] * len(
        valid
    )
    assert all(row["bag_id"] is None for row in rows if not row["is_object"])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        ({"bag_id": 123, "leg_index": 1}, (None, 1, None, False)),
        ({"bag_id": "123", "leg_index": 2.0, "confidence": 1}, ("123", 2, 1.0, False)),
        (
            {"bag_id": {"a": 1}, "leg_index": None, "confidence": None},
            (None, None, None, False),
        ),
        ({"leg_index": "1", "bag_id": "true"}, ("true", None, None, True)),
        (
            {"leg_index": [1, {"bag_id": "inner"}], "bag_id": "B"},
            ("B", None, None, True),
        ),
        ({"confidence": "NaN", "bag_id": "B"}, ("B", None, None, True)),
        ({"leg_index": 2**40, "bag_id": "B"}, ("B", None, None, False)),
        (
            {"attributes": "none", "leg_index": None, "bag_id": "B"},
            ("B", None, None, False),
        ),
        ({"event_time": 1773144000, "bag_id": "B"}, ("B", None, None, True)),
    ]
    rows = decoded(spark, schemas.SCAN_SCHEMA, *(payload for payload, _ in cases))
    actual = [
        (r["bag_id"], r["leg_index"], r["confidence"], r["has_bad_field"]) for r in rows
    ]
    assert actual == [expected for _, expected in cases]


def test_type_mismatch_in_one_leg_does_not_affect_other_legs(spark):
    legs = [
        {"leg_index": "one", "flight_id": "F1"},
        {"leg_index": 1, "flight_id": 5, "dest": "9"},
    ]
    (row,) = decoded(spark, schemas.ASSIGNMENT_SCHEMA, {"legs": legs, "bag_id": "B1"})
    assert row["bag_id"] == "B1"
    assert [tuple(leg.values()) for leg in row["legs"]] == [
        (None, "F1", None, None),
        (1, None, None, "9"),
    ]


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = {
        "broken_json": as_json(scan("Inducted"))[:-1],
        "bad_field": scan("Inducted", bag_id="", ingest_time="soon"),
        "empty_id": scan("Inducted", bag_id="", event_time=None),
        "bad_time": scan("Inducted", event_time="1970-01-01T00:00:00Z"),
        None: scan("Inducted", ingest_time=None, surplus=[1]),
    }
    raw_df = create_df(
        spark, "scan_messages", [make_message(payload) for payload in cases.values()]
    )
    validated_df = messages.validate(raw_df, schemas.SCAN_FORMAT).orderBy("message_id")
    assert [row["reason"] for row in collect_records(validated_df)] == list(cases)


def test_valid_message_is_parsed_once_despite_downstream_filters(spark, sample_dir):
    raw_df = spark.read.parquet(f"{sample_dir}/scan_messages.parquet")
    filtered_df = messages.decode_scans(raw_df).filter(
        "bag_id <> '' AND flight_id <> ''"
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"body":[') == 1


def test_scan_encode_decode_round_trip(spark):
    attributes = {"remark": 'a "quoted"\nline \\ with é and \U0001f9f3', "gate": None}
    original_df = scans(
        spark,
        scan(
            "Inducted",
            event_time=at(0, 0.123),
            confidence=0.9312,
            attributes=attributes,
        ),
        scan(
            None,
            bag_id=" b1",
            leg_index=None,
            airport="",
            event_time=None,
            attributes={},
        ),
    )
    encoded_df = messages.encode(original_df, schemas.SCAN_FORMAT)
    messages_df = encoded_df.selectExpr("message_value", "0 AS message_id")
    decoded_df = messages.decode_scans(messages_df).drop("message_id")
    assert collect_records(decoded_df.orderBy("event_id")) == collect_records(
        original_df.orderBy("event_id")
    )


def test_changes_have_json_keys_and_deletes_are_tombstones(spark):
    scans_df = scans(spark, scan("Inducted"), scan("Inducted", bag_id="B2"))
    changes_df = scans_df.selectExpr("*", "bag_id = 'B2' AS is_deleted")
    upsert, tombstone = collect_sorted_tuples(
        messages.encode_changes(changes_df, schemas.BAG_LATEST_FORMAT)
    )
    assert upsert[:2] == ("bag_latest", '{"bag_id":"B1"}')
    assert json.loads(upsert[2])["event_time"] == "2026-03-10T12:00:00.000+00:00"
    assert tombstone == ("bag_latest", '{"bag_id":"B2"}', None)
