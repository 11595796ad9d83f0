from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

from pyspark.sql import functions as F

from holdall.functions import stages, times, values
from tests.comparing import collect_records, collect_sorted_tuples

VALID_TIMESTAMPS = {
    "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
    "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    "2026-03-08T10:30:00.5+08:00": datetime(2026, 3, 8, 2, 30, 0, 500_000),
    "2026-03-07T23:00:00.123456789-0330": datetime(2026, 3, 8, 2, 30, 0, 123_456),
    "1969-12-31T23:59:59.000+00:00": datetime(1969, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2026",
    "2026-03-08",
    "02:30:00",
    "2026-03-08T02:30",
    "2026-02-30T00:00:00Z",
    "2026-03-08T24:00:00Z",
    " 2026-03-08T02:30:00Z",
    "2026-03-08T02:30:00Z\n",
    "2026-03-08T02:30:00 UTC",
]


def test_parse_time_accepts_only_complete_iso_timestamps(spark):
    input_df = spark.range(1).select(
        F.explode(F.lit([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])).alias("text")
    )
    parsed = dict(
        collect_sorted_tuples(
            input_df.select("text", times.parse_time(F.col("text")).alias("time"))
        )
    )
    assert parsed == {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS)}


def test_timestamps_are_rounded_and_formatted_in_utc_before_and_after_epoch(spark):
    def apply_time_functions(timestamp: datetime) -> tuple:
        time_col = times.timestamp_lit(timestamp)
        step = timedelta(seconds=10)
        columns = [
            times.floor_time(time_col, step),
            times.ceil_time(time_col, step),
            times.utc_date(time_col),
        ]
        return collect_sorted_tuples(
            spark.range(1).select(*columns, times.format_time(time_col))
        )[0]

    # 02:30 on this date falls in the daylight saving gap of the session time zone.
    assert apply_time_functions(datetime(2026, 3, 8, 2, 30, 0, 1)) == (
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 2, 30, 10),
        date(2026, 3, 8),
        "2026-03-08 02:30:00",
    )
    assert apply_time_functions(datetime(1969, 12, 31, 23, 59, 59, 500_000)) == (
        datetime(1969, 12, 31, 23, 59, 50),
        datetime(1970, 1, 1),
        date(1969, 12, 31),
        "1969-12-31 23:59:59",
    )


def test_naive_datetime_is_treated_as_utc():
    noon = datetime(2026, 3, 10, 12, tzinfo=UTC)
    assert times.as_utc(datetime(2026, 3, 10, 12)) == noon
    assert (
        times.as_utc(datetime(2026, 3, 10, 20, tzinfo=timezone(timedelta(hours=8))))
        == noon
    )
    assert times.from_epoch_micros(times.epoch_micros(noon)) == noon


def test_percent_rounds_half_to_even(spark):
    ratios_df = spark.range(401).withColumn(
        "part", F.explode(F.sequence(F.lit(0), "id"))
    )
    for part, total, actual in collect_sorted_tuples(
        ratios_df.select("part", "id", values.percent("part", "id"))
    ):
        assert actual == (round(Fraction(1000 * part, total)) / 10 if total else None)


def test_event_types_map_to_stage_rank_display_stage_and_state(spark):
    expected = {
        "CheckedIn": (1, "checked_in", "EXCEPTION"),
        "Inducted": (2, "in_transit", "EXCEPTION"),
        "ScreenedCleared": (3, "in_transit", "EXCEPTION"),
        "MakeupArrived": (4, "in_transit", "EXCEPTION"),
        "LoadedOnAircraft": (5, "on_plane", "ON_TIME"),
        "Offloaded": (6, "arrived", "DELAYED_OR_REROUTED"),
        "CarouselArrived": (7, "arrived", "EXCEPTION"),
        "ScreenedAlarm": (None, "other", "EXCEPTION"),
        "TransferIn": (None, "other", "AT_RISK_FOR_CONNECTION"),
        "ReassociatedToNextLeg": (None, "other", "RECOVERING"),
        "checkedin": (None, "other", "EXCEPTION"),
        None: (None, "other", "EXCEPTION"),
    }
    event_types_df = spark.range(1).select(
        F.explode(F.lit(list(expected))).alias("event_type")
    )
    derived_columns = [
        stages.stage_rank(),
        stages.display_stage(),
        stages.state_after_scan(),
    ]
    rows = collect_records(event_types_df.select("event_type", *derived_columns))
    assert {row["event_type"]: tuple(row.values())[1:] for row in rows} == expected
