"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from holdall import plans
from holdall.dashboards import Dashboards
from holdall.operators.keyed import skew_safe_join
from holdall.plans import inputs
from holdall.sources.messages import decode_scans
from holdall.sources.schemas import DECODED_MESSAGE_SCHEMA

CATALOG = plans.catalog()


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("active_flights", 2),
        ("alert_log", 1),
        ("approx_heavy_keys", 2),
        ("bag_history", 1),
        ("bag_stage_changes", 1),
        ("bag_stage_progress", 1),
        ("container_manifest", 2),
        ("fleet_pre_departure", 2),
        ("flight_bag_summary", 2),
        ("flight_scans_per_minute", 1),
        ("itineraries_at_risk", 1),
        ("latest_behind_stage", 1),
        ("passenger_bags", 2),
    ],
)
def test_shuffle_count(session, sample_dir, name, shuffles):
    assert (
        get_executed_plan(CATALOG[name](session, sample_dir)).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize("name", ["bag_detail", "bag_history", "passenger_bags"])
def test_ranking_windows_apply_group_limit_before_shuffle(session, sample_dir, name):
    plan = get_executed_plan(CATALOG[name](session, sample_dir))
    assert (
        len(re.findall(r"WindowGroupLimit.*Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_unused_columns_are_pruned(session, sample_dir):
    plan = get_executed_plan(CATALOG["fleet_pre_departure"](session, sample_dir))
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert columns == [
        "event_id",
        "bag_id",
        "flight_id",
        "event_type",
        "event_time",
        "ingest_time",
    ]


def test_unused_nested_fields_of_decoded_scans_are_pruned(session, tmp_path):
    decoded_df = session.read.schema(DECODED_MESSAGE_SCHEMA).parquet(str(tmp_path))
    plan = get_executed_plan(decode_scans(decoded_df, ["flight_id"]))
    assert "scan:struct<flight_id:string,ingest_time:timestamp>" in plan


def test_filters_are_pushed_down(session, sample_dir):
    dashboards = Dashboards.from_scans(inputs.scans(session, sample_dir))
    assert "EqualTo(bag_id,B1)" in get_executed_plan(dashboards.bag_state("B1"))
    per_minute_plan = get_executed_plan(
        CATALOG["flight_scans_per_minute"](session, sample_dir)
    )
    assert "GreaterThanOrEqual(event_time,2026-03-03" in per_minute_plan
    assert "In(event_type" in get_executed_plan(
        CATALOG["flight_load_curve"](session, sample_dir)
    )
    flight_df = CATALOG["missing_bags"](session, sample_dir).filter(
        F.col("flight_id") == "F1"
    )
    assert "EqualTo(flight_id,F1)" in get_executed_plan(flight_df)


def test_skewed_partition_is_split_when_joining_aggregates(session):
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_executed_plan(joined_df)
