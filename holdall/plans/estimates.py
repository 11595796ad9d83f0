"""Sketches and ML models. Their results are approximate, so they have no exact SQL equivalent."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.models import carousel_wait, checkin_load, missed_connection, reader_health
from holdall.operators import sketches
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END, EXTRACT_START
from holdall.sources.tables import save

log = logging.getLogger(__name__)

# Models train on the extract's first week and are tested on the rest.
TEST_PERIOD_START = datetime(2026, 3, 8, tzinfo=UTC)


def approx_distinct_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct bags and passengers per airport and day by rolling up stored sketches."""
    daily_sketches = sketches.daily_sketches(inputs.scans(spark, data_dir))
    return sketches.distinct_rollups(
        save(daily_sketches, f"{inputs.resolve_output_dir(spark, output)}/sketches")
    )


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail scan ingestion latency per airport and reader type."""
    return sketches.ingest_delay_percentiles(inputs.scans(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tags, customers, flights and readers with at least 1% of scans each."""
    return sketches.find_heavy_hitters(inputs.scans(spark, data_dir))


def predict_missed_connection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = TEST_PERIOD_START,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Train on past transfers and predict the probability that a bag misses its connection."""
    plan_dfs = inputs.assignment_log(spark, data_dir), inputs.schedule_log(
        spark, data_dir
    )
    predictions, report = missed_connection.predict_missed_connection(
        inputs.scans(spark, data_dir),
        *plan_dfs,
        inputs.resolve_output_dir(spark, output),
        test_from,
        as_of,
    )
    inputs.log_report(log, report)
    return predictions


def predict_carousel_wait(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = TEST_PERIOD_START,
) -> DataFrame:
    """Train a model and predict the time from a bag's offload to its arrival at the carousel."""
    predictions, report = carousel_wait.predict_carousel_wait(
        inputs.scans(spark, data_dir),
        inputs.resolve_output_dir(spark, output),
        test_from,
    )
    inputs.log_report(log, report)
    return predictions


def scan_point_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a reader anomaly detection model and rank the scan points that need maintenance."""
    scans = inputs.scans(spark, data_dir)
    return reader_health.rank_scan_points(
        scans, inputs.resolve_output_dir(spark, output)
    ).rows


def forecast_checkin_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = EXTRACT_START,
    test_from: datetime = TEST_PERIOD_START,
    as_of: datetime = EXTRACT_END,
) -> DataFrame:
    """Model check-in lead times before departure and forecast hourly check-ins per airport."""
    scans = inputs.scans(spark, data_dir)
    schedules = inputs.schedules(spark, data_dir)
    forecast, report = checkin_load.forecast_checkin_load(
        scans,
        schedules,
        inputs.resolve_output_dir(spark, output),
        since,
        test_from,
        as_of,
    )
    inputs.log_report(log, report)
    return forecast
