"""Ten-second activity windows per flight, the alerts they raise, and monitors over both.

`missing` here counts non-load scans, which indicate activity on a flight still on the ground.
For bags that are actually missing, see `holdall.operators.funnel`.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import (
    MINUTE,
    ceil_time,
    epoch_micros,
    timestamp_lit,
    to_interval_string,
    to_micros,
    shift_time,
    whole_units_between,
)
from holdall.functions.values import clamp_non_negative
from holdall.operators.scans import filter_valid_scans
from holdall.vocabulary import CRITICAL, LOADED, OK, WARN

WINDOW = timedelta(seconds=10)
STALE_SEC = 120
EPISODE_GAP = timedelta(minutes=2)
MONITOR_LOOKBACK = timedelta(minutes=2)
DEGRADED_SEC = 60


def with_processing_time(scans: DataFrame, wall_clock: bool = False) -> DataFrame:
    """Add `processing_time` from the wall clock, or from `ingest_time` for deterministic replay."""
    processing_time = F.current_timestamp() if wall_clock else F.col("ingest_time")
    return scans.withColumn("processing_time", processing_time)


def window_counts(
    scans: DataFrame,
    time_col: str,
    window_size: timedelta = WINDOW,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Count total, load and non-load scans per flight and tumbling window of `time_col`.

    On a stream, `lateness` sets the watermark so Spark can close old windows and evict their state.
    """
    scans = filter_valid_scans(scans, "flight_id")
    if lateness is not None:
        scans = scans.withWatermark(time_col, to_interval_string(lateness))
    windows = scans.groupBy(
        "flight_id", F.window(time_col, to_interval_string(window_size))
    ).agg(
        F.count("*").alias("events"),
        F.count_if(has_event_type(LOADED)).alias("loaded"),
        F.max("event_time").alias("newest_event_time"),
    )
    return windows.select(
        "flight_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "events",
        "loaded",
        (F.col("events") - F.col("loaded")).alias("missing"),
        "newest_event_time",
    )


def score_windows(windows: DataFrame, stale_sec: int = STALE_SEC) -> DataFrame:
    """Add `freshness_sec` (the age of the latest scan at the window end) and `severity`."""
    has_missing = F.col("missing") > 0
    is_stale = F.col("freshness_sec") > stale_sec
    return (
        windows.withColumn(
            "freshness_sec", whole_units_between("newest_event_time", "window_end")
        )
        .withColumn(
            "severity",
            F.when(~has_missing, OK).when(is_stale, CRITICAL).otherwise(WARN),
        )
        .drop("newest_event_time")
    )


def flight_kpis(scans: DataFrame, window_size: timedelta = WINDOW) -> DataFrame:
    """Compute scan counts, freshness and severity per flight and `ingest_time` window."""
    return score_windows(window_counts(scans, "ingest_time", window_size))


def flight_alerts(kpis: DataFrame) -> DataFrame:
    return kpis.filter(F.col("severity") != OK)


def alert_episodes(kpis: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each flight's alerts; an alert within `gap` of the last one extends its episode.

    Skew is limited because a flight contributes one row per window, regardless of its scan count.
    """
    episode_window = F.session_window("window_start", to_interval_string(gap))
    episodes = flight_alerts(kpis).groupBy("flight_id", episode_window)
    return episodes.agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("alerts"),
        F.count_if(F.col("severity") == CRITICAL).alias("critical_alerts"),
        F.sum("missing").alias("missing"),
        clamp_non_negative(F.max("freshness_sec")).alias("max_freshness_sec"),
    ).drop("session_window")


def monitor_timeline(
    kpis: DataFrame,
    start: datetime,
    end: datetime,
    check_interval: timedelta = MINUTE,
    lookback: timedelta = MONITOR_LOOKBACK,
    degraded_sec: int = DEGRADED_SEC,
) -> DataFrame:
    """Evaluate the three monitors at each check from `start` to `end`, even those with no activity.

    Each window is exploded into the few checks whose lookback covers it, which avoids a range join.
    """
    step = to_micros(check_interval)
    first_check = F.unix_micros(ceil_time("window_end", check_interval))
    expires_at = F.unix_micros(shift_time("window_end", lookback))
    metrics = (
        kpis.filter(
            F.col("window_end").between(
                timestamp_lit(start - lookback), timestamp_lit(end)
            )
        )
        .filter(first_check < expires_at)
        .withColumn(
            "id", F.explode(F.sequence(first_check, expires_at - 1, F.lit(step)))
        )
        .groupBy("id")
        .agg(
            F.count_if(F.col("severity") == CRITICAL).alias("critical_alerts"),
            F.count_if(F.col("severity") == WARN).alias("warn_alerts"),
            clamp_non_negative(F.max("freshness_sec")).alias("max_freshness_sec"),
        )
    )
    aligned_start = epoch_micros(start) + -epoch_micros(start) % step
    checks = kpis.sparkSession.range(aligned_start, epoch_micros(end) + 1, step)
    return (
        checks.join(metrics, "id", "left")
        .fillna(0)
        .select(
            F.timestamp_micros("id").alias("checked_at"),
            "critical_alerts",
            "warn_alerts",
            "max_freshness_sec",
            (F.col("max_freshness_sec") > degraded_sec).alias("freshness_degraded"),
        )
    )
