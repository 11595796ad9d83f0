"""Forecast hourly bag check-ins per airport from the schedule alone.

The model is a show-up curve: hourly check-ins per expected bag, as a function of the lead time from
the start of the hour to departure. An airport's forecast sums the curve over its flights, then
scales the sum by the airport's historical ratio of actual to predicted check-ins.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import (
    as_utc,
    floor_time,
    timestamp_lit,
    to_micros,
    micros_between,
)
from holdall.functions.values import is_non_empty
from holdall.models.common import TEST, TRAIN, ScoringResult, part, split_name
from holdall.operators.keyed import skew_safe_join
from holdall.operators.scans import filter_valid_scans
from holdall.sources.folders import materialize
from holdall.sources.tables import save
from holdall.vocabulary import CHECKED_IN

FUTURE = "future"
HOUR = timedelta(hours=1)
# The curve spans from this many hours before the departure hour through the hour after it.
LEAD_HOURS = 8
LEAD_STEP = timedelta(minutes=10)
# Prior weight, in check-ins, that shrinks an airport's scale factor toward 1.
PRIOR_CHECK_INS = 50

_HOUR_KEYS = ["airport", "hour_start"]
_CURVE_KEYS = ["is_sized", "lead_steps"]


def forecast_checkin_load(
    scans: DataFrame,
    schedules: DataFrame,
    output: str,
    since: datetime,
    test_from: datetime,
    as_of: datetime,
    horizon: timedelta = timedelta(hours=6),
) -> ScoringResult:
    """Forecast hourly check-ins per departure airport from `since` until `as_of + horizon`.

    The model is fitted on the hours before `test_from` and saved; the forecast uses the saved copy.
    If the training data has no check-ins, all predictions are 0.
    """
    flights = schedules.filter(is_non_empty("airport_origin")).select(
        "flight_id",
        F.col("airport_origin").alias("airport"),
        "dep_time",
        "expected_bags",
    )
    flights = materialize(flights, "departures")
    observed = materialize(check_ins(scans, flights), "check-ins")
    is_past = F.col("hour_start") < timestamp_lit(as_of)
    split = F.when(is_past, split_name("hour_start", test_from)).otherwise(FUTURE)
    lead_hours = explode_lead_hours(flights).filter(
        F.col("hour_start") >= timestamp_lit(since)
    )
    train_df = part(lead_hours.withColumn("split_name", split), TRAIN)
    curve = save(_fit_curve(train_df, observed), f"{output}/show_up_curve")

    hour_offsets = F.sequence(
        F.lit(0), F.lit((as_utc(as_of) + horizon - as_utc(since)) // HOUR - 1)
    )
    hours = (
        flights.select("airport").distinct().withColumn("step", F.explode(hour_offsets))
    )
    hours = hours.select(
        "airport", _offset_hour_start(timestamp_lit(since), F.col("step"))
    )
    totals = observed.groupBy(*_HOUR_KEYS).agg(F.sum("check_ins").alias("check_ins"))
    hourly_load = hours.join(totals, _HOUR_KEYS, "left").join(
        _predict_unscaled_load(lead_hours, curve), _HOUR_KEYS, "left"
    )
    hourly_load = materialize(
        hourly_load.fillna(0).withColumn("split_name", split), "hours"
    )
    scales = save(_fit_scales(part(hourly_load, TRAIN)), f"{output}/airport_scales")

    predicted = F.col("unscaled") * F.coalesce("scale", F.lit(1.0))
    scored = skew_safe_join(hourly_load, scales, "airport").withColumn(
        "predicted_check_ins", predicted
    )
    metrics = {"model_mae": "predicted_check_ins", "baseline_mae": "mean_check_ins"}
    report = part(scored, TEST).agg(
        F.count("*").alias("test_hours"),
        *(
            F.avg(F.abs(F.col("check_ins") - F.col(pred_col))).alias(name)
            for name, pred_col in metrics.items()
        ),
    )
    actual = F.when(is_past, F.col("check_ins")).alias("check_ins")
    forecast = scored.select(*_HOUR_KEYS, "split_name", actual, "predicted_check_ins")
    return ScoringResult(forecast, save(report, f"{output}/report"))


def check_ins(scans: DataFrame, flights: DataFrame) -> DataFrame:
    """Count bags per flight and hour, using each bag's first check-in for the flight."""
    first_check_ins = (
        filter_valid_scans(scans, "bag_id", "flight_id")
        .filter(has_event_type(CHECKED_IN))
        .groupBy("flight_id", "bag_id")
        .agg(floor_time(F.min("event_time"), HOUR).alias("hour_start"))
    )
    counts = first_check_ins.groupBy("flight_id", "hour_start").agg(
        F.count("*").alias("check_ins")
    )
    return counts.join(flights.select("flight_id", "airport"), "flight_id")


def explode_lead_hours(flights: DataFrame) -> DataFrame:
    """Explode each flight into one row per hour of its check-in window, with its lead-time bucket.

    Flights without an expected bag count get a `size` of 1 and use a separate curve.
    """
    is_sized = F.zeroifnull("expected_bags") > 0
    hour_offsets = F.explode(F.sequence(F.lit(-LEAD_HOURS), F.lit(1)))
    hours = flights.filter(F.isnotnull("dep_time")).withColumn("step", hour_offsets)
    hours = hours.select("*", _offset_hour_start(F.col("dep_time"), F.col("step")))
    return hours.select(
        "flight_id",
        *_HOUR_KEYS,
        is_sized.alias("is_sized"),
        F.floor(micros_between("hour_start", "dep_time") / to_micros(LEAD_STEP)).alias(
            "lead_steps"
        ),
        F.when(is_sized, F.col("expected_bags")).otherwise(1).alias("size"),
    )


def _offset_hour_start(time: Column, hours: Column) -> Column:
    start_micros = F.unix_micros(floor_time(time, HOUR)) + hours.cast(
        "long"
    ) * to_micros(HOUR)
    return F.timestamp_micros(start_micros).alias("hour_start")


def _fit_curve(lead_hours: DataFrame, observed: DataFrame) -> DataFrame:
    grouped = lead_hours.join(observed, ["flight_id", *_HOUR_KEYS], "left").groupBy(
        *_CURVE_KEYS
    )
    return grouped.agg((F.zeroifnull(F.sum("check_ins")) / F.sum("size")).alias("rate"))


def _predict_unscaled_load(lead_hours: DataFrame, curve: DataFrame) -> DataFrame:
    grouped = skew_safe_join(lead_hours, curve, _CURVE_KEYS, "inner").groupBy(
        *_HOUR_KEYS
    )
    return grouped.agg(F.sum(F.col("rate") * F.col("size")).alias("unscaled"))


def _fit_scales(hourly_load: DataFrame) -> DataFrame:
    scale = (F.sum("check_ins") + PRIOR_CHECK_INS) / (
        F.sum("unscaled") + PRIOR_CHECK_INS
    )
    mean = F.avg("check_ins").alias("mean_check_ins")
    return hourly_load.groupBy("airport").agg(scale.alias("scale"), mean)
