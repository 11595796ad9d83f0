"""Predict the time from a bag's offload to its arrival at the carousel.

The wait depends on the arrival airport, so the model is the median per airport, which minimises
absolute error. Medians of small samples are shrunk toward the network-wide median.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.functions.stages import has_event_type
from holdall.functions.times import seconds_between
from holdall.functions.values import explode_with_rollup, empty_if_null
from holdall.models.common import TEST, TRAIN, ScoringResult, part, split_name
from holdall.operators.quantiles import exact_percentiles
from holdall.operators.scans import first_scan, filter_valid_scans
from holdall.sources.folders import materialize
from holdall.sources.tables import save
from holdall.vocabulary import ALL, CAROUSEL_ARRIVED, OFFLOADED

# Prior weight of the network-wide median, as an equivalent number of an airport's own bags.
PRIOR_BAGS = 1.0
# Fallback estimate given to passengers when there is no history.
DEFAULT_WAIT_SEC = 900.0

_REPORTED_ERRORS = {
    "model_mae_sec": "predicted_sec",
    "baseline_mae_sec": "baseline_sec",
}


def carousel_waits(scans: DataFrame) -> DataFrame:
    """Compute `wait_sec` from first offload to first carousel scan for each bag and flight."""
    arrivals = filter_valid_scans(scans, "bag_id", "flight_id").filter(
        has_event_type(OFFLOADED, CAROUSEL_ARRIVED)
    )
    bags = arrivals.groupBy("bag_id", "flight_id").agg(
        first_scan(has_event_type(OFFLOADED), "airport").alias("offload"),
        F.min(F.when(has_event_type(CAROUSEL_ARRIVED), F.col("event_time"))).alias(
            "delivered_at"
        ),
    )
    return bags.select(
        "bag_id",
        "flight_id",
        empty_if_null("offload.airport").alias("airport"),
        F.col("offload.event_time").alias("offloaded_at"),
        seconds_between("offload.event_time", "delivered_at").alias("wait_sec"),
    ).filter(F.col("wait_sec") > 0)


def fit(waits: DataFrame) -> DataFrame:
    """Compute `bags` and `median_sec` per airport, plus a network-wide row under '__all'."""
    with_rollup = waits.select(
        explode_with_rollup("airport").alias("airport"), "wait_sec"
    )
    medians = exact_percentiles(
        with_rollup, ["airport"], "wait_sec", {"median_sec": 50}
    )
    return (
        with_rollup.groupBy("airport")
        .agg(F.count("*").alias("bags"))
        .join(medians, "airport")
    )


def score(offloads: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_sec` for each row's `airport`, and the network's median as `baseline_sec`."""
    network_row = model.filter(F.col("airport") == ALL).first()
    baseline = F.lit(network_row.median_sec if network_row else DEFAULT_WAIT_SEC)
    weight = F.col("bags") / (F.col("bags") + PRIOR_BAGS)
    predicted = F.coalesce(
        baseline * F.pow(F.col("median_sec") / baseline, weight), baseline
    )
    return offloads.join(model, "airport", "left").select(
        *offloads.columns,
        predicted.alias("predicted_sec"),
        baseline.alias("baseline_sec"),
    )


def predict_carousel_wait(
    scans: DataFrame, output: str, test_from: datetime
) -> ScoringResult:
    """Fit on the offloads before `test_from`, save the model, and score all offloads with it."""
    waits = carousel_waits(scans).select("*", split_name("offloaded_at", test_from))
    waits = materialize(waits, "carousel-waits")
    scored = score(waits, save(fit(part(waits, TRAIN)), f"{output}/model"))
    mae_exprs = [
        F.avg(F.abs(F.col("wait_sec") - F.col(pred_col))).alias(name)
        for name, pred_col in _REPORTED_ERRORS.items()
    ]
    report = part(scored, TEST).agg(F.count("*").alias("test_rows"), *mae_exprs)
    output_cols = [
        "bag_id",
        "flight_id",
        "offloaded_at",
        "split_name",
        "wait_sec",
        "predicted_sec",
    ]
    return ScoringResult(scored.select(*output_cols), save(report, f"{output}/report"))
