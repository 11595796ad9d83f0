"""Detect scan points that need maintenance.

The model holds each reader type's baseline rates of low-confidence reads, delayed deliveries and
duplicate deliveries. A scan point's score for each symptom is the log-likelihood ratio of its
observed rate against the baseline. The score grows with the number of scans, so one bad read at a
low-volume reader does not outrank a high-volume reader that is consistently faulty.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdall.functions.values import is_non_empty, empty_if_null
from holdall.models.common import ScoringResult
from holdall.operators.audits import is_delayed, valid_confidence
from holdall.operators.deliveries import dedupe_scans
from holdall.operators.keyed import with_global_row_number
from holdall.operators.quantiles import exact_percentiles
from holdall.sources.folders import materialize
from holdall.sources.tables import save

SYMPTOMS = ("low_confidence", "delayed", "repeated")
# Family-wise error rate: the probability of flagging any healthy scan point in the network.
FALSE_ALARM_RATE = 0.05
# Tukey's fence: the low-confidence threshold is this many IQRs below the first quartile.
_IQR_MULTIPLIER = 1.5


def count_scan_symptoms(scans: DataFrame) -> DataFrame:
    """Count distinct `scans` and occurrences of each symptom per scan point and reader type.

    Each scan is evaluated on its first delivery, so a duplicate is not also counted as a delay.
    """
    deliveries = scans.filter(is_non_empty("scan_point_id")).select(
        "event_id",
        "scan_point_id",
        empty_if_null("reader_type").alias("reader_type"),
        valid_confidence().alias("confidence"),
        "event_time",
        "ingest_time",
    )
    events = dedupe_scans(deliveries).select(
        "scan_point_id",
        "reader_type",
        "confidence",
        is_delayed().alias("delayed"),
        (F.col("deliveries") > 1).alias("repeated"),
    )
    events = materialize(events, "first-deliveries")
    valid_reads = events.filter(F.col("confidence") > 0)
    quartiles = exact_percentiles(
        valid_reads, ["reader_type"], "confidence", {"q1": 25, "q3": 75}
    )
    fence = (F.col("q1") - _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))).alias(
        "confidence_fence"
    )
    fences = materialize(quartiles.select("reader_type", fence), "confidence-fences")
    return (
        events.join(fences, "reader_type", "left")
        .withColumn("low_confidence", F.col("confidence") < F.col("confidence_fence"))
        .groupBy("scan_point_id", "reader_type", "confidence_fence")
        .agg(
            F.count("*").alias("scans"),
            *(F.count_if(name).alias(name) for name in SYMPTOMS),
        )
    )


def fit(symptoms: DataFrame) -> DataFrame:
    """Compute baseline symptom rates per reader type, with Laplace smoothing to avoid 0 and 1."""
    rates = [
        ((F.sum(n) + 1) / (F.sum("scans") + 2)).alias(f"usual_{n}") for n in SYMPTOMS
    ]
    return symptoms.groupBy("reader_type", "confidence_fence").agg(*rates)


def score(symptoms: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each scan point's symptom rates, `anomaly_score` and `main_symptom`."""
    scan_count = F.sum("scans")
    scan_points = (
        symptoms.join(baselines, "reader_type")
        .groupBy("scan_point_id")
        .agg(
            scan_count.alias("scans"),
            *((F.sum(name) / scan_count).alias(f"{name}_rate") for name in SYMPTOMS),
            *(
                (F.sum(F.col("scans") * F.col(f"usual_{n}")) / scan_count).alias(n)
                for n in SYMPTOMS
            ),
        )
    )
    scan_points = scan_points.withColumns(
        {n: _log_likelihood_ratio(F.col(f"{n}_rate"), F.col(n)) for n in SYMPTOMS}
    )
    symptom_scores = [
        F.struct(F.col(n).alias("evidence"), F.lit(n).alias("name")) for n in SYMPTOMS
    ]
    top_symptom = F.greatest(*symptom_scores)
    return scan_points.select(
        "scan_point_id",
        "scans",
        *(f"{name}_rate" for name in SYMPTOMS),
        F.round(sum(map(F.col, SYMPTOMS)), 6).alias("anomaly_score"),
        F.when(top_symptom["evidence"] > 0, top_symptom["name"]).alias("main_symptom"),
    )


def rank_scan_points(scans: DataFrame, output: str) -> ScoringResult:
    """Rank scan points by descending anomaly score and add a `needs_maintenance` flag.

    The report is the saved model: the baseline rates of each reader type.
    """
    symptoms = materialize(count_scan_symptoms(scans), "symptoms")
    baselines = save(fit(symptoms), f"{output}/model")
    scan_points = materialize(score(symptoms, baselines), "scan-points")
    # Chernoff bound: a log-likelihood ratio >= x occurs by chance with probability at most e^-x.
    threshold = math.log(max(scan_points.count(), 1) * len(SYMPTOMS) / FALSE_ALARM_RATE)
    flagged = scan_points.withColumn(
        "needs_maintenance", F.col("anomaly_score") > threshold
    )
    return ScoringResult(
        with_global_row_number(
            flagged, [F.desc("anomaly_score"), F.asc("scan_point_id")]
        ),
        baselines,
    )


def _log_likelihood_ratio(rate: Column, baseline: Column) -> Column:
    """Return the binomial log-likelihood ratio if `rate` exceeds `baseline`, otherwise 0."""

    def kl_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    divergence = kl_term(rate, baseline) + kl_term(1 - rate, 1 - baseline)
    return F.when(rate > baseline, F.col("scans") * divergence).otherwise(0.0)
