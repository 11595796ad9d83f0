"""Versioned itinerary state changes and state transition statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdall.functions.stages import is_problem_state, state_after_scan
from holdall.functions.times import seconds_between
from holdall.operators.keyed import KEY_HASH, skew_safe_join, key_hash
from holdall.operators.ordered import time_slice, with_preceding_aggregates
from holdall.operators.scans import SCAN_ORDER, filter_valid_scans
from holdall.sources.folders import materialize


def notification_id() -> Column:
    return F.concat_ws("|", "itinerary_id", "journey_state", "version_no").alias(
        "notification_id"
    )


def itinerary_arrivals(scans: DataFrame) -> DataFrame:
    """Return the latest `scan` and its derived state per itinerary and `ingest_time`."""
    scan = F.struct(*SCAN_ORDER, state_after_scan().alias("state"))
    keys = ["itinerary_id", "ingest_time"]
    arrivals = filter_valid_scans(scans, "itinerary_id").groupBy(key_hash(keys), *keys)
    return arrivals.agg(F.max(scan).alias("scan")).drop(KEY_HASH)


def state_changes(arrivals: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Return one row for each arrival that changes its itinerary's state.

    `prior_state` holds each itinerary's `newest` scan and `version_no` from before these arrivals.
    """
    by_arrival = (["itinerary_id"], ["ingest_time"], time_slice("ingest_time"))
    enriched = with_preceding_aggregates(
        arrivals, *by_arrival, {"before": (F.max, "scan")}
    )
    enriched = skew_safe_join(enriched, prior_state, "itinerary_id").withColumn(
        "before", F.greatest("before", "newest")
    )
    is_transition = (F.col("scan") > F.col("before")) & (
        F.col("scan.state") != F.col("before.state")
    )
    changes = enriched.filter(F.isnull("before") | is_transition).select(
        "itinerary_id",
        "version_no",
        F.col("scan.state").alias("journey_state"),
        F.col("before.state").alias("previous_state"),
        "ingest_time",
        "scan.event_id",
    )
    changes = materialize(changes, "state-changes")
    numbered = with_preceding_aggregates(
        changes, *by_arrival, {"earlier": (F.sum, F.lit(1))}
    )
    version = (F.zeroifnull("version_no") + F.col("earlier") + 1).cast("int")
    kind = F.when(is_problem_state(), "notify").when(
        is_problem_state("previous_state"), "withdraw"
    )
    return numbered.withColumn("version_no", version).select(
        "itinerary_id",
        "version_no",
        "journey_state",
        "previous_state",
        kind.otherwise("silent").alias("change_kind"),
        F.col("ingest_time").alias("changed_at"),
        "event_id",
        notification_id(),
    )


def transition_stats(history: DataFrame) -> DataFrame:
    """Compute the transition count and mean time to transition for each pair of journey states.

    `share` is the pair's fraction of all transitions from `from_state`, with at most 110 pairs.
    """
    state_pair = [
        F.col("previous_state").alias("from_state"),
        F.col("journey_state").alias("to_state"),
    ]
    transitions = (
        history.filter(F.isnotnull("previous_state"))
        .groupBy(*state_pair)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("by_clock").alias("by_clock"),
            F.avg(seconds_between("previous_since", "evaluated_at")).alias(
                "mean_after_sec"
            ),
        )
    )
    total_outgoing = F.sum("changes").over(Window.partitionBy("from_state"))
    return transitions.withColumn("share", F.col("changes") / total_outgoing)
