"""Column expressions that derive bag stages and itinerary states from scan event types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdall import vocabulary as V
from holdall.functions.values import ColumnLike, as_column, map_value


def has_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def stage_rank(event_type: ColumnLike = "event_type") -> Column:
    """Return the stage rank from 1 (check-in) to 7 (carousel), or null if the scan has no stage."""
    return map_value(event_type, V.STAGE_RANKS)


def stage_name(rank: ColumnLike) -> Column:
    return F.try_element_at(F.lit(list(V.STAGES.values())), as_column(rank))


def stage_scan_type(rank: ColumnLike) -> Column:
    return F.try_element_at(F.lit(list(V.STAGES)), as_column(rank))


def position(leg: ColumnLike = "leg_index", rank: ColumnLike = "stage_rank") -> Column:
    """Return a bag's journey progress as a struct that sorts by leg, then by stage rank."""
    return F.struct(
        as_column(leg).alias("leg_index"), as_column(rank).alias("stage_rank")
    )


def display_stage(event_type: ColumnLike = "event_type") -> Column:
    stage_by_type = {
        t: stage for stage, types in V.DISPLAY_STAGES.items() for t in types
    }
    return map_value(event_type, stage_by_type, V.OTHER_STAGE)


def state_after_scan(event_type: ColumnLike = "event_type") -> Column:
    return map_value(event_type, V.STATE_AFTER_SCAN, V.EXCEPTION)


def is_problem_state(journey_state: ColumnLike = "journey_state") -> Column:
    return as_column(journey_state).isin(*V.DISRUPTED_STATES)


def risk_reason(journey_state: ColumnLike = "journey_state") -> Column:
    return map_value(journey_state, V.RISK_REASONS, "")
