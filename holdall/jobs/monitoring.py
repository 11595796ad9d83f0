"""Check the live pipeline's critical alert, warning and freshness monitors once per minute."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.dashboards import Dashboards
from holdall.functions.times import MINUTE, epoch_micros, timestamp_lit, to_micros
from holdall.operators.keyed import union_by_name
from holdall.operators.kpis import DEGRADED_SEC
from holdall.sources.tables import Table

log = logging.getLogger(__name__)


class Monitors:
    """Records monitor results in a table and logs a warning whenever a monitor fires.

    Commits are numbered by epoch minute, so each minute is checked once, even across restarts.
    """

    _SCHEMA = """
        checked_at timestamp, critical_alerts bigint, warn_alerts bigint, max_freshness_sec bigint,
        freshness_degraded boolean
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = Table(
            spark, f"{output}/monitor_checks", self._SCHEMA, sort_by=["checked_at"]
        )

    def are_due(self, as_of: datetime) -> bool:
        return not self.table.has(_epoch_minute(as_of))

    def check(self, dashboards: Dashboards, as_of: datetime) -> None:
        metrics = union_by_name(
            dashboards.monitor_critical(as_of).toDF("critical_alerts"),
            dashboards.monitor_warn(as_of).toDF("warn_alerts"),
            dashboards.monitor_freshness(as_of),
        )
        summary = metrics.agg(
            *(F.max(name).alias(name) for name in metrics.columns)
        ).withColumns(
            {
                "checked_at": timestamp_lit(as_of),
                "freshness_degraded": F.col("max_freshness_sec") > DEGRADED_SEC,
            }
        )
        self.table.append(summary, _epoch_minute(as_of))
        row = self.table.written_by(_epoch_minute(as_of)).drop("checked_at").first()
        if row and (row.critical_alerts or row.warn_alerts or row.freshness_degraded):
            log.warning("monitors fired at %s: %s", as_of, row.asDict())

    def result(self) -> DataFrame:
        return self.table.read()


def _epoch_minute(dt: datetime) -> int:
    return epoch_micros(dt) // to_micros(MINUTE)
