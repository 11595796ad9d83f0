"""Airport bag handling metrics: dwell times, transfers, containers, scan paths and backlog."""

from pyspark.sql import DataFrame, SparkSession

from holdall.models import dwell
from holdall.operators import handling
from holdall.plans import inputs
from holdall.plans.shared_sql import NEWEST_FIRST, OLDEST_FIRST, WITH_TABLES

_PERCENTILES_SQL = """
    list_sort(list(seconds))[ceil(0.5 * count(*))::BIGINT] AS p50_sec,
    list_sort(list(seconds))[ceil(0.9 * count(*))::BIGINT] AS p90_sec"""
_WITH_DWELLS = f"""{WITH_TABLES},
firsts AS (
    SELECT * FROM counted WHERE flight_id <> ''
    QUALIFY row_number() OVER (PARTITION BY bag_id, flight_id, stage_rank
                               ORDER BY {OLDEST_FIRST}) = 1),
measured AS (
    SELECT coalesce(b.airport, '') AS airport, a.stage_rank AS from_rank,
           (epoch_us(b.event_time) - epoch_us(a.event_time)) / 1000000 AS seconds
    FROM firsts a JOIN firsts b USING (bag_id, flight_id)
    WHERE b.stage_rank = a.stage_rank + 1 AND b.event_time > a.event_time)"""


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics between consecutive stages at each airport."""
    return handling.dwell_times(inputs.scans(spark, data_dir))


STAGE_DWELL_TIMES_SQL = f"""{_WITH_DWELLS}
SELECT airport, from_rank, count(*) AS dwells, avg(seconds) AS mean_sec, {_PERCENTILES_SQL},
       max(seconds) AS max_sec
FROM measured GROUP BY 1, 2
"""


def fit_dwell_lognormal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a log-normal dwell time model per airport and stage transition up to make-up."""
    return dwell.fit_dwell_lognormal(
        inputs.scans(spark, data_dir), inputs.resolve_output_dir(spark, output)
    )


FIT_DWELL_LOGNORMAL_SQL = f"""{_WITH_DWELLS}
SELECT airport, from_rank, count(*) AS dwells, avg(ln(seconds)) AS mu,
       stddev_pop(ln(seconds)) AS sigma, exp(mu) AS model_p50_sec,
       exp(mu + 1.2815515655446004 * sigma) AS model_p90_sec
FROM measured WHERE from_rank <= 3 GROUP BY 1, 2 HAVING dwells >= 2
"""


def hub_transfer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed transfer times per hub with the connection rule's 35-minute assumption."""
    return handling.transfer_times(inputs.scans(spark, data_dir))


HUB_TRANSFER_TIMES_SQL = f"""{WITH_TABLES},
firsts AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY bag_id, leg_index, event_type
                               ORDER BY {OLDEST_FIRST}) = 1),
measured AS (
    SELECT coalesce(a.airport, '') AS hub,
           (epoch_us(b.event_time) - epoch_us(a.event_time)) / 1000000 AS seconds
    FROM firsts a JOIN firsts b ON a.bag_id = b.bag_id AND b.leg_index = a.leg_index::BIGINT + 1
    WHERE a.event_type = 'Offloaded' AND b.event_type = 'MakeupArrived'
      AND b.event_time > a.event_time)
SELECT hub, count(*) AS transfers, count(*) FILTER (seconds > 2100) AS over_35_min,
       {_PERCENTILES_SQL}, p90_sec <= 2100 AS assumption_holds
FROM measured GROUP BY 1
"""


def carousel_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's first-bag and last-bag times relative to its scheduled arrival."""
    schedules = inputs.schedules(spark, data_dir)
    return handling.carousel_deliveries(inputs.scans(spark, data_dir), schedules)


CAROUSEL_DELIVERY_TIMES_SQL = f"""{WITH_TABLES}
SELECT flight_id, count(*) AS bags, min(delivered_at) AS first_bag_at,
       max(delivered_at) AS last_bag_at, arr_time,
       (epoch_us(first_bag_at) - epoch_us(arr_time)) // 1000000 AS first_bag_sec,
       (epoch_us(last_bag_at) - epoch_us(arr_time)) // 1000000 AS last_bag_sec
FROM (SELECT flight_id, min(event_time) AS delivered_at FROM counted
      WHERE flight_id <> '' AND stage_rank = 7 GROUP BY flight_id, bag_id)
LEFT JOIN schedules USING (flight_id) GROUP BY flight_id, arr_time
"""


def container_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total bags and bags never scanned aboard for each flight and container."""
    return handling.container_manifest(inputs.scans(spark, data_dir))


CONTAINER_MANIFEST_SQL = f"""{WITH_TABLES},
packed AS (
    SELECT bag_id, flight_id, attributes['container_id'] AS container_id, event_time FROM counted
    WHERE flight_id <> '' AND event_type = 'MakeupArrived' AND attributes['container_id'] <> ''
    QUALIFY row_number() OVER (PARTITION BY bag_id, flight_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT flight_id, container_id, count(*) AS bags,
       count(*) FILTER (flown.bag_id IS NULL) AS unloaded_bags,
       min(event_time) AS first_packed_at, max(event_time) AS last_packed_at
FROM packed LEFT JOIN flown USING (bag_id, flight_id) GROUP BY 1, 2
"""


def scan_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct scan type sequences across bag legs and the frequency of each."""
    return handling.path_variants(inputs.scans(spark, data_dir))


SCAN_PATH_VARIANTS_SQL = f"""{WITH_TABLES},
steps AS (
    SELECT bag_id, leg_index, event_type, min(event_time) AS first_at, max(event_time) AS last_at
    FROM counted WHERE leg_index IS NOT NULL AND event_type <> '' GROUP BY ALL),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY first_at, event_type) AS scan_path,
           (epoch_us(max(last_at)) - epoch_us(min(first_at))) / 1000000 AS seconds
    FROM steps GROUP BY bag_id, leg_index)
SELECT scan_path, count(*) AS bag_legs, bag_legs / (SELECT count(*) FROM paths) AS leg_share,
       avg(seconds) AS mean_duration_sec
FROM paths GROUP BY 1
"""


def airport_backlog_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily peak of concurrent bags in the outbound handling system."""
    return handling.backlog_peaks(inputs.scans(spark, data_dir))


AIRPORT_BACKLOG_PEAKS_SQL = f"""{WITH_TABLES},
stays AS (
    SELECT airport, min(event_time) AS entered_at, max(event_time) AS left_at FROM counted
    WHERE flight_id <> '' AND airport <> ''
      AND (stage_rank <= 5
           OR event_type IN ('TransferIn', 'ReassociatedToNextLeg', 'ScreenedAlarm'))
    GROUP BY airport, bag_id, flight_id HAVING entered_at < left_at),
entries AS (
    SELECT *, (SELECT count(*) FROM stays o WHERE o.airport = s.airport
                  AND o.entered_at <= s.entered_at AND s.entered_at < o.left_at) AS inside
    FROM stays s)
SELECT airport, entered_at::DATE AS stay_date, count(*) AS stays_started, max(inside) AS peak_bags,
       first(entered_at ORDER BY inside DESC, entered_at) AS peak_at
FROM entries GROUP BY 1, 2
"""
