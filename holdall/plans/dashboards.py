"""Dashboard queries, computed in bulk for all bags, flights and passengers."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdall.operators import panels, serving
from holdall.operators.fleet import LOOKBACK
from holdall.operators.panels import PASSENGER_VIEW
from holdall.operators.scans import SCAN_ORDER, prefilter_time_range, filter_valid_scans
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, OLDEST_FIRST, WITH_TABLES, percent_sql
from holdall.sources.folders import materialize


def _bag_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.build_bag_latest(inputs.scans(spark, data_dir))


def _passenger_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.passenger_views(_bag_latest(spark, data_dir))


def _recent_events(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return serving.build_bag_events(
        prefilter_time_range(inputs.scans(spark, data_dir), as_of - LOOKBACK, as_of)
    )


_SUMMARY_SQL = f"""
    count(*) AS total_bags,
    {percent_sql("count(*) FILTER (event_type = 'LoadedOnAircraft')", "count(*)")} AS pct_on_plane,
    {percent_sql("count(*) FILTER (event_type = 'CarouselArrived')", "count(*)")}
        AS pct_on_carousel,
    count(*) FILTER (stage = 'checked_in') AS checked_in,
    count(*) FILTER (stage = 'in_transit') AS in_transit,
    count(*) FILTER (stage = 'on_plane') AS on_plane,
    count(*) FILTER (stage = 'arrived') AS arrived,
    count(*) FILTER (stage = 'other') AS other"""
_WITH_VIEWS = f"""{WITH_TABLES},
passenger_views AS (
    SELECT flight_id AS flight_filter, * FROM latest WHERE customer_id <> ''
    UNION SELECT '__all', * FROM latest WHERE customer_id <> ''),
recent AS (
    SELECT customer_id, coalesce(flight_id, '') AS flight_id,
           date_trunc('minute', event_time) AS minute_start
    FROM counted
    WHERE date_trunc('second', event_time) BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL})"""


def dashboard_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bag, flight and passenger IDs available in the dashboard filters."""
    bags = _bag_latest(spark, data_dir).select("bag_id", "flight_id", "customer_id")
    bags = materialize(bags, "latest-ids")
    options = {
        "bags": panels.bag_ids(bags),
        "flights": panels.flight_ids(bags),
        "passengers": panels.passenger_ids(bags),
    }
    dfs = [
        ids.select(F.lit(name), "*").toDF("list_name", "item")
        for name, ids in options.items()
    ]
    return reduce(DataFrame.union, dfs)


DASHBOARD_PICK_LISTS_SQL = f"""{WITH_TABLES}
(SELECT 'bags' AS list_name, bag_id AS item FROM latest ORDER BY 2 LIMIT 500)
UNION ALL (SELECT DISTINCT 'flights', flight_id FROM latest)
UNION ALL (SELECT DISTINCT 'passengers', customer_id FROM latest WHERE customer_id <> ''
           ORDER BY 2 LIMIT 500)
"""


def bag_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bag's latest scan joined with its itinerary status."""
    bags = _bag_latest(spark, data_dir).drop("customer_id", "leg_index", "updated_at")
    status = serving.build_itinerary_status(inputs.scans(spark, data_dir))
    display_df = inputs.with_attribute_count(bags)
    enriched_df = panels.with_itinerary_status(display_df, status)
    return enriched_df.select(*display_df.columns, *panels.STATUS_COLUMNS)


BAG_DETAIL_SQL = f"""{WITH_TABLES}
SELECT latest.* EXCLUDE (customer_id, stage), statuses.* EXCLUDE (itinerary_id)
FROM latest LEFT JOIN statuses USING (itinerary_id)
"""


def bag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bag's first 200 scans, formatted for display."""
    return panels.bag_history(
        filter_valid_scans(inputs.scans(spark, data_dir), "bag_id"), SCAN_ORDER
    )


BAG_HISTORY_SQL = f"""{WITH_TABLES}
SELECT bag_id, (row_number() OVER (PARTITION BY bag_id ORDER BY {OLDEST_FIRST}))::INT AS row_no,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text, coalesce(event_type, '') AS stage,
       coalesce(airport, '') AS airport, coalesce(flight_id, '') AS flight_id,
       coalesce(leg_index, 0) AS leg, coalesce(reader_type, '') AS reader_type,
       round_even(coalesce(confidence, 0) * 1000, 0) / 1000 AS confidence,
       coalesce(attributes['container_id'], '') AS container,
       coalesce(attributes['belt'], '') AS belt, coalesce(attributes['carousel'], '') AS carousel,
       coalesce(attributes['terminal'], '') AS terminal
FROM counted QUALIFY row_no <= 200
"""


def flight_bag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's bag count, on-plane and on-carousel percentages, and stage counts."""
    return panels.bag_summary(_bag_latest(spark, data_dir), ["flight_id"])


FLIGHT_BAG_SUMMARY_SQL = (
    f"{WITH_TABLES} SELECT flight_id, {_SUMMARY_SQL} FROM latest GROUP BY 1"
)


def flight_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each flight's stages by bag count."""
    return panels.stage_totals(_bag_latest(spark, data_dir), ["flight_id"])


FLIGHT_STAGE_TOTALS_SQL = f"""{WITH_TABLES}
SELECT flight_id, stage, count(*) AS bags,
       (row_number() OVER (PARTITION BY flight_id ORDER BY bags DESC, stage))::INT AS row_no
FROM latest GROUP BY 1, 2
"""


def flight_latest_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's 300 most recently scanned bags."""
    bags = panels.most_recent_bags(_bag_latest(spark, data_dir), ["flight_id"])
    return bags.select(
        "flight_id", "row_no", "bag_id", "airport", "event_type", "event_time"
    )


FLIGHT_LATEST_BAGS_SQL = f"""{WITH_TABLES}
SELECT flight_id,
       (row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, bag_id))::INT AS row_no,
       bag_id, airport, event_type, event_time
FROM latest QUALIFY row_no <= 300
"""


def flight_scans_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Count each flight's scans per minute over the last seven days."""
    events = _recent_events(spark, data_dir, as_of)
    return panels.scans_per_minute(events, as_of - LOOKBACK, as_of, ["flight_id"])


FLIGHT_SCANS_PER_MINUTE_SQL = f"""{_WITH_VIEWS}
SELECT flight_id, minute_start, count(*) AS events FROM recent GROUP BY ALL
"""


def passenger_bag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's bag count, percentages and stage counts, per flight and overall."""
    summary = panels.bag_summary(_passenger_views(spark, data_dir), PASSENGER_VIEW)
    return summary.withColumnRenamed("flight_filter", "flight_id")


PASSENGER_BAG_SUMMARY_SQL = f"""{_WITH_VIEWS}
SELECT customer_id, flight_filter AS flight_id, {_SUMMARY_SQL} FROM passenger_views GROUP BY 1, 2
"""


def passenger_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each passenger's stages by bag count, per flight and overall."""
    totals = panels.stage_totals(_passenger_views(spark, data_dir), PASSENGER_VIEW)
    return totals.withColumnRenamed("flight_filter", "flight_id")


PASSENGER_STAGE_TOTALS_SQL = f"""{_WITH_VIEWS}
SELECT customer_id, flight_filter AS flight_id, stage, count(*) AS bags,
       (row_number() OVER (PARTITION BY customer_id, flight_filter
                           ORDER BY bags DESC, stage))::INT AS row_no
FROM passenger_views GROUP BY 1, 2, 3
"""


def passenger_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's 300 most recently scanned bags, per flight and overall."""
    bags = panels.most_recent_bags(_passenger_views(spark, data_dir), PASSENGER_VIEW)
    output_cols = [
        "bag_id",
        "flight_id",
        "stage",
        "airport",
        "event_type",
        "event_time",
    ]
    return bags.select(*PASSENGER_VIEW, "row_no", *output_cols)


PASSENGER_BAGS_SQL = f"""{_WITH_VIEWS}
SELECT customer_id, flight_filter,
       (row_number() OVER (PARTITION BY customer_id, flight_filter
                           ORDER BY event_time DESC, bag_id))::INT AS row_no,
       bag_id, flight_id, stage, airport, event_type, event_time
FROM passenger_views QUALIFY row_no <= 300
"""


def passenger_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's 50 most recent disrupted itineraries, per flight and overall."""
    status = serving.build_itinerary_status(inputs.scans(spark, data_dir))
    return panels.disrupted_itineraries(
        _passenger_views(spark, data_dir), status, PASSENGER_VIEW
    )


PASSENGER_ITINERARIES_SQL = f"""{_WITH_VIEWS}
SELECT customer_id, flight_filter,
       (row_number() OVER (PARTITION BY customer_id, flight_filter
                           ORDER BY latest_event_time DESC, itinerary_id))::INT AS row_no,
       statuses.*
FROM (SELECT DISTINCT customer_id, flight_filter, itinerary_id FROM passenger_views)
JOIN statuses USING (itinerary_id) QUALIFY row_no <= 50
"""


def passenger_scans_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Count each passenger's scans per minute over the last seven days, per flight and overall."""
    views = panels.passenger_views(_recent_events(spark, data_dir, as_of))
    counts = panels.scans_per_minute(views, as_of - LOOKBACK, as_of, PASSENGER_VIEW)
    return counts.withColumnRenamed("flight_filter", "flight_id")


PASSENGER_SCANS_PER_MINUTE_SQL = f"""{_WITH_VIEWS}
SELECT customer_id, flight_id, minute_start, count(*) AS events
FROM (SELECT * FROM recent UNION ALL SELECT customer_id, '__all', minute_start FROM recent)
WHERE customer_id <> '' GROUP BY ALL
"""
