"""Build a rolling schedule with bag cutoffs from raw departure board pages."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from holdall.functions.times import DAY, MINUTE, to_micros, shift_time, utc_date
from holdall.functions.values import map_value
from holdall.operators.keyed import skew_safe_join
from holdall.sources.decoding import with_parsed_json

# Defaults for values missing from both the feed and the lookup tables.
UNKNOWN_AIRLINE = "XX"
DEFAULT_SEATS = 190
BLOCK_MINUTES_BY_CLASS = {"short": 140, "medium": 240, "long": 520}

CUTOFF_BEFORE_DEPARTURE = timedelta(minutes=45)
SCHEDULE_DAYS = 7

# Valid timestamp range in epoch seconds (years 1 to 9999).
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def flatten_feed(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per item, setting `reject_reason` on invalid rows.

    A page that is not a complete JSON array produces a single row with `item_no` 0.
    """

    def get_string(path: str) -> Column:
        return F.try_variant_get("item", f"$.flight.{path}", "string")

    def get_code(path: str) -> Column:
        return F.nullif(get_string(path), F.lit(""))

    def get_timestamp(path: str) -> Column:
        seconds = F.nullifzero(F.try_variant_get("item", f"$.flight.{path}", "bigint"))
        return F.when(
            seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds)
        )

    parsed = with_parsed_json(pages, "items", "page_json", ArrayType(VariantType()))
    items = parsed.select(
        "page_id",
        "airport",
        F.col("items").isNull().alias("is_broken"),
        F.posexplode_outer("items").alias("place", "item"),
    ).filter(F.col("is_broken") | F.col("place").isNotNull())
    airline = F.coalesce(get_code("airline.code.iata"), F.lit(UNKNOWN_AIRLINE))
    flights = items.select(
        "page_id",
        F.zeroifnull(F.col("place") + 1).alias("item_no"),
        F.col("airport").alias("airport_origin"),
        get_code("identification.number.default").alias("flight_number"),
        F.when(~F.col("is_broken"), airline).alias("airline"),
        get_code("airport.destination.code.iata").alias("airport_dest"),
        get_timestamp("time.scheduled.departure").alias("dep_time"),
        get_timestamp("time.scheduled.arrival").alias("arr_time"),
        get_string("airport.origin.info.terminal").alias("terminal"),
        get_string("airport.origin.info.gate").alias("gate"),
        get_string("aircraft.model.code").alias("aircraft_code"),
    )
    return flights.withColumn(
        "reject_reason",
        F.when(F.col("item_no") == 0, "broken_page")
        .when(F.isnull("flight_number"), "no_number")
        .when(F.isnull("airport_dest"), "no_destination")
        .when(F.isnull("dep_time"), "no_departure"),
    )


def classify_routes(flights: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add the destination's `route_class` and typical `block_minutes`. Defaults to short-haul."""
    routes = destinations.withColumnRenamed("airport", "airport_dest")
    route_class = F.when(F.col("long_haul"), "long").when(
        F.col("medium_haul"), "medium"
    )
    return flights.join(routes, "airport_dest", "left").select(
        *flights.columns,
        route_class.otherwise("short").alias("route_class"),
        "block_minutes",
    )


def impute_arrival(flights: DataFrame) -> DataFrame:
    """Impute a null `arr_time` from the destination's block time, or the route class default."""
    block_minutes = F.coalesce(
        "block_minutes", map_value("route_class", BLOCK_MINUTES_BY_CLASS)
    )
    estimated_arrival = _add_interval("dep_time", block_minutes, MINUTE)
    return flights.withColumn(
        "arr_time", F.coalesce("arr_time", estimated_arrival)
    ).drop("block_minutes")


def with_capacity(flights: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    capacity = F.coalesce("seats", F.lit(DEFAULT_SEATS)).alias("capacity")
    return flights.join(aircraft_types, "aircraft_code", "left").select(
        *flights.columns, capacity
    )


def build_rolling_schedule(
    flights: DataFrame, start_date: date, days: int = SCHEDULE_DAYS
) -> DataFrame:
    """Build a schedule from `start_date` by cycling through each airport's observed dates.

    With n observed dates, day i reuses the flights of date i mod n at the same times of day.
    Each resulting flight is assigned a `flight_id`.
    """
    if days < 1:
        raise ValueError(f"a schedule needs at least one day, not {days}")
    flights = flights.withColumn("base_date", utc_date("dep_time"))
    airport_window = Window.partitionBy("airport_origin")
    calendar = (
        flights.select("airport_origin", "base_date")
        .distinct()
        .withColumn(
            "turn", F.row_number().over(airport_window.orderBy("base_date")) - 1
        )
        .withColumn("cycle", F.count("*").over(airport_window).cast("int"))
        .filter(F.col("turn") < days)
        .withColumn("day", F.explode(F.sequence("turn", F.lit(days - 1), "cycle")))
        .select(
            "airport_origin",
            "base_date",
            F.date_add(F.lit(start_date), "day").alias("date"),
        )
    )
    offset_days = F.datediff("date", "base_date")
    route = F.concat_ws("->", "airport_origin", "airport_dest")
    schedule = skew_safe_join(
        flights, calendar, ["airport_origin", "base_date"], "inner"
    ).withColumns(
        {
            "flight_id": F.concat_ws(
                "|", "flight_number", F.col("date").cast("string"), route
            ),
            "dep_time": _add_interval("dep_time", offset_days, DAY),
            "arr_time": _add_interval("arr_time", offset_days, DAY),
        }
    )
    return schedule.drop("base_date", "date")


def with_bag_cutoff(
    flights: DataFrame, lead_time: timedelta = CUTOFF_BEFORE_DEPARTURE
) -> DataFrame:
    return flights.withColumn("bag_cutoff_time", shift_time("dep_time", -lead_time))


def _add_interval(time_col: str, count: Column, unit: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time_col) + count.cast("long") * to_micros(unit)
    )
