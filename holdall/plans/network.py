"""Flight network analysis: missed connections, route delivery, delay propagation and rerouting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdall.operators import connections, network
from holdall.plans import inputs
from holdall.plans.inputs import EXTRACT_END
from holdall.plans.shared_sql import AS_OF_SQL, WITH_TABLES

WITH_ATTEMPTS = f"""{WITH_TABLES},
attempts AS (
    SELECT c.* EXCLUDE (version_id), dep_time,
           NOT EXISTS (FROM flown f WHERE f.bag_id = c.bag_id AND f.flight_id = outbound_flight_id)
               AS missed
    FROM logged_connections c JOIN schedules s ON s.flight_id = outbound_flight_id
    WHERE c.version_id IN (SELECT min(version_id) FROM assignment_log GROUP BY bag_id)
      AND dep_time < {AS_OF_SQL}
      AND EXISTS (FROM flown f WHERE f.bag_id = c.bag_id AND f.flight_id = inbound_flight_id))"""
_WITH_LINKS = f"""{WITH_TABLES},
links AS (
    SELECT DISTINCT inbound_flight_id AS inbound, outbound_flight_id AS outbound
    FROM logged_connections SEMI JOIN assignments USING (version_id))"""


def missed_connections(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Count bags that flew inbound but missed their booked outbound flight, per flight pair."""
    routing_dfs = inputs.assignment_log(spark, data_dir), inputs.schedules(
        spark, data_dir
    )
    return connections.missed_connections(
        inputs.scans(spark, data_dir), *routing_dfs, as_of
    )


MISSED_CONNECTIONS_SQL = f"""{WITH_ATTEMPTS},
judged AS (
    SELECT *, bag_id IN (SELECT bag_id FROM current_legs) AND NOT EXISTS (
                  FROM current_legs l WHERE l.bag_id = a.bag_id AND flight_id = outbound_flight_id)
              AS rerouted
    FROM attempts a)
SELECT inbound_flight_id, outbound_flight_id, count(*) AS transfer_bags,
       count(*) FILTER (missed) AS missed_bags,
       count(*) FILTER (missed AND rerouted) AS rerouted_bags,
       (epoch_us(j.dep_time) - epoch_us(arr_time)) // 1000000 AS gap_sec
FROM judged j LEFT JOIN schedules ON flight_id = inbound_flight_id GROUP BY ALL
"""


def connection_rule_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Compute per-hub precision and recall of the 45-minute at-risk rule against actual misses."""
    routing_dfs = inputs.assignment_log(spark, data_dir), inputs.schedules(
        spark, data_dir
    )
    return connections.backtest_connection_rule(
        inputs.scans(spark, data_dir), *routing_dfs, as_of
    )


CONNECTION_RULE_BACKTEST_SQL = f"""{WITH_ATTEMPTS},
judged AS (
    SELECT coalesce(airport_origin, '') AS hub, missed AS was_missed,
           NOT EXISTS (FROM counted c
                       WHERE c.bag_id = a.bag_id AND c.flight_id = s.flight_id AND stage_rank >= 4
                         AND ingest_time <= bag_cutoff_time - INTERVAL 45 MINUTE) AS was_flagged
    FROM attempts a JOIN schedules s ON s.flight_id = outbound_flight_id
    WHERE bag_cutoff_time IS NOT NULL)
SELECT hub, count(*) AS connections, count(*) FILTER (was_flagged) AS flagged,
       count(*) FILTER (was_missed) AS missed,
       count(*) FILTER (was_flagged AND was_missed) AS caught,
       caught / nullif(flagged, 0) AS "precision", caught / nullif(missed, 0) AS recall
FROM judged GROUP BY 1
"""


def route_delivery_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Count assigned, flown and left-behind bags per route and day, with rollup subtotals."""
    routing_dfs = inputs.assignments(spark, data_dir), inputs.schedules(spark, data_dir)
    return connections.route_delivery_rollup(
        inputs.scans(spark, data_dir), *routing_dfs, as_of
    )


ROUTE_DELIVERY_ROLLUP_SQL = f"""{WITH_TABLES},
pairs AS (
    SELECT DISTINCT bag_id, flight_id, strftime(dep_time, '%Y-%m-%d') AS day,
           coalesce(airport_origin, '') AS origin, coalesce(airport_dest, '') AS dest,
           flown.bag_id IS NOT NULL AS flew
    FROM current_legs JOIN schedules USING (flight_id) LEFT JOIN flown USING (bag_id, flight_id)
    WHERE dep_time < {AS_OF_SQL}),
grains(grain, dep_date, airport_origin, airport_dest, flight_id, flew) AS (
    SELECT 'route', day, origin, dest, flight_id, flew FROM pairs
    UNION ALL SELECT 'origin', day, origin, '__all', flight_id, flew FROM pairs
    UNION ALL SELECT 'day', day, '__all', '__all', flight_id, flew FROM pairs
    UNION ALL SELECT 'total', '__all', '__all', '__all', flight_id, flew FROM pairs)
SELECT grain, dep_date, airport_origin, airport_dest, count(DISTINCT flight_id) AS flights,
       count(*) AS assigned_bags, count(*) FILTER (flew) AS flown_bags,
       1000 * (assigned_bags - flown_bags) / assigned_bags AS left_per_thousand
FROM grains GROUP BY 1, 2, 3, 4
"""


def connected_flight_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of flights linked by transfer bags."""
    return network.flight_groups(inputs.assignments(spark, data_dir))


CONNECTED_FLIGHT_GROUPS_SQL = f"""{_WITH_LINKS},
both_ways(one, other) AS (
    SELECT inbound, outbound FROM links UNION SELECT outbound, inbound FROM links),
reach(flight_id, reached) AS (
    SELECT flight_id, flight_id FROM current_legs WHERE flight_id <> ''
    UNION SELECT flight_id, other FROM reach JOIN both_ways ON one = reached)
SELECT flight_id, min(reached) AS group_id, count(*) AS group_flights,
       (SELECT count(*) FROM both_ways WHERE one = flight_id) AS direct_links
FROM reach GROUP BY 1
"""


def connection_hold_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's hold time, assuming every flight waits for its transfer bags."""
    routing_dfs = inputs.assignments(spark, data_dir), inputs.schedules(spark, data_dir)
    return network.connection_holds(*routing_dfs)


CONNECTION_HOLD_PROPAGATION_SQL = f"""{_WITH_LINKS},
flights AS (
    SELECT flight_id, floor(epoch(dep_time))::BIGINT AS dep, floor(epoch(arr_time))::BIGINT AS arr,
           floor(epoch(bag_cutoff_time))::BIGINT AS cutoff
    FROM schedules WHERE dep + arr + cutoff IS NOT NULL),
feeds AS (
    SELECT inbound, outbound, a.arr + 45 * 60 - b.cutoff AS shortfall
    FROM links JOIN flights a ON a.flight_id = inbound JOIN flights b ON b.flight_id = outbound
    WHERE a.dep < b.dep),
demands(flight_id, demand) AS (
    SELECT flight_id, 0::BIGINT FROM flights
    UNION SELECT outbound, demand + shortfall FROM demands JOIN feeds ON inbound = flight_id
    WHERE demand + shortfall > 0),
holds AS (SELECT flight_id, max(demand) AS hold_sec FROM demands GROUP BY 1),
causes AS (
    SELECT outbound AS flight_id, min(inbound) AS held_for
    FROM feeds JOIN holds a ON a.flight_id = inbound JOIN holds b ON b.flight_id = outbound
    WHERE b.hold_sec > 0 AND b.hold_sec = a.hold_sec + shortfall GROUP BY 1),
chains(flight_id, chain_length) AS (
    SELECT flight_id, 0 FROM holds WHERE hold_sec = 0
    UNION SELECT causes.flight_id, chain_length + 1
    FROM chains JOIN causes ON held_for = chains.flight_id)
SELECT flight_id, hold_sec, held_for, chain_length
FROM holds LEFT JOIN causes USING (flight_id) JOIN chains USING (flight_id)
"""


def reroute_earliest_arrival(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_END
) -> DataFrame:
    """Find each stranded bag's earliest arrival at its final destination on scheduled flights."""
    scans = inputs.scans(spark, data_dir)
    schedules = inputs.schedules(spark, data_dir)
    stranded = network.stranded_bags(
        scans, inputs.assignments(spark, data_dir), schedules, as_of
    )
    return network.earliest_arrivals(stranded, schedules)


REROUTE_EARLIEST_ARRIVAL_SQL = f"""{WITH_TABLES},
indexed AS (
    SELECT *, first_value(dest) OVER (PARTITION BY bag_id ORDER BY leg_index DESC, place)
                  AS final_dest
    FROM current_legs WHERE leg_index IS NOT NULL),
stranded AS (
    SELECT bag_id, flight_id AS missed_flight_id, origin AS stranded_at, final_dest, dep_time
    FROM indexed JOIN schedules USING (flight_id)
    ANTI JOIN (FROM scans WHERE stage_rank >= 5) USING (bag_id, flight_id) WHERE dep_time < {AS_OF_SQL}
    QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY leg_index, place) = 1),
reach(stranded_at, dep_time, airport, ready, flights) AS (
    SELECT stranded_at, dep_time, stranded_at, dep_time, 0 FROM stranded
    UNION SELECT stranded_at, r.dep_time, airport_dest, min(arr_time), flights + 1
    FROM reach r JOIN schedules ON airport_origin = airport
    WHERE bag_cutoff_time >= ready + INTERVAL 45 MINUTE AND bag_cutoff_time < arr_time
    GROUP BY ALL)
SELECT bag_id, missed_flight_id, s.stranded_at, final_dest, ready AS earliest_arrival,
       flights AS flights_needed
FROM stranded s LEFT JOIN reach r
    ON r.stranded_at = s.stranded_at AND r.dep_time = s.dep_time
   AND airport = final_dest AND flights > 0
QUALIFY row_number() OVER (PARTITION BY bag_id ORDER BY ready, flights) = 1
"""
