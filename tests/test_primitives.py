"""Tests that compare the skew-safe operators with naive in-memory implementations."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdall.operators import graphs
from holdall.operators.keyed import with_global_row_number, top_n_per_key
from holdall.operators.ordered import as_of_values, with_preceding_aggregates
from holdall.operators.quantiles import exact_percentiles
from tests.comparing import collect_sorted_tuples
from tests.rows import at


def table(spark, columns: str, rows: list[tuple]):
    arrays = [pa.array(values) for values in zip(*rows)]
    timestamp_type = pa.timestamp("us", "UTC")
    utc_arrays = [
        a.cast(timestamp_type) if pa.types.is_timestamp(a.type) else a for a in arrays
    ]
    return spark.createDataFrame(pa.table(utc_arrays, columns.split()))


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each intermediate result that a graph algorithm materializes."""
    labels, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda *args: labels.append(args[1]) or materialize(*args),
    )
    return labels


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_key(spark, limit):
    df = spark.range(5_000, numPartitions=3).withColumn("key", F.col("id") < 4_998)
    expected = [(4_997 - i, True, i + 1) for i in range(limit)]
    expected += [(4_999, False, 1), (4_998, False, 2)]
    assert collect_sorted_tuples(
        top_n_per_key(df, ["key"], [F.desc("id")], limit)
    ) == sorted(expected)


def test_global_row_number_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3_000).withColumn("tie", F.col("id") % 3)
    sorted_ids = sorted(range(3_000), key=lambda i: (-(i % 3), i))
    numbered_df = with_global_row_number(df, [F.desc("tie"), F.asc("id")])
    assert collect_sorted_tuples(numbered_df, "row_no", "id") == list(
        enumerate(sorted_ids, start=1)
    )


@pytest.mark.parametrize("descending", [False, True])
def test_with_preceding_aggregates(spark, dice, descending):
    rows = [
        (dice.choice("aab"), index, dice.choice([None, *range(-5, 9)]))
        for index in range(200)
    ]
    aggregates = {
        "sum": (F.sum, "value"),
        "max": (F.max, "value"),
        "min": (F.min, "value"),
    }
    bucket = F.floor(F.col("place") / 7)
    result_df = with_preceding_aggregates(
        table(spark, "key place value", rows),
        ["key"],
        ["place"],
        bucket,
        aggregates,
        descending,
    )
    expected = []
    for key, index, value in rows:
        preceding_rows = rows[index + 1 :] if descending else rows[:index]
        preceding_values = [
            v for k, _, v in preceding_rows if k == key and v is not None
        ]
        max_and_min = max(preceding_values, default=None), min(
            preceding_values, default=None
        )
        expected.append((key, index, value, sum(preceding_values), *max_and_min))
    assert collect_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_values(spark, dice, ahead):
    events = [
        (dice.choice("ab"), at(dice.randrange(90)), dice.randrange(1_000))
        for _ in range(40)
    ]
    lookups = [(dice.choice("abc"), at(dice.randrange(-5, 95))) for _ in range(150)]
    input_dfs = table(spark, "key time", lookups), table(
        spark, "key time value", events
    )
    expected = []
    for key, time in set(lookups):
        candidates = [
            v for k, t, v in events if k == key and (t >= time if ahead else t <= time)
        ]
        expected.append((key, time, (min if ahead else max)(candidates, default=None)))
    assert collect_sorted_tuples(
        as_of_values(*input_dfs, ["key"], "time", "value", ahead)
    ) == sorted(expected)


def test_exact_percentiles(spark, dice):
    groups = {
        "single": [4.0],
        "tied": [60.0] * 500 + [60.001] * 55,
        "ten": [float(n) for n in range(1, 11)],
        "wide": [dice.lognormvariate(5, 3) for _ in range(2_000)],
        "narrow": [dice.uniform(100, 100.1) for _ in range(777)],
    }
    df = table(
        spark, "key value", [(key, v) for key, values in groups.items() for v in values]
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert collect_sorted_tuples(
        exact_percentiles(df, ["key"], "value", percentiles)
    ) == sorted(expected)


def test_connected_components_on_chain_star_and_ring(spark, dice, passes):
    nodes = dice.sample(range(10_000), 700)
    chain = nodes[:500]
    star = nodes[500:650]
    ring = nodes[650:]
    edges = [*zip(chain, chain[1:]), *((star[0], n) for n in star[1:])]
    edges += zip(ring, ring[1:] + ring[:1])
    undirected_edges_df = table(
        spark, "node neighbour", edges + [(b, a) for a, b in edges]
    )

    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert collect_sorted_tuples(
        graphs.connected_components(undirected_edges_df)
    ) == sorted(expected)
    assert len(passes) < 20


def heaviest(edges: list[tuple]) -> list[tuple]:
    path_weights = {}
    for source, node, weight in sorted(edges):
        path_weights[node] = max(
            path_weights.get(node, 0), path_weights.get(source, 0) + weight
        )
    return sorted(path_weights.items())


def test_heaviest_paths_on_random_dag(spark, dice):
    edges = [(n, n + dice.randint(1, 6), dice.randint(-9, 7)) for n in [*range(80)] * 2]
    path_weights_df = graphs.heaviest_paths(table(spark, "source node weight", edges))
    assert collect_sorted_tuples(path_weights_df) == heaviest(edges)


def test_delay_propagates_through_long_chain_in_few_iterations(spark, passes):
    edges = [(0, 1, 60)] + [(n, n + 1, 0) for n in range(1, 500)]
    path_weights_df = graphs.heaviest_paths(table(spark, "source node weight", edges))
    assert collect_sorted_tuples(path_weights_df) == heaviest(edges)
    assert len(passes) < 15


def test_with_depth_on_deep_forest(spark, passes):
    forest_df = table(
        spark, "node parent", [(n, n - 1) for n in range(1, 300)] + [(900, 800)]
    )
    depths = collect_sorted_tuples(graphs.with_depth(forest_df), "node", "depth")
    assert depths == [(n, n) for n in range(1, 300)] + [(900, 1)]
    assert len(passes) < 15
