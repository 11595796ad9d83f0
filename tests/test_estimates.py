"""Tests for sketch accuracy against exact results and model performance on held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from holdall import vocabulary as V
from holdall.models import carousel_wait, checkin_load, missed_connection, reader_health
from holdall.operators import sketches
from holdall.plans import estimates, inputs
from holdall.plans.estimates import TEST_PERIOD_START
from holdall.plans.network import WITH_ATTEMPTS
from holdall.plans.shared_sql import EPOCH, WITH_TABLES
from tests.comparing import (
    assert_results_equal,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)
from tests.rows import (
    NOON,
    assignment,
    assignments,
    at,
    scan,
    scans,
    schedule,
    schedules,
)


@pytest.fixture(params=["large_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""{WITH_TABLES}
        SELECT coalesce(place, '__all'), coalesce(day, '__all'), count(*) AS scans,
               count(DISTINCT bag_id) AS bags, count(DISTINCT nullif(customer_id, '')) AS customers
        FROM (SELECT *, coalesce(airport, '') AS place, strftime(event_time, '%Y-%m-%d') AS day
              FROM counted)
        GROUP BY CUBE (place, day)"""
    estimated = collect_sorted_tuples(estimates.approx_distinct_bags(spark, data_dir))
    for estimate, exact in zip(
        estimated, collect_sorted_tuples(run_sql(data_dir, query)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert all(
            abs(e - x) <= max(2, 0.05 * x) for e, x in zip(estimate[3:], exact[3:])
        )


def test_distinct_counts_are_unaffected_by_duplicates_or_partitioning(spark, large_dir):
    scans_df = inputs.scans(spark, large_dir).select(
        "airport", "event_time", "bag_id", "customer_id"
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(
            sketches.distinct_rollups(sketches.daily_sketches(df)).drop("scans")
        )
        for df in (scans_df, scans_df.union(scans_df).repartition(7))
    )
    assert baseline == with_duplicates


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"""{WITH_TABLES}
        SELECT coalesce(place, '__all'), coalesce(reader, '__all'), list(delay ORDER BY delay)
        FROM (SELECT coalesce(airport, '') AS place, coalesce(reader_type, '') AS reader,
                     (epoch_us(ingest_time) - epoch_us(event_time)) / 1000000 AS delay
              FROM scans WHERE event_time > {EPOCH})
        GROUP BY GROUPING SETS ((place, reader), ())"""
    estimated = collect_sorted_tuples(estimates.approx_ingest_delay(spark, data_dir))
    for row, (*group, delays) in zip(
        estimated, collect_sorted_tuples(run_sql(data_dir, query)), strict=True
    ):
        n = len(delays)
        assert row[:4] == (*group, n, sum(delay > 60 for delay in delays))
        for estimate, p in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            min_rank = math.floor((p - 0.005) * n)
            max_rank = math.ceil((p + 0.005) * n) + 1
            assert (
                delays[max(min_rank, 1) - 1] <= estimate <= delays[min(max_rank, n) - 1]
            )


def assert_heavy_hitters(heavy_hitters, source_df, columns):
    total = source_df.count()
    heavy_hitters = {
        (column, value): (count, n)
        for column, value, count, n in collect_sorted_tuples(heavy_hitters)
    }
    assert heavy_hitters
    for column in columns:
        for value, count in collect_sorted_tuples(
            source_df.filter(F.col(column) != "").groupBy(column).count()
        ):
            if (column, value) in heavy_hitters:
                estimate, n = heavy_hitters.pop((column, value))
                assert n == total and count >= 0.005 * total
                assert abs(estimate - count) <= math.ceil(0.0025 * total)
            else:
                assert count < 0.01 * total
    assert not heavy_hitters


def test_finds_heavy_hitters_in_scan_feed(spark, data_dir):
    heavy_hitters_df = estimates.approx_heavy_keys(spark, data_dir)
    assert_heavy_hitters(
        heavy_hitters_df, inputs.scans(spark, data_dir), sketches.FLOOD_COLUMNS
    )


def test_finds_heavy_hitters_in_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    tags_df = spark.range(300_000, numPartitions=5).selectExpr(
        """CASE WHEN id < 3000 THEN 'early burst' WHEN id % 99 = 0 THEN 'thin trickle'
                WHEN id % 211 = 0 THEN 'too light' WHEN id % 7 = 0 THEN NULL
                ELSE string(id) END AS tag"""
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(tags_df, ["tag"]), tags_df, ["tag"]
    )


def compute_roc_auc(rows: list[dict]) -> float:
    negative_scores = sorted(
        row["miss_probability"] for row in rows if not row["missed"]
    )
    positive_scores = [row["miss_probability"] for row in rows if row["missed"]]
    ranks = [
        (bisect_left(negative_scores, p) + bisect_right(negative_scores, p)) / 2
        for p in positive_scores
    ]
    return statistics.mean(ranks) / len(negative_scores)


def predict_missed_connections(spark, data_dir, output_dir, scans_df):
    plan_logs = inputs.assignment_log(spark, data_dir), inputs.schedule_log(
        spark, data_dir
    )
    return missed_connection.predict_missed_connection(
        scans_df, *plan_logs, str(output_dir), TEST_PERIOD_START, NOON
    )


def test_scores_every_connection_with_known_outcome(spark, data_dir):
    query = f"""{WITH_ATTEMPTS}
        SELECT bag_id, inbound_flight_id, outbound_flight_id,
               if(dep_time < '2026-03-08', 'train', 'test') AS split_name, missed
        FROM attempts"""
    scored_df = estimates.predict_missed_connection(spark, data_dir)
    assert_results_equal(scored_df.drop("miss_probability"), run_sql(data_dir, query))
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_tuples(scored_df, "miss_probability")
    )


def test_missed_connection_model_generalizes_without_label_leakage(
    spark, large_dir, tmp_path
):
    scans_df = inputs.scans(spark, large_dir)
    scored_df, report_df = predict_missed_connections(
        spark, large_dir, tmp_path, scans_df
    )
    test_rows = collect_records(scored_df.filter("split_name = 'test'"))
    (metrics,) = collect_records(report_df)
    assert compute_roc_auc(test_rows) >= 0.62
    assert metrics["test_auc"] == pytest.approx(compute_roc_auc(test_rows), abs=0.005)
    assert abs(metrics["test_mean_probability"] - metrics["test_miss_rate"]) <= 0.1

    def select_bag_flight_keys(condition: str, direction: str):
        return scored_df.filter(condition).selectExpr(
            "bag_id", f"{direction}_flight_id AS flight_id"
        )

    test_keys_df = select_bag_flight_keys("split_name = 'test'", "outbound").subtract(
        select_bag_flight_keys("true", "inbound")
    )
    filtered_scans_df = scans_df.join(
        test_keys_df, ["bag_id", "flight_id"], "left_anti"
    )
    relabelled_df, _ = predict_missed_connections(
        spark, large_dir, tmp_path, filtered_scans_df
    )
    assert relabelled_df.filter("missed").count() > scored_df.filter("missed").count()
    assert_results_equal(relabelled_df.drop("missed"), scored_df.drop("missed"))


def test_single_class_training_data_yields_constant_probability(spark, tmp_path):
    scored_df, report_df = missed_connection.predict_missed_connection(
        scans(spark, scan(V.LOADED), scan(V.LOADED, bag_id="B2")),
        assignments(
            spark, assignment("B1", "F1", "early"), assignment("B2", "F1", "late")
        ),
        schedules(spark, schedule("early", -9_000), schedule("late", -60)),
        str(tmp_path),
        TEST_PERIOD_START,
        NOON,
    )
    assert (
        collect_sorted_tuples(scored_df, "miss_probability")
        == [(pytest.approx(2 / 3),)] * 2
    )
    assert collect_sorted_tuples(report_df, "test_auc") == [(None,)]


def test_predicts_carousel_wait_for_every_delivered_bag(spark, data_dir):
    query = f"""{WITH_TABLES}
        SELECT bag_id, flight_id, min(event_time) FILTER (stage_rank = 6) AS offloaded_at,
               if(offloaded_at < '2026-03-08', 'train', 'test') AS split_name,
               (epoch_us(min(event_time) FILTER (stage_rank = 7)) - epoch_us(offloaded_at))
                   / 1000000 AS wait_sec
        FROM counted WHERE flight_id <> '' GROUP BY 1, 2 HAVING wait_sec > 0"""
    scored_df = estimates.predict_carousel_wait(spark, data_dir)
    assert_results_equal(scored_df.drop("predicted_sec"), run_sql(data_dir, query))
    assert all(
        0 <= seconds < math.inf
        for (seconds,) in collect_sorted_tuples(scored_df, "predicted_sec")
    )


def test_carousel_wait_model_beats_median_baseline_on_test_split(
    spark, large_dir, tmp_path
):
    scans_df = inputs.scans(spark, large_dir)
    scored_df, report_df = carousel_wait.predict_carousel_wait(
        scans_df, str(tmp_path), TEST_PERIOD_START
    )
    train_rows, test_rows = (
        collect_records(scored_df.filter(F.col("split_name") == split))
        for split in ("train", "test")
    )
    median = statistics.median(row["wait_sec"] for row in train_rows)
    model_mae = statistics.mean(
        abs(row["wait_sec"] - row["predicted_sec"]) for row in test_rows
    )
    baseline_mae = statistics.mean(abs(row["wait_sec"] - median) for row in test_rows)
    assert model_mae <= 0.8 * baseline_mae
    assert collect_sorted_tuples(report_df)[0] == pytest.approx(
        (len(test_rows), model_mae, baseline_mae), rel=0.01
    )


def test_carousel_wait_uses_default_without_training_data(spark, tmp_path):
    scans_df = scans(spark, scan(V.OFFLOADED, 0), scan(V.CAROUSEL_ARRIVED, 7))
    scored_df, _ = carousel_wait.predict_carousel_wait(
        scans_df, str(tmp_path), datetime(2020, 1, 1)
    )
    assert collect_sorted_tuples(scored_df, "predicted_sec") == [
        (carousel_wait.DEFAULT_WAIT_SEC,)
    ]


def test_only_faulty_readers_are_flagged_and_ranked_first(spark, tmp_path):
    rng, rows = random.Random(5), []
    for scan_point in [
        "low_confidence",
        "delayed",
        "repeated",
        *(f"healthy{n}" for n in range(40)),
    ]:
        for _ in range(80):
            symptom_rates = {
                name: 0.4 if name == scan_point else 0.02
                for name in reader_health.SYMPTOMS
            }
            symptoms = {
                name for name in symptom_rates if rng.random() < symptom_rates[name]
            }
            row = scan(
                V.INDUCTED,
                scan_point_id=scan_point,
                confidence=(
                    0.6 if "low_confidence" in symptoms else rng.uniform(0.93, 1)
                ),
                ingest_time=at(5 if "delayed" in symptoms else 0.5),
            )
            rows += [row] * (2 if "repeated" in symptoms else 1)
    rows += [scan(V.INDUCTED, scan_point_id="one bad read", confidence=0.1), scan(None)]

    ranked = collect_records(
        reader_health.rank_scan_points(scans(spark, *rows), str(tmp_path)).rows
    )

    flagged = {
        r["scan_point_id"]: r["main_symptom"] for r in ranked if r["needs_maintenance"]
    }
    assert flagged == {symptom: symptom for symptom in reader_health.SYMPTOMS}
    assert {row["scan_point_id"] for row in ranked if row["row_no"] <= 3} == set(
        flagged
    )
    assert sorted(row["row_no"] for row in ranked) == list(range(1, 45))


def test_flags_low_confidence_readers_in_scan_feed(spark, large_dir):
    query = """
        SELECT scan_point_id, median(confidence) < 0.9 FROM bag_scans
        WHERE scan_point_id <> '' GROUP BY 1 HAVING count(*) >= 30"""
    expected_flags = dict(collect_sorted_tuples(run_sql(large_dir, query)))
    ranked_df = estimates.scan_point_anomalies(spark, large_dir)
    actual_flags = dict(
        collect_sorted_tuples(ranked_df, "scan_point_id", "needs_maintenance")
    )
    assert any(expected_flags.values())
    assert {
        scan_point: actual_flags[scan_point] for scan_point in expected_flags
    } == expected_flags


def test_checkin_counts_and_forecasts_cover_every_airport_hour(spark, data_dir):
    query = f"""{WITH_TABLES},
        firsts AS (
            SELECT airport_origin AS airport, date_trunc('hour', min(event_time)) AS hour_start
            FROM counted JOIN schedules USING (flight_id) WHERE stage_rank = 1
            GROUP BY airport_origin, flight_id, bag_id)
        SELECT airport, hour_start,
               CASE WHEN hour_start < '2026-03-08' THEN 'train'
                    WHEN hour_start < '2026-03-10 12:00' THEN 'test'
                    ELSE 'future' END AS split_name,
               CASE WHEN split_name <> 'future' THEN count(firsts.airport) END AS check_ins
        FROM (SELECT DISTINCT airport_origin AS airport FROM schedules WHERE airport_origin <> '')
        CROSS JOIN range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-10 18:00', INTERVAL 1 HOUR)
            AS hours(hour_start)
        LEFT JOIN firsts USING (airport, hour_start) GROUP BY 1, 2"""
    forecast_df = estimates.forecast_checkin_load(spark, data_dir)
    assert_results_equal(
        forecast_df.drop("predicted_check_ins"), run_sql(data_dir, query)
    )
    assert all(
        0 <= value < math.inf
        for (value,) in collect_sorted_tuples(forecast_df, "predicted_check_ins")
    )


def test_checkin_forecast_beats_baseline_without_data_leakage(
    spark, large_dir, tmp_path
):
    def run_forecast(scans_df, run_name):
        schedules_df = inputs.schedules(spark, large_dir)
        time_bounds = (inputs.EXTRACT_START, TEST_PERIOD_START, NOON)
        return checkin_load.forecast_checkin_load(
            scans_df, schedules_df, str(tmp_path / run_name), *time_bounds
        )

    scans_df = inputs.scans(spark, large_dir)
    full_result = run_forecast(scans_df, "full")
    train_only_result = run_forecast(
        scans_df.filter(F.col("event_time") < TEST_PERIOD_START), "blind"
    )
    (metrics,) = collect_records(full_result.report)
    assert metrics["model_mae"] <= 0.6 * metrics["baseline_mae"]
    assert_results_equal(
        full_result.rows.drop("check_ins"), train_only_result.rows.drop("check_ins")
    )
