"""Tests that compare each plan's result with its reference SQL."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from holdall import plans
from tests.comparing import assert_results_equal, run_sql
from tests.rows import write_tables

CATALOG = plans.catalog()
WITH_SQL = [name for name, plan in CATALOG.items() if plans.get_reference_sql(plan)]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", autouse=True)
def check_every_write():
    """Check writes for forbidden operators too, since a plan's result may just read them back."""

    def with_operator_check(write):
        def wrapper(writer, *args, **kwargs):
            assert_no_forbidden_operators(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patcher:
        for name in ("save", "parquet"):
            patcher.setattr(
                DataFrameWriter,
                name,
                with_operator_check(getattr(DataFrameWriter, name)),
            )
        yield


def assert_no_forbidden_operators(df):
    executed_plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in FORBIDDEN_OPERATORS if operator in executed_plan
    ]


def check_against_sql(spark, data_dir, name):
    result_df = CATALOG[name](spark, data_dir)
    expected = run_sql(data_dir, plans.get_reference_sql(CATALOG[name]))

    assert len(expected) > 0, "these tables do not exercise the plan"
    assert_results_equal(result_df, expected)
    assert_no_forbidden_operators(result_df)


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql_on_sample_data(
    side_by_side, spark, sample_dir, name
):
    side_by_side(partial(check_against_sql, spark, sample_dir))


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql_on_edge_case_data(
    side_by_side, spark, hostile_dir, name
):
    side_by_side(partial(check_against_sql, spark, hostile_dir))


@pytest.mark.parametrize("name", sorted(set(CATALOG) - {"prepare_schedule"}))
def test_plan_handles_empty_tables(side_by_side, spark, empty_dir, name):
    def check(name):
        result_df = CATALOG[name](spark, empty_dir)
        if name in WITH_SQL:
            assert_results_equal(
                result_df, run_sql(empty_dir, plans.get_reference_sql(CATALOG[name]))
            )
        else:
            assert result_df.isEmpty()

    side_by_side(check)
