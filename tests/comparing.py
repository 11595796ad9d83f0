"""Helpers to run DuckDB SQL over Parquet tables and compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdall.sources.schemas import INPUT_TABLE_SCHEMAS


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow with naive UTC timestamps, regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, selecting only `columns` if given."""
    table = to_arrow_table(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match. Floats use a tolerance, as summation order can vary."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"got {actual.schema}, expected {expected.schema}"
    for got, wanted in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]
