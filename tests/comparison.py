"""Helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rimeway.plain_sql import with_definitions

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    'STRUCT(hour_of_day INTEGER, "value" DOUBLE)[]': "array<struct<hour_of_day:int,value:double>>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a query with the shared SQL definitions against ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_definitions(query)).fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    flat_rows = map(_flatten, rows.collect() if isinstance(rows, DataFrame) else rows)

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(flat_rows, key=sort_key)


def _flatten(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(leaf for item in value for leaf in _flatten(item))
    return (value,)


def _is_close(actual_row: tuple, expected_row: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    return len(actual_row) == len(expected_row) and all(
        map(values_match, actual_row, expected_row)
    )
