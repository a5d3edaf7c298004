"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from fleetpace.queries.catalog import with_shared_definitions
from fleetpace.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows of a DataFrame or iterable as plain tuples."""
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    float_values = tuple(
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    )
    return non_float_key, tuple(float(f"{value:.7e}") for value in float_values)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def rows_match(actual: Sequence, expected: Sequence) -> bool:
    return len(actual) == len(expected) and all(map(_values_match, actual, expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert rows_match(row, expected_row), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql_with_shared_definitions(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB with the shared SQL definitions (fixes, legs, etc.) and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_definitions(sql)).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual, expected.fetchall())
