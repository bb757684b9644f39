"""Order-insensitive result assertions and helpers for running the jobs' reference SQL."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.builders import TABLE_SCHEMAS

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(statement)


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error does not reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by summation rounding error."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the SQL statement's result."""
    result = run_sql(statement, data_dir)
    actual_columns = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    expected_columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert (
        actual_columns == expected_columns
    ), f"found {actual_columns}, expected {expected_columns}"
    assert_rows(actual, result.fetchall())
