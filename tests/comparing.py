"""Assertion helpers that compare DataFrames with expected rows from DuckDB or pure Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10)
    return found == expected


def assert_rows_equal(found: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a relative tolerance."""
    found = _sort_rows(found.collect() if isinstance(found, DataFrame) else found)
    expected = _sort_rows(expected)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(found: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for `sql`."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert found.dtypes == list(
        zip(expected.columns, types)
    ), f"{found.dtypes} != {types}"
    assert_rows_equal(found, expected.fetchall())
