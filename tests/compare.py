"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from snapledger.queries import with_shared_sql
from snapledger.queries.inputs import SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str, uses: str = "") -> list[tuple]:
    """Run a query and return its rows. The query may reference the shared views named in `uses`."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_sql(f"-- uses: {uses}\n{sql}")).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return non_float_keys, float_keys


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding in sums."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_schema = list(zip(expected.columns, expected_types))
        assert (
            actual_df.dtypes == expected_schema
        ), f"{actual_df.dtypes} != {expected_schema}"
        assert_same_rows(actual_df.collect(), expected.fetchall())
