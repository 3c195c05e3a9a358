"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

from daybook.sources.datasets import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )
