"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reeltally.queries import equivalent_sql
from tests.builders import SCHEMAS

GENRES_SQL = f"({equivalent_sql('shared/genres')})"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def open_warehouse(warehouse_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``warehouse_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(warehouse_dir) / f"{table}.parquet"
        if path.exists():
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    return connection


def run_reference_sql(warehouse_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``warehouse_dir`` and return the rows."""
    return open_warehouse(warehouse_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> list:
    """Build a row sort key that tolerates small floating-point differences.

    Multiplying by pi first keeps short decimals away from rounding boundaries.
    """
    key = []
    for value in row:
        if value is None or value != value:
            key.append((0, value is None))
        else:
            key.append(
                (1, round(value * math.pi, 6) if isinstance(value, float) else value)
            )
    return key


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, warehouse_dir: str | Path, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``sql`` on ``warehouse_dir``."""
    expected = open_warehouse(warehouse_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(actual_df, expected.fetchall())
