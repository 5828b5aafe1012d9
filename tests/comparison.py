"""Assertions that compare results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from duewatch.queries import sql


def run_statement(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query's SQL statement in DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    result = connection.sql(sql.load_statement(query_name))
    return list(result.columns), result.fetchall()


def assert_matches_statement(actual: DataFrame, query_name: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_statement(query_name, data_dir)
    assert actual.columns == expected_columns
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(r.values() if isinstance(r, dict) else r) for r in rows), key=_sort_key
    )


def _sort_key(value):
    """Return a sort key that orders both sides consistently despite floating-point error."""
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{round(value * math.pi, 8):.7g}")
    return (0, 0) if value is None else (1, value)


def _is_close(value, expected, tolerance: float) -> bool:
    if isinstance(value, (tuple, list)) and isinstance(expected, (tuple, list)):
        same_length = len(value) == len(expected)
        return same_length and all(
            _is_close(a, b, tolerance) for a, b in zip(value, expected)
        )
    if isinstance(value, float) and expected is not None:
        return math.isclose(value, expected, rel_tol=tolerance, abs_tol=tolerance)
    return value == expected
