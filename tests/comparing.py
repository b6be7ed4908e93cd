"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offercast.queries.expected import build_expected_sql
from offercast.queries.portfolio import TABLES


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB reference query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if Path(path := f"{data_dir}/{table}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(build_expected_sql(name)))


def table_to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(table_to_rows(table), table_to_rows(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual_rows, expected_rows = (
        sorted(
            table_to_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
