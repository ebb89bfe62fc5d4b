"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgercast.sources import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in schemas.SCHEMAS_BY_TABLE:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values before floats, so that floating-point error cannot misalign rows."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    exact = [
        value for value in values if value is not None and not isinstance(value, float)
    ]
    rounded = [round(value, 6) for value in values if isinstance(value, float)]
    return [value is None for value in values], exact, rounded


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance and all other values exactly."""
    actual = sorted(df.collect(), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by ``keys``, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(query)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())
