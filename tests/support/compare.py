"""Helpers for comparing Spark results with DuckDB results and handwritten expected rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence[Any]) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], non_float_keys, float_keys


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting timezone-aware timestamps to naive UTC."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance and all other values exactly."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL on the dataset in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        expected_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, types)
        ]
        actual_schema = [
            (name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes
        ]
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} is not {expected_schema}"
        assert_rows(df, relation.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distribution(
    values: Iterable[Any], expected: Mapping[Any, float] | Iterable[Any]
) -> None:
    """Assert that exactly the expected values occur, each within five standard deviations of its expected count."""
    counts = Counter(values)
    weights = Counter(expected)
    assert (
        counts.keys() == weights.keys()
    ), f"{counts.keys() ^ weights.keys()} are on one side only"
    for value, weight in weights.items():
        probability = weight / weights.total()
        mean = counts.total() * probability
        assert abs(counts[value] - mean) <= 5 * math.sqrt(
            mean * (1 - probability)
        ), f"{value} occurs {counts[value]} times"
