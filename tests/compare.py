"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
import re
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns]),
        key=_sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual = to_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs. Timezone-aware and naive timestamps differ, but the specific zone is ignored."""
    return [
        (field.name, re.sub("tz=[^]]*", "tz", str(field.type)))
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, to_sorted_rows(expected))
