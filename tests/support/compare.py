"""Helpers for comparing job output with expected rows, ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_nulls_first(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates. Only floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_nulls_first(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result for `sql`, and return the row count."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                [_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types],
            )
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes}, expected {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_rows(df, expected_rows)
    return len(expected_rows)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value
    )


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
