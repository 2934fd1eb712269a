"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from collections import Counter
from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    actual = result.toArrow()
    assert _columns(actual) == _columns(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and small floating-point differences."""
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra rows: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time zones because DuckDB returns naive UTC timestamps."""
    dtypes = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, dtypes))


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
