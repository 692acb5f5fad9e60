"""Helpers for comparing results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match, including duplicates. Doubles use a tolerance, since summation order can vary."""
    actual_rows = rows_of(result)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else rows_of(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
