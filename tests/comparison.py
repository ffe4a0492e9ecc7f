"""Helpers for comparing query results with DuckDB and with each other."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.sources.dataset import SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(pattern).create_view(name)
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples with naive UTC timestamps, sorted by non-double columns first to tolerate rounding."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    key_indices = [
        i for i, field in enumerate(table.schema) if "double" not in str(field.type)
    ]
    return sorted(
        rows, key=lambda row: (repr([row[i] for i in key_indices]), repr(row))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
