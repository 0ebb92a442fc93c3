"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
import os
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.sources.schemas import TABLES
from plaudit.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[list]:
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda index: "double" in str(table.schema[index].type),
    )
    rows = [list(row) for row in zip(*(column.to_pylist() for column in table.columns))]
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_column_indices]
    )


def _sort_key(value) -> str:
    if isinstance(value, datetime):
        return str(value.timestamp())
    return f"{value:.6f}" if isinstance(value, float) else repr(value)


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def to_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows.collect()), key=repr)


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()
