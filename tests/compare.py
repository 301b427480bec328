"""Helpers for comparing results with expected rows and with the jobs' reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("orders_v1", "orders_v2", "landing_v1", "landing_v2")


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against the feed tables in `data_dir` using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, with timezone-aware timestamps."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows = to_tuples(actual)
    expected_rows = list(expected)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_cells_equal, row, expected_row)
        ), f"found {row} where {expected_row} was expected ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {actual_rows[len(expected_rows) :][:3]} {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the SQL query."""
    actual_table = actual.toArrow()
    expected_table = run_duckdb_sql(data_dir, sql)
    assert _columns(actual_table) == _columns(
        expected_table
    ), f"{_columns(actual_table)} against {_columns(expected_table)}"
    assert_rows_equal(actual_table, to_tuples(expected_table))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _cells_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows with different keys."""
    exact_values = [_cell_to_str(cell) for cell in row if not isinstance(cell, float)]
    return exact_values, [
        f"{round(cell, 4) + 0.0:.6g}" if isinstance(cell, float) else "" for cell in row
    ]


def _cell_to_str(cell: object) -> str:
    return repr(cell.timestamp() if hasattr(cell, "timestamp") else cell)
