"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, snapshot_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each of the snapshot's Parquet tables registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_col_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_col_indices]
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_types, expected_types = (
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_types == expected_types
    ), f"got {actual_types}, expected {expected_types}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to epoch seconds."""
    df = df.select(*columns) if columns else df
    select_exprs = [
        f"unix_seconds({name})" if dtype == "timestamp" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    rows = map(tuple, df.selectExpr(*select_exprs).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
