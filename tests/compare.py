"""Helpers to compare Spark results with SQL query results or expected rows, as typed multisets."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pubsync.sources.schemas import SCHEMAS


def open_database(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def query(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(_to_hashable(item) for item in value)
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else table.to_pylist()


def assert_same_rows(actual, expected) -> None:
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, to_rows(table))) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:2]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return [(field.name, field.dataType.simpleString()) for field in schema]


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)
