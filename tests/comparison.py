"""Assertion helpers that compare results with expected rows or with reference SQL run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.sources.tables import VersionedTable

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each extract."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_types = [
        str(data_type).lower().replace(" ", "") for data_type in expected.types
    ]
    spark_types = [_SPARK_TYPES.get(data_type, data_type) for data_type in duckdb_types]
    assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_table_rows(table: VersionedTable, columns: str, *expected: Sequence) -> None:
    """Assert that the table's current rows match ``expected`` on the space-separated columns."""
    assert_same_rows(table.read().select(columns.split()).collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
