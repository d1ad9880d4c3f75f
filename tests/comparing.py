"""Helpers for comparing Spark results with each other and with the cross-check SQL."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from scrimlake.crosscheck import get_crosscheck_sql
from scrimlake.sources.schemas import QUARANTINE, WAREHOUSE_TABLES
from scrimlake.sources.warehouse import Warehouse

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def read_warehouse_rows(
    spark: SparkSession, warehouse_dir: str
) -> dict[str, list[tuple]]:
    """Return the rows of the five warehouse tables and the quarantine table, by table name."""
    warehouse = Warehouse(spark, warehouse_dir)
    return {
        table.name: rows_of(warehouse.read(table))
        for table in (*WAREHOUSE_TABLES, QUARANTINE)
    }


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            value_pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _is_close(a, b, tolerance) for a, b in value_pairs
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: Callable, data_dir: str) -> int:
    """Assert that the schema and rows match the job's cross-check SQL, and return the row count."""
    rows = rows_of(result_df)
    with connect(data_dir) as connection:
        expected = connection.sql(get_crosscheck_sql(job))
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ] == expected_schema
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
