"""Compare Spark results with SQL definitions run by DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from forgelake.definitions import load_sql_definitions
from forgelake.sources.datasets import DATASET_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in (*DATASET_SCHEMAS, "documents"):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def silver_rows(data_dir: str, columns: str) -> list[tuple]:
    """Return the selected columns of the silver history, computed in DuckDB independently of Spark."""
    return run_sql(
        f"SELECT {columns} FROM ({load_sql_definitions()['silver_build']})", data_dir
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df` as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB result of `statement`."""
    with connect(data_dir) as connection:
        relation = connection.sql(statement)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_tuples(df), relation.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
