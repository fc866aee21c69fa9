"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from lodgelens.definitions import Definitions

DEFINITIONS = Definitions()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def run_query(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_rows_equal(df, expected):
    """Assert that `df` has the expected rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        is_equal = len(got) == len(wanted) and all(map(_values_equal, got, wanted))
        assert (
            is_equal
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` has the same schema and rows as a DuckDB query run against `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def _values_equal(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _row_sort_key(row):
    """Sort by non-float values first, so that floating-point error can't reorder the rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        float(f"{value:.7g}") if isinstance(value, float) else math.inf for value in row
    ]
