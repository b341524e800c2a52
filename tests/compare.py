"""Helpers for comparing query results as multisets of rows."""

import math
from pathlib import Path

import duckdb

from cabinmart.plain_sql import plain_sql
from cabinmart.sources.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with one view per input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(name, data_dir, query="SELECT * FROM result"):
    """Return the rows of `query`, with the named plain SQL statement available as the CTE `result`."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(
            f"WITH result AS ({plain_sql(name)}) {query}"
        ).fetchall()


def assert_matches_sql(df, name, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(plain_sql(name))
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())


def collect_by_key(df, key, *columns):
    """Collect a dict mapping a unique key to one column's value, or to a tuple if several columns are given."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def to_sorted_tuples(result):
    """Convert a DataFrame or list of rows to sorted tuples, ignoring floating-point noise when sorting."""
    rows = result.collect() if hasattr(result, "collect") else result
    return sorted((tuple(row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
