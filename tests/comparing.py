"""Test helpers for order-insensitive result comparison, with a relative tolerance for doubles."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brokerlake.sources.feeds import FEED_SCHEMAS

TOLERANCE = 1e-12


def connect_duckdb(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each feed in `feed_dir` registered as a view."""
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        path = Path(feed_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows, ignoring order."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, feed_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the result of running `sql` on the feeds in DuckDB."""
    with connect_duckdb(feed_dir) as connection:
        assert_same_table(df.toArrow(), pa.table(connection.sql(sql)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} differs from {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (name, "ascending")
        for name, _ in sorted(
            actual_schema, key=lambda column: column[1] == pa.float64()
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in actual_schema:
        mismatch_index = pc.index(
            _arrays_match(actual[name], expected[name]), False
        ).as_py()
        assert (
            mismatch_index < 0
        ), f"{actual.slice(mismatch_index, 1).to_pylist()} differs from {expected.slice(mismatch_index, 1).to_pylist()}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE)
    return got == wanted


def _arrays_match(got: pa.ChunkedArray, wanted: pa.ChunkedArray) -> pa.ChunkedArray:
    if got.type == pa.float64():
        matches = pc.less_equal(
            pc.abs(pc.subtract(got, wanted)), pc.multiply(pc.abs(wanted), TOLERANCE)
        )
    else:
        matches = pc.equal(got, wanted)
    return pc.coalesce(matches, pc.and_(got.is_null(), wanted.is_null()))
