"""Brute-force reference implementations for verifying operator results."""

from collections.abc import Callable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from brokerlake.statements import build_standalone_sql
from tests.comparing import assert_same_table


def brute_force_components(
    items: Mapping[int, object], are_linked: Callable[[object, object], bool]
) -> list[tuple]:
    """Return each id with its degree and the lowest id in its connected component, by comparing all pairs."""
    degrees = dict.fromkeys(items, 0)
    components = {node: {node} for node in items}
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [(node, degrees[node], min(components[node])) for node in sorted(items)]


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, table_dir: str, table_name: str
) -> None:
    """Assert that the result matches the named SQL statement, run in DuckDB on one table from `table_dir`."""
    path = Path(table_dir, f"{table_name}.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
        assert_same_table(
            result_df.toArrow(),
            pa.table(connection.sql(build_standalone_sql(statement_name))),
        )
