"""Test helpers for building small DataFrames and feed directories from Python rows."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brokerlake.sources.feeds import FEED_SCHEMAS


def make_arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Dates, timestamps and decimals may be given as strings."""
    schema, rows = to_arrow_schema(StructType.fromDDL(schema_ddl)), list(rows)
    arrays = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(schema)
    ]
    return pa.table(arrays, schema=schema)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def write_feed(path: Path, feed_name: str, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with the feed's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(FEED_SCHEMAS[feed_name], rows), path)


def write_feeds(feed_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write all feeds to a directory and return its path. Omitted feeds are written with no rows."""
    for feed_name in FEED_SCHEMAS:
        write_feed(
            feed_dir / f"{feed_name}.parquet", feed_name, rows.get(feed_name, [])
        )
    return str(feed_dir)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
