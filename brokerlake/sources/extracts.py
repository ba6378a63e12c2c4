"""CSV extracts of the feeds: comma-separated UTF-8 with a header, day-first dates and null as an empty field."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators.execution import run_concurrently
from brokerlake.operators.joins import union_all
from brokerlake.sources.feeds import LOAD_FEEDS
from brokerlake.sources.file_order import number_in_file_order
from brokerlake.sources.store import Store, Table, WriteResult

RAW_TABLES = {name: Table(name, columns) for name, columns in LOAD_FEEDS.items()}

_CSV_OPTIONS = {
    "header": True,
    "dateFormat": "dd/MM/yyyy",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so cap the records per file to let large extracts be read in parallel.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}

# CSV headers that differ from the column name by more than case.
_CSV_HEADER_ALIASES = {"s_to_d": "s to d", "e_to_d": "e to d"}


def read_extract(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's CSV file or directory with its declared schema.

    A header mismatch or malformed field fails the read, preventing silent data loss. If the extract lacks the
    feed's `seq_no` column, it is generated from file and line order. Large files are split across tasks, unless
    an initial parallel scan finds multiline quoted fields in them.
    """
    table = RAW_TABLES[feed]
    strict_options = {**_CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}
    needs_seq_no = (
        "seq_no" in table.types
        and "seq_no" not in spark.read.csv(path, **strict_options).columns
    )
    types = {
        name: dtype
        for name, dtype in table.types.items()
        if not (needs_seq_no and name == "seq_no")
    }
    schema = ", ".join(
        f"`{_CSV_HEADER_ALIASES.get(name, name)}` {dtype}"
        for name, dtype in types.items()
    )
    scans = [spark.read.csv(path, schema, **strict_options)]
    if unsplittable_files := _find_files_with_unbalanced_quotes(spark, path):
        is_unsplittable = F.col("_metadata.file_path").isin(unsplittable_files)
        multiline_df = spark.read.csv(path, schema, multiLine=True, **strict_options)
        scans = [
            scans[0].filter(~is_unsplittable),
            multiline_df.filter(is_unsplittable),
        ]
    df = number_in_file_order(scans, "seq_no") if needs_seq_no else union_all(scans)
    empty_as_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in types.items()
        if dtype == "string"
    }
    renamed_df = df.withColumnsRenamed(
        {header: name for name, header in _CSV_HEADER_ALIASES.items()}
    )
    return table.conform(renamed_df.withColumns(empty_as_null))


def write_extract(
    rows: DataFrame, path: str, *, line_end: str = "\n", compressed: bool = False
) -> None:
    """Write a feed, table or mart to a new directory in the extract CSV dialect.

    With `compressed`, the files are gzipped; `read_extract` decompresses them transparently.
    """
    options = _CSV_OPTIONS | (_COMPRESSION_OPTIONS if compressed else {})
    rows.withColumnsRenamed(_CSV_HEADER_ALIASES).write.options(
        **options, lineSep=line_end, emptyValue=""
    ).csv(path)


def ingest_extracts(
    csv_dir: str, store: Store, file_names: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Parse the seven extracts once, store them as typed raw tables, and return those as feeds.

    Each extract is read from `<feed>.csv` unless `file_names` overrides its name.
    """
    file_name_by_feed = {feed: f"{feed}.csv" for feed in RAW_TABLES} | dict(
        file_names or {}
    )

    def ingest_feed(feed: str) -> WriteResult:
        return store.write(
            RAW_TABLES[feed],
            read_extract(store.spark, f"{csv_dir}/{file_name_by_feed[feed]}", feed),
        )

    store.commit(
        replace=run_concurrently(
            store.spark, [partial(ingest_feed, feed) for feed in RAW_TABLES]
        )
    )
    return {feed: store.read(table) for feed, table in RAW_TABLES.items()}


def _find_files_with_unbalanced_quotes(spark: SparkSession, path: str) -> list[str]:
    """Return the files with an odd number of quotes on any line. Safe to collect, as Spark has already listed them."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_df = spark.read.text(path).filter(quote_count % 2 == 1)
    return [
        row.file_path
        for row in unbalanced_df.select("_metadata.file_path").distinct().collect()
    ]
