"""The raw feeds of the brokerage and their declared schemas."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The seven feeds from which the warehouse is built.
LOAD_FEEDS = {
    "raw_calls": "seq_no bigint, broker string, date date, stock string, value string, iid bigint, month int",
    "raw_brokers": "num bigint, name string, managerid bigint, bdate date",
    "raw_stocks": "num bigint, name string, type string",
    "raw_stock_spots": "num bigint, time date, value decimal(12,4)",
    "raw_exchange_rates": "date date, s_to_d decimal(12,4), e_to_d decimal(12,4)",
    "raw_past_investors": (
        "num bigint, name string, email string, state string, cur string, phone string, annual_salary bigint"
    ),
    "raw_new_investors": "seq_no bigint, investor_name string, email string, state string, income bigint, phone string",
}

# Incremental changes that arrive after the initial load.
CHANGE_FEEDS = {
    "investor_inserts": (
        "request_id bigint, batch_id bigint, received_at timestamp_ntz, first_name string, last_name string, "
        "email string, state string, phone string, annual_salary bigint"
    ),
    "delete_requests": "request_id bigint, team_id bigint, broker_id bigint",
    "price_corrections": "correction_id bigint, received_at timestamp_ntz, num bigint, time date, value decimal(12,4)",
    "call_file_lines": "line_id bigint, file_name string, line_no int, line_text string",
}

FEED_SCHEMAS = LOAD_FEEDS | CHANGE_FEEDS


class Feeds(Mapping[str, DataFrame]):
    """Mapping of feed name to DataFrame. Feeds are opened lazily, so only those a job reads need to exist."""

    def __init__(self, open_feed: Callable[[str], DataFrame]) -> None:
        self._open_feed = open_feed
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_feed(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)


def open_parquet_feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    """Return the feeds in `feed_dir`, which holds one `<feed>.parquet` file or directory per feed."""
    return Feeds(
        lambda name: spark.read.schema(FEED_SCHEMAS[name]).parquet(
            f"{feed_dir}/{name}.parquet"
        )
    )


def fingerprint_load_feeds(spark: SparkSession, feed_dir: str) -> int:
    """Hash the paths, sizes and modification times of the load feed files without reading their content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{feed_dir}/{name}.parquet" for name in LOAD_FEEDS])
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
