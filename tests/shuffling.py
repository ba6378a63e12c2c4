"""Test feeds and helpers for measuring a job's shuffle volume."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tests.building import write_feeds

CALLS, DELIVERED_CALLS, KEYS = 3000, 200, 1000
# Distinct price and investor lookup keys in the call log. Lookup results are shuffled together with the calls.
PRICES, INVESTORS = 37 * 40, 501
LOG_ONCE = CALLS + PRICES
DELIVERY_ONCE = DELIVERED_CALLS + 1
# Broadcast only tables whose file size is within this threshold.
LOW_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.sources.fileCompressionFactor": "1",
}
ROWS_PER_TASK = 256
SMALL_TASK_SETTINGS = {"spark.sql.files.maxPartitionBytes": "64k"}
UNCOALESCED_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Shuffle(NamedTuple):
    rows: int
    columns: set[str]
    tasks: int


def write_skewed_feeds(base_dir: Path) -> str:
    """Write synthetic feeds of dollar trades across two months. Investor 1 is a hot key with half of the calls."""
    days = [date(2024, 12, 12) + timedelta(day) for day in range(40)]
    keys = range(1, KEYS + 1)
    stocks = range(1, 38)
    calls = [
        (
            n,
            str(n % KEYS + 1),
            days[n * 40 // CALLS],
            str(n % 37 + 1),
            f"{n + 1}$",
            n % 2 or n % KEYS + 2,
            1,
        )
        for n in range(CALLS)
    ]
    return write_feeds(
        base_dir / "feeds",
        raw_calls=calls,
        raw_brokers=[(key, f"broker {key}", 1, None) for key in keys],
        raw_stocks=[(stock, f"stock {stock}", "Growth Stock") for stock in stocks],
        raw_stock_spots=[
            (stock, day, f"{stock}.{day:%m%d}") for stock in stocks for day in days
        ],
        raw_exchange_rates=[(day, "0.3", "1.1") for day in days],
        raw_past_investors=[
            (key, None, None, "France", "Euro", None, 1000 * key) for key in keys
        ],
        price_corrections=[
            (n, "2025-02-01 00:00:00", 1, day, "9") for n, day in enumerate(days)
        ],
        call_file_lines=[
            (n, "late.csv", n + 2, f"1,02/01/2025,1,{n + 1}$,1,1")
            for n in range(DELIVERED_CALLS)
        ],
    )


@contextmanager
def writes_with(column: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames containing `column` that are written to Parquet inside the `with` block."""
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        if column in writer._df.columns:
            captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield captured_dfs


def collect_shuffles(*dfs: DataFrame) -> list[Shuffle]:
    """Execute the DataFrames and return the shuffles in their plans. A reused exchange is counted once."""
    for df in dfs:
        df.collect()
    return [
        shuffle
        for df in dfs
        for shuffle in _iter_shuffles(df._jdf.queryExecution().executedPlan())
    ]


def count_shuffled_call_rows(dfs: Iterable[DataFrame]) -> int:
    """Count rows in shuffles with both a call's date and its investor ID, which excludes shuffles of lookup keys only."""
    return sum(
        row_count
        for row_count, columns, _ in collect_shuffles(*dfs)
        if "date" in columns and columns & {"iid", "inv_id"}
    )


def _iter_shuffles(node) -> Iterator[Shuffle]:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from _iter_shuffles(
            node.plan() if node_type.endswith("QueryStageExec") else node.executedPlan()
        )
    if node_type == "ShuffleExchangeExec":
        row_count = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(row_count, set(node.schema().fieldNames()), node.numPartitions())
    for child_index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(child_index))
