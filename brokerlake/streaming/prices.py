"""Maintain the latest price per stock from a stream with late and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerlake.sources.store import Store, Table
from brokerlake.streaming.deliveries import BatchWrites, start_exactly_once_query

LATEST_PRICES = Table(
    "latest_prices", "stock_id bigint, date date, value decimal(12,4)"
)


def start_latest_prices(
    quotes: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest positive price for each stock, ordering by quote date rather than arrival time."""
    valid_df = quotes.filter(F.col("value") > 0).withColumnsRenamed(
        {"num": "stock_id", "time": "date"}
    )

    def upsert_batch(batch_df: DataFrame) -> BatchWrites:
        combined_df = batch_df.unionByName(store.read(LATEST_PRICES))
        latest_df = combined_df.groupBy("stock_id").agg(
            F.max("date").alias("date"), F.max_by("value", "date").alias("value")
        )
        return BatchWrites(replace=[store.write(LATEST_PRICES, latest_df)])

    return start_exactly_once_query(
        valid_df, store, "latest_prices", upsert_batch, trigger_interval
    )
