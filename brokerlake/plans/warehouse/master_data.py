"""Build the master data tables: staff, stocks, prices and exchange rates.

Brokers and stocks keep their source ids, because calls, teams and prices already reference them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import YEAR_MONTH_EXPR
from brokerlake.functions.text import split_full_name
from brokerlake.operators.numbering import day_block, id_blocks, add_row_number
from brokerlake.rules import FIRST_EXCHANGE_RATE_ID, FIRST_STOCK_SPOT_ID

_QUOTE_BLOCK_COLUMNS = ("_day", "_coarse", "_fine")


def brokers(raw_brokers: DataFrame) -> DataFrame:
    """Return the brokers with names split into first and last."""
    return raw_brokers.withColumnsRenamed({"num": "broker_id"}).withColumns(
        split_full_name("name")
    )


def memberships(raw_brokers: DataFrame) -> DataFrame:
    """Map each broker who has a manager to a team, using the direct manager's id as `team_id`."""
    return raw_brokers.select(
        F.col("managerid").alias("team_id"), F.col("num").alias("broker_id")
    ).dropna()


def teams(raw_brokers: DataFrame) -> DataFrame:
    """Return one team per manager, including managers missing from the broker feed."""
    return memberships(raw_brokers).select("team_id").distinct()


def stocks(raw_stocks: DataFrame) -> DataFrame:
    """Rename the stock feed's columns to match the warehouse schema."""
    return raw_stocks.withColumnsRenamed(
        {"num": "stock_id", "name": "stock_name", "type": "stock_type"}
    )


def deduplicate_quotes(raw_stock_spots: DataFrame) -> DataFrame:
    """Keep the highest `value` per stock and day, since the feed may contain duplicate quotes."""
    return raw_stock_spots.groupBy(
        F.col("num").alias("stock_id"), F.col("time").alias("date")
    ).agg(F.max("value").alias("value"))


def with_stock_spot_ids(
    quotes: DataFrame, start_id: Column | int = FIRST_STOCK_SPOT_ID
) -> DataFrame:
    """Add a sequential `stockspot_id` ordered by date and then stock, starting at `start_id`."""
    return _assign_quote_ids(_with_block_columns(quotes), start_id)


def stock_spots(raw_stock_spots: DataFrame) -> DataFrame:
    """Deduplicate the daily quotes and assign ids. Duplicates fall in the same block, so both share one shuffle."""
    quotes = raw_stock_spots.select(
        F.col("num").alias("stock_id"), F.col("time").alias("date"), "value"
    )
    repartitioned = _with_block_columns(quotes).repartition(*_QUOTE_BLOCK_COLUMNS)
    dedup_window = Window.partitionBy(
        *_QUOTE_BLOCK_COLUMNS, "date", "stock_id"
    ).orderBy(F.desc("value"))
    deduplicated = repartitioned.withColumn(
        "_copy", F.row_number().over(dedup_window)
    ).filter(F.col("_copy") == 1)
    return _assign_quote_ids(deduplicated.drop("_copy"), FIRST_STOCK_SPOT_ID)


def exchange_rates(raw_exchange_rates: DataFrame) -> DataFrame:
    """Return the daily rates with `exrate_id` assigned in date order."""
    return add_row_number(
        raw_exchange_rates,
        "exrate_id",
        ["date"],
        [F.expr(YEAR_MONTH_EXPR)],
        FIRST_EXCHANGE_RATE_ID,
    )


def _with_block_columns(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns(
        dict(zip(_QUOTE_BLOCK_COLUMNS, [day_block("date"), *id_blocks("stock_id")]))
    )


def _assign_quote_ids(quotes: DataFrame, start_id: Column | int) -> DataFrame:
    blocks = [F.col(block) for block in _QUOTE_BLOCK_COLUMNS]
    return add_row_number(
        quotes, "stockspot_id", ["date", "stock_id"], blocks, start_id
    ).drop(*_QUOTE_BLOCK_COLUMNS)
