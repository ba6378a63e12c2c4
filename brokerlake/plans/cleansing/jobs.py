"""Entry points that each run one cleansing step of the load on a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.contacts import extract_email_provider
from brokerlake.functions.text import split_full_name
from brokerlake.functions.trades import SHARES, cost_of_shares
from brokerlake.operators.joins import lookup_as_of, union_all
from brokerlake.operators.profiling import with_labels
from brokerlake.plans.warehouse.calls import with_call_ids
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.feeds import open_parquet_feeds
from brokerlake.sources.scratch import materialize

# Maps each feed of person records to its key column and full name column.
PEOPLE_FEEDS = {
    "raw_brokers": ("num", "name"),
    "raw_past_investors": ("num", "name"),
    "raw_new_investors": ("seq_no", "investor_name"),
}


def surrogate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Map each `seq_no` in the call log to its gap-free `call_id`, for tracing a stored call back to its raw row."""
    return with_call_ids(
        open_parquet_feeds(spark, feed_dir)["raw_calls"].select("seq_no")
    )


def split_person_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each broker's and investor's raw name and its parts, split on the first space."""
    feeds = open_parquet_feeds(spark, feed_dir)
    name_dfs = [
        with_labels(feeds[feed].select(*columns).toDF("row_key", "name"), feed=feed)
        for feed, columns in PEOPLE_FEEDS.items()
    ]
    return union_all(name_dfs).withColumns(split_full_name("name"))


def extract_email_providers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each investor's email address and its provider, which is null for a malformed address."""
    return _load_located_investors(spark, feed_dir).select(
        "inv_id", "email", extract_email_provider("email").alias("provider")
    )


def resolve_investor_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each investor's country, with aliases resolved, and its `state_id`, which is null if unknown."""
    return _load_located_investors(spark, feed_dir).select(
        "inv_id", "curr_status", "state", "state_id"
    )


def normalize_phones(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each investor's phone number, raw and in international format. Only sign-ups have local numbers."""
    return _load_located_investors(spark, feed_dir).select(
        "inv_id", "curr_status", "state_id", "raw_phone", "phone"
    )


def classify_call_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each call's status (purchase, sale or no deal) with the raw fields that determine it."""
    return _load_resolved_calls(spark, feed_dir).select(
        "seq_no", "stock", "value", "call_status"
    )


def parse_trade_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each call's raw value and the unsigned amount of dollars or shares parsed from it."""
    return _load_resolved_calls(spark, feed_dir).select(
        "seq_no", "value", "unit", "amount"
    )


def extract_call_comments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each call's raw stock field, copied to `comments` if it is neither an id nor a stock name."""
    return _load_resolved_calls(spark, feed_dir).select("seq_no", "stock", "comments")


def resolve_stock_refs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each call's raw stock field and the `stock_id` it resolves to."""
    return _load_resolved_calls(spark, feed_dir).select("seq_no", "stock", "stock_id")


def resolve_broker_refs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each call's raw broker field and the `broker_id` it resolves to."""
    return _load_resolved_calls(spark, feed_dir).select("seq_no", "broker", "broker_id")


def price_trades(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each call's amount, the same-day stock price and the resulting cost in dollars."""
    return _load_resolved_calls(spark, feed_dir).select(
        "seq_no", "stock_id", "unit", "amount", "price", "cost"
    )


def price_trades_asof(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Value share trades at the latest usable price as of the trade date, covering those with no same-day price."""
    warehouse = Warehouse.over_feeds(spark, feed_dir)
    trades = materialize(
        warehouse.calls.filter(F.col("unit") == SHARES).select(
            "seq_no", "stock_id", "date", "amount"
        )
    )
    priced_trades = lookup_as_of(
        trades, warehouse.usable_prices, "stock_id", "date", "price_date"
    )
    cost = cost_of_shares(F.col("amount"), F.col("price"))
    return priced_trades.select(
        "seq_no", "stock_id", "date", "price_date", "price", cost.alias("cost")
    )


def _load_resolved_calls(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Warehouse.over_feeds(spark, feed_dir).resolved_log


def _load_located_investors(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Warehouse.over_feeds(spark, feed_dir).located_investors
