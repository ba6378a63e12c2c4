"""Investor portfolio reports: statements, positions, assets under management and realized gains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.functions.money import cast_to_doubles, sum_or_zero
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.trades import PURCHASED, SOLD, amount_for_side, traded_shares
from brokerlake.operators.execution import clear_partitioning
from brokerlake.operators.joins import lookup
from brokerlake.plans.marts.finance import with_fees
from brokerlake.plans.warehouse.model import Warehouse

HOLDING_KEY = ("inv_id", "stock_id")
TRADE_SIDES = (PURCHASED, SOLD)


def build_monthly_statements(warehouse: Warehouse) -> DataFrame:
    """Aggregate each known investor's purchases, sales and fees by calendar month, with cumulative net investment."""
    trades = with_fees(
        warehouse, warehouse.calls.filter(all_not_null("date", "call_status", "cost"))
    )
    monthly_totals = (
        clear_partitioning(trades.filter(F.isnotnull("curr_status")))
        .groupBy("inv_id", *month_keys())
        .agg(*trade_flow_aggs(), sum_or_zero("fee").alias("fees"))
    )
    running_window = Window.partitionBy("inv_id").orderBy("year", "month")
    statements = monthly_totals.withColumn(
        "net_invested",
        F.sum(F.col("purchased_value") - F.col("sold_value")).over(running_window),
    )
    return statements.withColumns(
        cast_to_doubles("purchased_value", "sold_value", "fees", "net_invested")
    )


def compute_positions(warehouse: Warehouse) -> DataFrame:
    """Compute net shares (bought minus sold) per investor and stock, valued at the stock's latest usable price."""
    holdings = (
        _get_share_trades(warehouse)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.count("*").alias("trades"),
            _net_shares().cast("double").alias("net_shares"),
        )
    )
    latest_prices = warehouse.usable_prices.groupBy("stock_id").agg(
        F.max_by("price", "date").alias("last_price")
    )
    return lookup(holdings, latest_prices, "stock_id").select(
        *holdings.columns,
        "last_price",
        (F.col("net_shares") * F.col("last_price")).alias("market_value"),
    )


def compute_daily_assets(warehouse: Warehouse) -> DataFrame:
    """Compute the market value of all holdings on each day with prices, along with its change and the net inflow.

    A stock with no price on a given day keeps its previous value. The total is a running sum of per-stock deltas,
    which avoids forward-filling the days without a quote. Window partitions hold one row per calendar day.
    """
    daily_net_shares = (
        clear_partitioning(_get_share_trades(warehouse))
        .groupBy("stock_id", "date")
        .agg(_net_shares().alias("shares"))
    )
    stock_window = Window.partitionBy("stock_id").orderBy("date")
    daily_changes = (
        lookup(warehouse.usable_prices, daily_net_shares, ["stock_id", "date"])
        .withColumn("held", F.sum("shares").over(stock_window))
        .withColumn("worth", _market_value(F.zeroifnull("held")))
        .withColumn(
            "change", F.col("worth") - F.zeroifnull(F.lag("worth").over(stock_window))
        )
        .groupBy("date")
        .agg(
            F.sum("change").alias("change"),
            F.sum(_market_value(F.zeroifnull("shares"))).alias("net_inflow"),
        )
    )
    assets = F.sum("change").over(Window.orderBy("date"))
    return daily_changes.withColumn("assets", assets).withColumns(
        cast_to_doubles("change", "net_inflow", "assets")
    )


def compute_realized_gains(warehouse: Warehouse) -> DataFrame:
    """Compute the FIFO realized gain per investor and stock, matching the n-th share sold to the n-th share bought.

    With m matched shares, the gain equals the proceeds of the first m sold minus the cost of the first m bought,
    so individual lots never need to be paired. A stock has one price per day, so trades are pre-aggregated by day,
    which limits even the most active holding's window partition to one row per calendar day.
    """
    daily_trades = (
        clear_partitioning(_get_share_trades(warehouse))
        .groupBy(*HOLDING_KEY, "date", "price")
        .agg(
            *(
                F.sum(amount_for_side(side, "shares")).alias(side)
                for side in TRADE_SIDES
            )
        )
    )
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    full_window = holding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = holding_window.rowsBetween(Window.unboundedPreceding, -1)
    total_shares = {
        f"all_{side}": F.sum(side).over(full_window) for side in TRADE_SIDES
    }
    prior_shares = {
        f"earlier_{side}": F.zeroifnull(F.sum(side).over(preceding_window))
        for side in TRADE_SIDES
    }
    return (
        daily_trades.withColumns(total_shares | prior_shares)
        .filter(all_not_null(*total_shares))
        .withColumn(
            "net_sold", _fifo_matched_shares(SOLD) - _fifo_matched_shares(PURCHASED)
        )
        .groupBy(*HOLDING_KEY, F.least(*total_shares).alias("matched_shares"))
        .agg(F.sum(_market_value(F.col("net_sold"))).alias("realized_gain"))
        .withColumns(cast_to_doubles("matched_shares", "realized_gain"))
    )


def trade_flow_aggs() -> list[Column]:
    """Return the aggregate expressions for `trades`, `purchased_value` and `sold_value`."""
    value_aggs = (
        sum_or_zero(amount_for_side(side, "cost")).alias(f"{side}_value")
        for side in TRADE_SIDES
    )
    return [F.count("*").alias("trades"), *value_aggs]


def _get_share_trades(warehouse: Warehouse) -> DataFrame:
    """Return the trades with an investor, a cost and a positive price, adding a `shares` column."""
    trades = warehouse.calls.filter(
        all_not_null("inv_id", "call_status", "cost")
    ).filter(F.col("price") > 0)
    return trades.withColumn("shares", traded_shares(F.col("cost"), F.col("price")))


def _market_value(shares: Column) -> Column:
    """Multiply `shares` by `price` exactly, splitting off the fraction so Spark does not round the wide product."""
    integer_part = shares.cast("decimal(32,0)")
    fractional_part = (shares - integer_part).cast("decimal(7,6)")
    return (
        (integer_part * F.col("price")).cast("decimal(31,4)")
        + fractional_part * F.col("price")
    ).cast("decimal(37,10)")


def _net_shares() -> Column:
    return F.sum(
        F.when(F.col("call_status") == SOLD, -F.col("shares")).otherwise(
            F.col("shares")
        )
    )


def _fifo_matched_shares(side: str) -> Column:
    """Return how many of the day's shares on `side` fall within that side's first `matched_shares`."""
    matched_shares = F.least(*(f"all_{trade_side}" for trade_side in TRADE_SIDES))
    remaining_shares = F.greatest(matched_shares - F.col(f"earlier_{side}"), F.lit(0))
    return F.least(remaining_shares, F.zeroifnull(side))
