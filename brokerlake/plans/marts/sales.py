"""Sales rankings of brokers and teams.

`revenue` is traded value, so both sales and purchases increase it. By default, months are aggregated across years
and ranks are computed over the whole result. Use `by_year` and `rank_within_period` to override this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.functions.trades import traded_shares
from brokerlake.operators.joins import lookup
from brokerlake.operators.numbering import dense_rank_desc
from brokerlake.plans.warehouse.investors import STATUS_NEW
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import DIM_INVESTOR


def build_new_investors(warehouse: Warehouse) -> DataFrame:
    """Return newly signed-up investors."""
    return warehouse[DIM_INVESTOR].filter(F.col("curr_status") == STATUS_NEW)


def build_broker_sales_per_month(
    warehouse: Warehouse, *, by_year: bool = False, rank_within_period: bool = False
) -> DataFrame:
    """Return sales per broker and month, ranked by traded value."""
    return _rank_by_revenue(
        _aggregate_by_broker(warehouse, *month_keys(by_year)), rank_within_period
    )


def build_team_sales_per_day(
    warehouse: Warehouse, *, rank_within_period: bool = False
) -> DataFrame:
    """Return sales per team and day, ranked by traded value."""
    totals = (
        warehouse.with_teams(warehouse.calls)
        .groupBy("team_id", "date")
        .agg(*exact_sales_aggs())
    )
    return _rank_by_revenue(totals, rank_within_period)


def build_team_sales_per_month(
    warehouse: Warehouse, *, by_year: bool = False, rank_within_period: bool = False
) -> DataFrame:
    """Return sales per team and month, ranked by traded value."""
    return _rank_by_revenue(
        _aggregate_by_team(warehouse, *month_keys(by_year)), rank_within_period
    )


def build_team_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank teams by all-time traded value."""
    return _rank_by_revenue(_aggregate_by_team(warehouse))


def build_broker_ranking(
    warehouse: Warehouse, *, match_date: bool = False
) -> DataFrame:
    """Rank brokers by all-time traded value.

    The existing mart values each call at every historical price of its stock, so a call counts once per price row.
    With `match_date`, each call counts once, at its trade-date price.

    To avoid the call-to-price join fan-out, a broker's total cost per stock is multiplied by the stock's price count
    to get revenue, and by the sum of its reciprocal prices to get shares.
    """
    if match_date:
        return _rank_by_revenue(_aggregate_by_broker(warehouse))
    # The numerator's scale gives the reciprocals 24 decimal places, more than their sum retains as a double.
    reciprocal = F.try_divide(F.lit(1).cast("decimal(12,11)"), F.col("price"))
    price_stats = warehouse.prices.groupBy("stock_id").agg(
        F.count("*").alias("quotes"),
        F.sum(reciprocal).cast("double").alias("shares_per_dollar"),
    )
    cost_by_stock = warehouse.calls.groupBy("broker_id", "stock_id").agg(
        F.sum("cost").alias("cost")
    )
    shares = (F.col("cost") * F.col("shares_per_dollar")).cast("decimal(38,12)")
    revenue = F.col("cost") * F.coalesce("quotes", F.lit(1))
    totals = (
        lookup(cost_by_stock, price_stats, "stock_id")
        .groupBy("broker_id")
        .agg(
            F.sum(shares).cast("double").alias("shares"),
            F.sum(revenue).alias("revenue"),
        )
    )
    ranked = dense_rank_desc(totals, "revenue", "d_rank_num")
    return ranked.select("broker_id", "shares", *format_sales_columns(), "d_rank_num")


def exact_sales_aggs() -> list[Column]:
    """Return the `shares` and `revenue` aggregates over calls, as decimals that can be safely rolled up."""
    return [
        F.sum(traded_shares(F.col("cost"), F.col("price"))).alias("shares"),
        F.sum("cost").alias("revenue"),
    ]


def format_sales_columns() -> list[Column]:
    """Cast the `exact_sales_aggs` results to the mart output types: whole shares, and revenue as a double."""
    return [
        F.col("shares").try_cast("bigint").alias("num_of_shares"),
        F.col("revenue").cast("double"),
    ]


def _aggregate_by_broker(warehouse: Warehouse, *period_cols: Column) -> DataFrame:
    return warehouse.calls.groupBy("broker_id", *period_cols).agg(*exact_sales_aggs())


def _aggregate_by_team(warehouse: Warehouse, *period_cols: Column) -> DataFrame:
    """Roll broker totals up to teams, so the team lookup runs per broker instead of per call."""
    broker_totals = _aggregate_by_broker(warehouse, *period_cols)
    by_team = warehouse.with_teams(broker_totals).groupBy(
        "team_id", *broker_totals.drop("broker_id", "shares", "revenue").columns
    )
    return by_team.agg(
        F.sum("shares").alias("shares"), F.sum("revenue").alias("revenue")
    )


def _rank_by_revenue(totals: DataFrame, within_period: bool = False) -> DataFrame:
    id_col, *period_cols = totals.drop("shares", "revenue").columns
    ranked = dense_rank_desc(
        totals, "revenue", "d_rank_num", period_cols if within_period else ()
    )
    return ranked.select(id_col, *period_cols, *format_sales_columns(), "d_rank_num")
