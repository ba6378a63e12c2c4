"""Firm-level financial reports: income statement, fee revenue breakdown, and net trade flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_index, month_keys
from brokerlake.functions.money import cast_to_doubles, total, sum_or_zero
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.text import normalize_text
from brokerlake.operators.execution import clear_partitioning
from brokerlake.operators.subtotals import compute_subtotals
from brokerlake.plans.marts.finance import aggregate_fees_and_payroll, with_fees
from brokerlake.plans.reports.portfolios import trade_flow_aggs
from brokerlake.plans.warehouse.model import Warehouse

FEE_GROUPING_SETS = {
    "country_type": ["country", "stock_type"],
    "country": ["country"],
    "type": ["stock_type"],
    "total": [],
}


def build_monthly_income_statement(warehouse: Warehouse) -> DataFrame:
    """Return fees, payroll and profit per calendar month, with cumulative and prior-year profit.

    The windows are unpartitioned, but their input has only one row per calendar month.
    """
    amount_columns = ("traded_value", "fee_revenue", "payroll")
    month_window = Window.orderBy(month_index())
    return (
        aggregate_fees_and_payroll(
            warehouse, warehouse.costed_calls.filter(F.isnotnull("date")), *month_keys()
        )
        .select(
            "year",
            "month",
            *(F.zeroifnull(name).alias(name) for name in amount_columns)
        )
        .withColumn("profit", F.col("fee_revenue") - F.col("payroll"))
        .withColumns(
            {
                "cumulative_profit": F.sum("profit").over(month_window),
                "prior_year_profit": F.max("profit").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
        .withColumns(
            cast_to_doubles(
                *amount_columns, "profit", "cumulative_profit", "prior_year_profit"
            )
        )
    )


def aggregate_fees_by_country_and_type(warehouse: Warehouse) -> DataFrame:
    """Aggregate calls, investors, traded value and fees by country and stock type, with subtotals and a grand total.

    Calls are pre-aggregated per investor, so the four grouping sets expand those aggregates rather than every call.
    """
    investor_totals = (
        clear_partitioning(with_fees(warehouse, warehouse.calls))
        .groupBy("country", normalize_text("stock_type").alias("stock_type"), "inv_id")
        .agg(
            F.count("*").alias("calls"),
            total("cost").alias("cost"),
            total("fee").alias("fee"),
        )
    )
    return compute_subtotals(
        investor_totals,
        FEE_GROUPING_SETS,
        calls=F.sum("calls"),
        investors=F.count_distinct("inv_id"),
        traded_value=sum_or_zero("cost").cast("double"),
        fee_revenue=sum_or_zero("fee").cast("double"),
    )


def compute_daily_net_flows(warehouse: Warehouse) -> DataFrame:
    """Return net flow (purchases minus sales) per stock and day, with a rolling sum over seven calendar days."""
    trades = clear_partitioning(
        warehouse.calls.filter(all_not_null("stock_id", "date", "call_status", "cost"))
    )
    rolling_7d_window = (
        Window.partitionBy("stock_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    return (
        trades.groupBy("stock_id", "date")
        .agg(*trade_flow_aggs())
        .withColumn("net_flow", F.col("purchased_value") - F.col("sold_value"))
        .withColumn("net_flow_7d", F.sum("net_flow").over(rolling_7d_window))
        .withColumns(
            cast_to_doubles("purchased_value", "sold_value", "net_flow", "net_flow_7d")
        )
    )
