"""Audits that detect silent data errors in the call log, the price feed and the marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.functions.money import cast_to_doubles, to_money, sum_or_zero
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.text import parse_integer, normalize_text
from brokerlake.functions.trades import SHARES, is_no_deal
from brokerlake.operators.joins import lookup, union_all
from brokerlake.operators.spelling import fuzzy_match_names
from brokerlake.plans.marts import finance, payroll, sales
from brokerlake.plans.warehouse.calls import build_broker_name_lookup, with_broker_ids
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import CALL_LEDGER, DIM_BROKER
from brokerlake.sources.scratch import materialize

TRADE_DEDUP_KEY = ("date", "broker_id", "inv_id", "stock_id", "call_status", "cost")

# Maximum relative difference allowed between a mart total and its source total.
RECONCILIATION_TOLERANCE = 1e-9


def count_entry_formats(warehouse: Warehouse) -> DataFrame:
    """Count calls per calendar month by the entry format of `broker`, `stock` and `value`."""
    format_exprs = {
        "broker": F.when(F.isnull("broker_id"), "unmatched").otherwise(
            _classify_id_or_name("broker")
        ),
        "stock": F.when(is_no_deal("stock"), "zero")
        .when(F.isnull("stock_id"), "note")
        .otherwise(_classify_id_or_name("stock")),
        "value": F.coalesce("unit", F.lit("malformed")),
    }
    format_columns = [
        F.when(F.isnull(name), "missing").otherwise(expr).alias(name)
        for name, expr in format_exprs.items()
    ]
    combination_counts = warehouse.resolved_log.groupBy(
        *month_keys(), *format_columns
    ).count()
    return (
        combination_counts.unpivot(
            ["year", "month", "count"], list(format_exprs), "column_name", "kind"
        )
        .groupBy("year", "month", "column_name", "kind")
        .agg(F.sum("count").alias("calls"))
    )


def find_duplicate_trades(warehouse: Warehouse) -> DataFrame:
    """Return trades that were logged more than once, with the excess cost added by the duplicates."""
    excess_cost = (F.col("cost") * (F.col("calls") - 1)).cast("double")
    return (
        warehouse[CALL_LEDGER]
        .filter(all_not_null(*TRADE_DEDUP_KEY))
        .groupBy(*TRADE_DEDUP_KEY)
        .agg(F.min("call_id").alias("first_call_id"), F.count("*").alias("calls"))
        .filter(F.col("calls") > 1)
        .select(
            "first_call_id", *TRADE_DEDUP_KEY, "calls", excess_cost.alias("excess_cost")
        )
    )


def summarize_uncharged_trades(warehouse: Warehouse) -> DataFrame:
    """Aggregate trades that lose fee income to missing or invalid data, by calendar month, `loss` and `cause`.

    The loss is the whole `fee` if the trade has no cost or lacks a required exchange rate. It is only the `commission`
    if the stock has no known type or a price of zero, since the currency fee is still charged. The cause is the issue
    to fix first, so missing data in the call log is never attributed to the stock list or the price feed.
    """
    stock_issue = F.when(F.isnull("stock_id"), "no_stock").when(
        F.isnull("listed"), "unknown_stock"
    )
    date_issue = F.when(F.isnull("date"), "no_date")
    cause = (
        F.when(F.isnull("amount"), "unreadable_value")
        .when(F.isnull("cost") & F.isnotnull("price"), "excessive_value")
        .when(F.isnull("cost"), F.coalesce(stock_issue, date_issue, F.lit("no_price")))
        .when(
            F.isnull("currency_fee"), F.coalesce(date_issue, F.lit("no_exchange_rate"))
        )
        .when(F.isnull("stock_type"), F.coalesce(stock_issue, F.lit("no_stock_type")))
        .when((F.col("unit") == SHARES) & (F.col("price") == 0), "zero_price")
    )
    loss = F.when(F.isnull("fee"), "fee").otherwise("commission")
    return (
        finance.with_fees(warehouse, warehouse.calls.filter(F.isnotnull("call_status")))
        .filter(cause.isNotNull())
        .groupBy(*month_keys(), loss.alias("loss"), cause.alias("cause"))
        .agg(
            F.count("*").alias("trades"),
            sum_or_zero("cost").cast("double").alias("traded_value"),
        )
    )


def find_price_gaps(warehouse: Warehouse) -> DataFrame:
    """Return date ranges with no usable price between two priced days, with the number of share trades in each.

    Calls are pre-aggregated by stock and day, so each window partition has at most two rows per calendar day.
    """
    priced_days = warehouse.usable_prices.select(
        "stock_id", "date", F.col("date").alias("priced_on")
    )
    daily_share_calls = (
        warehouse.calls.filter(F.col("unit") == SHARES)
        .groupBy("stock_id", "date")
        .count()
        .dropna()
    )
    stock_window = Window.partitionBy("stock_id")
    price_intervals = (
        union_all([priced_days, daily_share_calls])
        .withColumn(
            "last_priced", F.max("priced_on").over(stock_window.orderBy("date"))
        )
        .groupBy("stock_id", "last_priced")
        .agg(
            F.sum(F.when(F.col("date") > F.col("last_priced"), F.col("count"))).alias(
                "share_calls"
            )
        )
        .withColumn(
            "next_priced",
            F.lead("last_priced").over(stock_window.orderBy("last_priced")),
        )
    )
    return price_intervals.select(
        "stock_id",
        F.date_add("last_priced", 1).alias("gap_start"),
        F.date_sub("next_priced", 1).alias("gap_end"),
        (F.datediff("next_priced", "last_priced") - 1).cast("bigint").alias("days"),
        F.zeroifnull("share_calls").alias("share_calls"),
    ).filter(F.col("days") > 0)


def suggest_broker_corrections(warehouse: Warehouse) -> DataFrame:
    """Return each unmatched broker entry with its call count and a suggested broker within edit distance 2."""
    brokers = warehouse[DIM_BROKER]
    entry_counts = (
        warehouse.feeds["raw_calls"]
        .filter(F.isnotnull("broker"))
        .groupBy("broker")
        .count()
    )
    unmatched = materialize(
        with_broker_ids(entry_counts, brokers)
        .filter(F.isnull("broker_id"))
        .groupBy(normalize_text("broker").alias("text"))
        .agg(F.sum("count").alias("calls"))
    )
    suggestions = lookup(
        unmatched,
        fuzzy_match_names(unmatched, build_broker_name_lookup(brokers)),
        "text",
    )
    return suggestions.withColumnsRenamed({"text": "broker_text", "id": "broker_id"})


def reconcile_marts(warehouse: Warehouse) -> DataFrame:
    """Compare each mart's total, summed from its own rows, with the total of its call-level source data."""
    warehouse = warehouse.with_calls_materialized()
    sales_marts = {
        "mart_broker_sales_per_month": sales.build_broker_sales_per_month(warehouse),
        "mart_broker_ranking": sales.build_broker_ranking(warehouse),
        "mart_team_sales_per_day": sales.build_team_sales_per_day(warehouse),
        "mart_team_sales_per_month": sales.build_team_sales_per_month(warehouse),
        "mart_team_ranking": sales.build_team_ranking(warehouse),
    }
    sums = [
        *(
            _sum_for_marts(mart, "revenue", "mart_total", name)
            for name, mart in sales_marts.items()
        ),
        _sum_for_marts(warehouse.calls, "cost", "base_total", *sales_marts),
        _sum_for_marts(
            payroll.monthly_salaries(warehouse),
            "salary",
            "mart_total",
            "mart_broker_salaries",
        ),
        _sum_for_marts(
            payroll.build_pay_groups(warehouse),
            "salary",
            "base_total",
            "mart_broker_salaries",
        ),
        _sum_for_marts(
            finance.monthly_fee_income(warehouse),
            "revenue",
            "mart_total",
            "mart_monthly_revenues",
        ),
        _sum_for_marts(
            finance.with_fees(warehouse, warehouse.calls),
            "fee",
            "base_total",
            "mart_monthly_revenues",
        ),
    ]
    total_columns = ("mart_total", "base_total")
    totals = (
        union_all(sums)
        .groupBy("mart_name")
        .agg(*(F.max(name).alias(name) for name in total_columns))
    )
    within_tolerance = (
        F.abs(F.col("mart_total") - F.col("base_total"))
        <= F.abs("base_total") * RECONCILIATION_TOLERANCE
    )
    return totals.withColumns(cast_to_doubles(*total_columns)).withColumn(
        "agrees", within_tolerance
    )


def _classify_id_or_name(column: str) -> Column:
    return F.when(parse_integer(column).isNull(), "name").otherwise("id")


def _sum_for_marts(
    df: DataFrame, amount_column: str, output_column: str, *mart_names: str
) -> DataFrame:
    """Return the exact sum of `amount_column` as `output_column`, repeated in one row per mart name."""
    total_df = df.agg(sum_or_zero(to_money(F.col(amount_column))).alias(output_column))
    return total_df.withColumn("mart_name", F.explode(F.lit(list(mart_names))))
