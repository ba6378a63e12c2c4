"""Performance reports for brokers, teams and managers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_index, month_keys
from brokerlake.functions.money import cast_to_doubles, total
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.trades import PURCHASED, SOLD
from brokerlake.operators.execution import mark_for_shuffle_reuse
from brokerlake.operators.hierarchy import compute_descendant_totals, trace_roots
from brokerlake.operators.joins import lookup
from brokerlake.operators.numbering import dense_rank_desc
from brokerlake.plans.marts.finance import aggregate_fees_and_payroll
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import DIM_BROKER, DIM_SALES_TEAM


def build_monthly_leaderboard(warehouse: Warehouse) -> DataFrame:
    """Rank brokers by revenue within each calendar month, and add their rank from the previous calendar month."""
    calls = warehouse.calls.filter(all_not_null("broker_id", "date"))
    revenues = calls.groupBy("broker_id", *month_keys()).agg(
        F.sum("cost").alias("revenue")
    )
    previous_month_window = (
        Window.partitionBy("broker_id").orderBy(month_index()).rangeBetween(-1, -1)
    )
    return dense_rank_desc(
        revenues, "revenue", "d_rank_num", ["year", "month"]
    ).withColumns(
        {
            "previous_rank": F.max("d_rank_num").over(previous_month_window),
            **cast_to_doubles("revenue"),
        }
    )


def rank_daily_top_teams(warehouse: Warehouse, top_n: int = 3) -> DataFrame:
    """Return the teams ranked in each day's `top_n`, with their share of that day's traded value across all teams.

    Spark applies the rank limit within each task before the shuffle, so partitions stay small even for busy days.
    """
    calls = warehouse.with_teams(warehouse.calls).filter(
        all_not_null("team_id", "date")
    )
    revenues = (
        calls.groupBy("date", "team_id")
        .agg(F.sum("cost").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    rank = F.dense_rank().over(Window.partitionBy("date").orderBy(F.desc("revenue")))
    top_teams = revenues.withColumn("d_rank_num", rank).filter(
        F.col("d_rank_num") <= top_n
    )
    daily_totals = revenues.groupBy("date").agg(
        F.sum("revenue").cast("double").alias("day_total")
    )
    return lookup(top_teams, daily_totals, "date", "inner").select(
        "date",
        "team_id",
        F.col("revenue").cast("double"),
        (F.col("revenue") / F.col("day_total")).alias("day_share"),
        F.col("d_rank_num").cast("bigint"),
    )


def compute_broker_profitability(warehouse: Warehouse) -> DataFrame:
    """Compute fee revenue, pay and profit for every broker in the broker dimension, with their team's total profit."""
    staff = warehouse.with_teams(warehouse[DIM_BROKER])
    broker_totals = mark_for_shuffle_reuse(
        aggregate_fees_and_payroll(warehouse, warehouse.calls, "broker_id").drop(
            "traded_value"
        )
    )
    fees = F.zeroifnull("fee_revenue")
    pay = F.zeroifnull("payroll")
    broker_profits = lookup(staff, broker_totals, "broker_id").select(
        "broker_id",
        "team_id",
        F.zeroifnull("calls").alias("calls"),
        fees.alias("fee_revenue"),
        pay.alias("pay"),
        (fees - pay).alias("profit"),
    )
    team_profits = broker_profits.groupBy("team_id").agg(
        total("profit").alias("team_profit")
    )
    report = lookup(broker_profits, team_profits, "team_id").select(
        *broker_profits.columns, "team_profit"
    )
    return report.withColumns(
        cast_to_doubles("fee_revenue", "pay", "profit", "team_profit")
    )


def compute_broker_conversion(warehouse: Warehouse) -> DataFrame:
    """Compute calls, trades, conversion rate and investors called and converted, per broker and calendar month."""
    trade_count_aggs = (
        F.count_if(F.col("call_status") == side).alias(side)
        for side in (PURCHASED, SOLD)
    )
    counts_by_investor = (
        warehouse.calls.filter(all_not_null("broker_id", "date"))
        .groupBy("broker_id", *month_keys(), "inv_id")
        .agg(F.count("*").alias("calls"), *trade_count_aggs)
    )
    trade_count = F.col(PURCHASED) + F.col(SOLD)
    return counts_by_investor.groupBy("broker_id", "year", "month").agg(
        *(F.sum(name).alias(name) for name in ("calls", PURCHASED, SOLD)),
        (F.sum(trade_count) / F.sum("calls")).alias("conversion_rate"),
        F.count("inv_id").alias("investors_called"),
        F.count(F.when(trade_count > 0, F.col("inv_id"))).alias("investors_won"),
    )


def find_frequent_notes(warehouse: Warehouse, top_n: int = 5) -> DataFrame:
    """Return each team's `top_n` most frequent notes on calls without a trade, breaking ties alphabetically."""
    unconverted_calls = warehouse.calls.filter(F.isnull("call_status")).withColumn(
        "note", F.lower(F.trim("comments"))
    )
    note_counts = (
        warehouse.with_teams(unconverted_calls.filter(F.col("note") != ""))
        .filter(F.isnotnull("team_id"))
        .groupBy("team_id", "note")
        .agg(F.count("*").alias("calls"))
    )
    rank = F.row_number().over(
        Window.partitionBy("team_id").orderBy(F.desc("calls"), "note")
    )
    return note_counts.select("team_id", rank.alias("place"), "note", "calls").filter(
        F.col("place") <= top_n
    )


def resolve_reporting_chains(warehouse: Warehouse) -> DataFrame:
    """Return each broker's top-level manager and hierarchy depth, or set `looped` if the chain contains a cycle."""
    return trace_roots(_build_reporting_edges(warehouse)).select(
        F.col("node").alias("broker_id"),
        F.col("root").alias("head_id"),
        "depth",
        F.isnull("root").alias("looped"),
    )


def compute_organization_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each known manager's own traded value, and the headcount and traded value of their organization."""
    revenues = warehouse.calls.groupBy(F.col("broker_id").alias("node")).agg(
        F.sum("cost").alias("revenue")
    )
    staff = lookup(_build_reporting_edges(warehouse), revenues, "node").select(
        "node",
        "parent",
        F.lit(1).cast("bigint").alias("heads"),
        F.zeroifnull("revenue").alias("revenue"),
    )
    managers = warehouse[DIM_SALES_TEAM].toDF("node")
    return lookup(
        compute_descendant_totals(staff, ["heads", "revenue"]),
        managers,
        "node",
        "left_semi",
    ).select(
        F.col("node").alias("manager_id"),
        F.col("total_heads").alias("headcount"),
        F.col("revenue").cast("double").alias("own_revenue"),
        F.col("total_revenue").cast("double"),
    )


def _build_reporting_edges(warehouse: Warehouse) -> DataFrame:
    """Build broker (`node`) to manager (`parent`) edges. `parent` is null unless it is a different, known broker."""
    brokers = warehouse[DIM_BROKER].select("broker_id")
    manager_lookup = brokers.select(
        F.col("broker_id").alias("team_id"), F.col("broker_id").alias("manager_id")
    )
    brokers_with_managers = lookup(
        warehouse.with_teams(brokers), manager_lookup, "team_id"
    )
    return brokers_with_managers.select(
        F.col("broker_id").alias("node"),
        F.nullif("manager_id", "broker_id").alias("parent"),
    )
