"""Investor cohort retention and dormancy reports."""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.money import sum_or_zero
from brokerlake.functions.nulls import all_not_null
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import DIM_INVESTOR


def build_retention_cohorts(warehouse: Warehouse) -> DataFrame:
    """Group investors into cohorts by first trade month, and count active investors and trades in each month since.

    Both the investor and cohort window partitions hold one row per calendar month.
    """
    trades = warehouse.calls.filter(all_not_null("inv_id", "date", "call_status"))
    active_months = trades.groupBy(
        "inv_id", F.trunc("date", "month").alias("month")
    ).count()
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("inv_id"))
        )
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("investors"), F.sum("count").alias("trades"))
        .withColumn(
            "retention", F.col("investors") / F.first("investors").over(cohort_window)
        )
    )


def find_last_business_day(calls: DataFrame) -> date | None:
    """Return the latest date with at least three calls and at least 10% of the median daily call count.

    The threshold filters out mistyped dates. If no date meets it, return the latest date with the highest count.
    """
    daily_counts = dict(
        calls.filter(F.isnotnull("date")).groupBy("date").count().collect()
    )
    if not daily_counts:
        return None
    min_calls = min(
        max(3, median(daily_counts.values()) / 10), max(daily_counts.values())
    )
    return max(day for day, count in daily_counts.items() if count >= min_calls)


def find_dormant_investors(
    warehouse: Warehouse, as_of: date | None = None, idle_days: int = 90
) -> DataFrame:
    """Return known investors whose last trade was at least `idle_days` before `as_of`, with that trade's broker.

    `as_of` defaults to the last business day in the call log. Trades after that date are ignored.
    """
    as_of = F.lit(as_of or find_last_business_day(warehouse.calls)).cast("date")
    investor_activity = (
        warehouse.calls.filter(F.isnotnull("call_status") & (F.col("date") <= as_of))
        .groupBy("inv_id")
        .agg(
            F.max(F.struct("date", "seq_no", "broker_id")).alias("last"),
            sum_or_zero("cost").cast("double").alias("traded_value"),
        )
        .select(
            "inv_id",
            "last.broker_id",
            F.col("last.date").alias("last_trade"),
            "traded_value",
        )
        .withColumn("idle_days", F.datediff(as_of, "last_trade"))
    )
    dormant_investors = warehouse.with_teams(
        investor_activity.filter(F.col("idle_days") >= idle_days)
    )
    contacts = warehouse[DIM_INVESTOR].select(
        "inv_id", "first_name", "last_name", "phone"
    )
    return contacts.join(dormant_investors, "inv_id")
