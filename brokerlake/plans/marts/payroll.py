"""Broker payroll: base pay per pay group, plus commission on every trade. Amounts are exact decimals.

A pay group is the set of calls with the same broker, stock, date, status and cost. A repeated trade therefore earns
commission again but no additional base pay, and a broker's calls without a deal on one day share one base payment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.functions.money import to_money, total
from brokerlake.functions.nulls import all_not_null
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.rules import Tariff

PAY_GROUP_KEYS = ("broker_id", "stock_id", "date", "call_status", "cost")


def aggregate_pay_groups(
    calls: DataFrame, tariff: Tariff, num_partitions: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate calls with a `blue_chip` column into pay groups with `calls`, `commission` and `salary`.

    `extra_aggs` are additional aggregates, so a job can compute pay and fees in a single pass over the calls.
    There are nearly as many groups as calls, so the calls are first repartitioned to limit aggregation state per task.
    Partitioning by broker and week lets partial aggregation shrink per-broker sums before the next shuffle.
    """
    partitioned = calls.withColumn("_week", F.trunc("date", "week")).repartition(
        num_partitions, "broker_id", "_week"
    )
    groups = (
        partitioned.groupBy(*PAY_GROUP_KEYS, "blue_chip", "_week")
        .agg(F.count("*").alias("calls"), *extra_aggs)
        .drop("_week")
    )
    commission = to_money(
        F.col("calls").cast("decimal(12,0)") * call_commission(tariff)
    )
    return groups.withColumn("commission", commission).withColumn(
        "salary", F.col("commission") + tariff.base_pay
    )


def build_pay_groups(
    warehouse: Warehouse,
    calls: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build pay groups from all calls or the given resolved calls. Set `num_partitions` for calls not in the warehouse."""
    calls = warehouse.costed_calls if calls is None else warehouse.with_stocks(calls)
    return aggregate_pay_groups(
        calls, warehouse.tariff, num_partitions or warehouse.call_tasks
    )


def daily_salaries(warehouse: Warehouse) -> DataFrame:
    """Return each broker's `salary` per day."""
    return (
        build_pay_groups(warehouse)
        .groupBy("broker_id", "date")
        .agg(total("salary").alias("salary"))
    )


def monthly_salaries(
    warehouse: Warehouse, calls: DataFrame | None = None, *, by_year: bool = False
) -> DataFrame:
    """Return each broker's `salary` per month, from all calls or the given resolved calls."""
    return (
        build_pay_groups(warehouse, calls)
        .groupBy("broker_id", *month_keys(by_year))
        .agg(total("salary").alias("salary"))
    )


def monthly_expense(warehouse: Warehouse, *, by_year: bool = False) -> DataFrame:
    """Return the firm's `total_salaries` per month."""
    return (
        build_pay_groups(warehouse)
        .groupBy(*month_keys(by_year))
        .agg(total("salary").alias("total_salaries"))
    )


def salaries_with_daily_base(warehouse: Warehouse) -> DataFrame:
    """Return payroll per calendar month under the alternative rule of one base payment per working day."""
    calls = warehouse.with_stocks(
        warehouse.calls.filter(all_not_null("broker_id", "date"))
    )
    # Track a month's working days in an integer bitmask to avoid the extra shuffle of a distinct count.
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    monthly_totals = calls.groupBy("broker_id", *month_keys()).agg(
        F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("working_days"),
        total(call_commission(warehouse.tariff)).alias("commission"),
    )
    return monthly_totals.withColumn(
        "salary",
        F.col("working_days") * warehouse.tariff.base_pay + F.col("commission"),
    )


def find_highest_paid(salaries: DataFrame) -> DataFrame:
    """Return the highest-paid broker for all twelve months. Ties go to the lowest ID; months with no data have nulls."""
    sort_key = F.struct(-F.col("salary"), F.isnull("broker_id"), "broker_id")
    top_earners = salaries.groupBy("month").agg(
        F.min_by("broker_id", sort_key).alias("broker_id"),
        F.max("salary").alias("salary"),
    )
    months = salaries.sparkSession.range(1, 13, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
    return months.join(top_earners, "month", "left")


def call_commission(tariff: Tariff) -> Column:
    """Return the broker's commission per call, or 0 unless it is a trade with a stock and a cost. Requires `blue_chip`."""
    rate = F.when(F.col("blue_chip"), tariff.blue_chip_pay_rate).otherwise(
        tariff.other_pay_rate
    )
    is_trade = all_not_null("stock_id", "call_status")
    return F.zeroifnull(F.when(is_trade, F.col("cost") * rate))
