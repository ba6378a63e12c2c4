"""Entry points that compute a mart from `source_dir`, either a stored warehouse or a directory of feeds.

Unless a job states otherwise, `month` is the month of year, aggregated across all years. Calls with no broker,
team or date are grouped under a null key.
"""

from pyspark.sql import DataFrame, SparkSession

from brokerlake.functions.money import cast_to_doubles
from brokerlake.operators.profiling import count_rows_per_frame
from brokerlake.plans.marts import finance, payroll, sales, views
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import CALL_LEDGER


def mart_new_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned investor sign-ups, for team managers to assign to their brokers."""
    return sales.build_new_investors(Warehouse.open(spark, source_dir))


def mart_broker_sales_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shares and value traded per broker and month, ranked across all broker-months, for team managers."""
    return sales.build_broker_sales_per_month(Warehouse.open(spark, source_dir))


def mart_broker_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the existing all-time broker ranking, which counts each call once per price row of its stock."""
    return sales.build_broker_ranking(Warehouse.open(spark, source_dir))


def broker_ranking_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the all-time broker ranking by actual traded value, counting each call once at its trade-date price."""
    return sales.build_broker_ranking(
        Warehouse.open(spark, source_dir), match_date=True
    )


def mart_team_sales_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shares and value traded per team and day, ranked across all team-days, for the CEO."""
    return sales.build_team_sales_per_day(Warehouse.open(spark, source_dir))


def mart_team_sales_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shares and value traded per team and month, ranked across all team-months, for the CEO."""
    return sales.build_team_sales_per_month(Warehouse.open(spark, source_dir))


def mart_team_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return teams ranked by all-time traded value, for the CEO."""
    return sales.build_team_ranking(Warehouse.open(spark, source_dir))


def salary_per_call_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payslip line items: call count, commission and salary per group of a broker's matching calls in a day."""
    pay_groups = payroll.build_pay_groups(Warehouse.open(spark, source_dir))
    return pay_groups.drop("blue_chip").withColumns(
        cast_to_doubles("commission", "salary")
    )


def salary_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each broker's earnings for each day on which they made calls."""
    return payroll.daily_salaries(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("salary")
    )


def mart_broker_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each broker's base pay plus commission per month, for accounting."""
    return payroll.monthly_salaries(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("salary")
    )


def monthly_salary_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total payroll per month, including pay for calls with an unknown broker."""
    return payroll.monthly_expense(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("total_salaries")
    )


def payroll_daily_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payroll per broker and calendar month, assuming base pay is paid once per working day."""
    salaries = payroll.salaries_with_daily_base(Warehouse.open(spark, source_dir))
    return salaries.withColumns(cast_to_doubles("commission", "salary"))


def highest_paid_broker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top earner for each of the twelve months and register the SQL function `highest_paid(month)`."""
    return views.register_highest_paid(spark, Warehouse.open(spark, source_dir))


def call_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fee charged for each call: commission by stock type, plus a foreign currency fee."""
    warehouse = Warehouse.open(spark, source_dir)
    fees = finance.with_fees(warehouse, warehouse[CALL_LEDGER]).withColumns(
        cast_to_doubles("commission", "fee")
    )
    return fees.select("call_id", "date", "commission", "currency_fee", "fee")


def daily_revenues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fee income per day, or null for a day whose calls earned no fee."""
    return finance.daily_fee_income(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("revenues")
    )


def mart_monthly_revenues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fee income per month, for the CFO."""
    return finance.monthly_fee_income(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("revenue")
    )


def mart_monthly_gross_profits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fee income minus payroll per month, for the CFO. Profit is negative when payroll exceeds fees."""
    return finance.monthly_profits(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("profit")
    )


def total_gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the firm's gross profit across all months as a single value."""
    return finance.total_profit(Warehouse.open(spark, source_dir)).withColumns(
        cast_to_doubles("total_profit")
    )


def register_mart_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the nine marts as temporary views and return the row count of each.

    When reading from feeds, the resolved call log is materialized up front so that view queries do not clean it again.
    """
    warehouse = Warehouse.open(spark, source_dir).with_calls_materialized()
    return count_rows_per_frame(views.register_marts(spark, warehouse), "view_name")
