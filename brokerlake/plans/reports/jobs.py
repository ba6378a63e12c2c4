"""Entry points that compute a report from `source_dir`, either a stored warehouse or a directory of feeds.

Unlike the marts, reports do not combine the same month across different years.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerlake.plans.reports import estimates, firm, portfolios, retention, sales_force
from brokerlake.plans.warehouse.model import Warehouse


def profit_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly traded value, fees, payroll and profit, with a running total and a prior-year comparison."""
    return firm.build_monthly_income_statement(Warehouse.open(spark, source_dir))


def fee_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fee revenue by country and stock type, with subtotals for each and a grand total."""
    return firm.aggregate_fees_by_country_and_type(Warehouse.open(spark, source_dir))


def stock_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stock's inflows and outflows, per day and over the trailing week."""
    return firm.compute_daily_net_flows(Warehouse.open(spark, source_dir))


def broker_monthly_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each broker's monthly rank alongside their rank in the previous month."""
    return sales_force.build_monthly_leaderboard(Warehouse.open(spark, source_dir))


def team_daily_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three teams per day, including ties, with their share of the day's traded value."""
    return sales_force.rank_daily_top_teams(Warehouse.open(spark, source_dir))


def broker_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return profit (fee revenue minus pay) for each broker and their team."""
    return sales_force.compute_broker_profitability(Warehouse.open(spark, source_dir))


def broker_call_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each broker's monthly call conversion rate, with counts of investors called and converted."""
    return sales_force.compute_broker_conversion(Warehouse.open(spark, source_dir))


def call_comment_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team's five most frequent comments on calls that did not result in a trade."""
    return sales_force.find_frequent_notes(Warehouse.open(spark, source_dir))


def broker_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each broker's top-level manager, flagging reporting chains that contain a cycle."""
    return sales_force.resolve_reporting_chains(Warehouse.open(spark, source_dir))


def manager_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return headcount and traded value for each manager's organization, including indirect reports."""
    return sales_force.compute_organization_totals(Warehouse.open(spark, source_dir))


def investor_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each investor's monthly purchases, sales, fees and cumulative net investment."""
    return portfolios.build_monthly_statements(Warehouse.open(spark, source_dir))


def investor_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net shares held and current market value per investor and stock."""
    return portfolios.compute_positions(Warehouse.open(spark, source_dir))


def investor_realized_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the FIFO realized gain or loss per investor and stock, before fees."""
    return portfolios.compute_realized_gains(Warehouse.open(spark, source_dir))


def assets_under_management(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily market value of all holdings, with its change and the net inflow."""
    return portfolios.compute_daily_assets(Warehouse.open(spark, source_dir))


def investor_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly retention for investor cohorts defined by the month of their first trade."""
    return retention.build_retention_cohorts(Warehouse.open(spark, source_dir))


def dormant_investors(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date | None = None,
    idle_days: int = 90
) -> DataFrame:
    """Return a call list of dormant investors for team managers, with the broker who handled each one's last trade."""
    return retention.find_dormant_investors(
        Warehouse.open(spark, source_dir), as_of, idle_days
    )


def approx_active_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct counts of active investors by team, by month and overall."""
    return estimates.estimate_active_investors(Warehouse.open(spark, source_dir))


def approx_trade_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate trade cost quantiles per stock type and month."""
    return estimates.estimate_cost_quantiles(Warehouse.open(spark, source_dir))


def approx_most_traded_stocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stocks that account for at least 0.5% of a month's trades, with approximate counts."""
    return estimates.estimate_most_traded_stocks(Warehouse.open(spark, source_dir))
