"""Fee revenue and profit after payroll. Amounts are exact decimals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.functions.money import to_money, total
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.trades import PURCHASED
from brokerlake.plans.marts.payroll import aggregate_pay_groups
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import CALL_LEDGER


def with_fees(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Add each call's `commission`, `currency_fee` and their sum `fee`, along with the joined lookup columns.

    The fee is null, not zero, if the call's cost or a required exchange rate is missing.
    """
    charges_df = _with_charges(
        warehouse, warehouse.with_investors(warehouse.with_stocks(calls))
    )
    fee_cols = {
        "currency_fee": _currency_fee(),
        "fee": F.col("commission") + _currency_fee(),
    }
    return charges_df.withColumns(fee_cols).drop("_shekel_fee", "_euro_fee")


def daily_fee_income(warehouse: Warehouse) -> DataFrame:
    """Return fee income, as `revenues`, for each day with calls."""
    return (
        _compute_fee_components(warehouse)
        .groupBy("date")
        .agg(total("fee").alias("revenues"))
    )


def monthly_fee_income(warehouse: Warehouse, *, by_year: bool = False) -> DataFrame:
    """Return fee income, as `revenue`, for each month with calls."""
    return (
        _compute_fee_components(warehouse)
        .groupBy(*month_keys(by_year))
        .agg(total("fee").alias("revenue"))
    )


def aggregate_fees_and_payroll(
    warehouse: Warehouse, calls: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate `calls`, `traded_value`, `fee_revenue` and `payroll` by `keys`, which may use the broker and date.

    Fees are aggregated together with the pay groups, so revenue and payroll come from a single pass over the calls.
    """
    extra_aggs = [total("cost").alias("traded_value"), total("fee").alias("fees")]
    return (
        aggregate_pay_groups(
            with_fees(warehouse, calls),
            warehouse.tariff,
            warehouse.call_tasks,
            *extra_aggs,
        )
        .groupBy(*keys)
        .agg(
            F.sum("calls").alias("calls"),
            total("traded_value").alias("traded_value"),
            total("fees").alias("fee_revenue"),
            total("salary").alias("payroll"),
        )
    )


def monthly_profits(warehouse: Warehouse, *, by_year: bool = False) -> DataFrame:
    """Return fee income minus payroll per month, or null for a month with no fees. Undated calls are excluded."""
    monthly_df = aggregate_fees_and_payroll(
        warehouse,
        warehouse.costed_calls.filter(F.isnotnull("date")),
        *month_keys(by_year),
    )
    profit_df = monthly_df.withColumn("profit", F.col("fee_revenue") - F.col("payroll"))
    return profit_df.drop("calls", "traded_value", "fee_revenue", "payroll")


def total_profit(warehouse: Warehouse) -> DataFrame:
    """Return a single row with the sum of the monthly profits."""
    return monthly_profits(warehouse).agg(total("profit").alias("total_profit"))


def _compute_fee_components(warehouse: Warehouse) -> DataFrame:
    """Return `date` and `fee` rows that sum to each day's total call fees.

    Stored calls are cheap to scan twice. On days with both exchange rates, the commission does not depend on the
    investor, so only calls that may incur a currency fee need the join to investors.
    """
    if not warehouse.is_stored(CALL_LEDGER):
        return with_fees(warehouse, warehouse.costed_calls)
    calls = _with_charges(warehouse, warehouse.costed_calls)
    has_rates = all_not_null("_shekel_fee", "_euro_fee")
    commissions_df = calls.select(
        "date", to_money(F.when(has_rates, F.col("commission"))).alias("fee")
    )
    has_no_currency_fee = (
        has_rates & (F.col("_shekel_fee") == 0) & (F.col("_euro_fee") == 0)
    )
    unresolved_df = calls.filter(F.isnotnull("commission") & ~has_no_currency_fee)
    unresolved_df = unresolved_df.withColumn(
        "commission", F.when(~has_rates, F.col("commission"))
    )
    remaining_fee = to_money(F.zeroifnull("commission") + _currency_fee())
    return commissions_df.union(
        warehouse.with_investors(unresolved_df).select("date", remaining_fee)
    )


def _with_charges(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Add `commission` and each foreign currency's fee in whole dollars, rounded up for purchases and down otherwise.

    The currency fee depends on the day's exchange rate rather than the trade size, so it is computed once per day.
    """
    tariff = warehouse.tariff
    is_blue_chip = F.col("blue_chip")
    rate = (
        F.when(is_blue_chip, tariff.blue_chip_fee_rate)
        .when(~is_blue_chip, tariff.other_fee_rate)
        .otherwise(Decimal(0))
    )
    raw_fees = {
        "shekel": F.col("s_to_d") * tariff.shekel_fee_rate,
        "euro": F.col("e_to_d") * tariff.euro_fee_rate,
    }
    daily_fees = {}
    charge_cols = {"commission": F.col("cost") * rate}
    for currency, raw_fee in raw_fees.items():
        ceil_col = f"_{currency}_up"
        floor_col = f"_{currency}_down"
        daily_fees |= {
            ceil_col: F.ceil(raw_fee).cast("bigint"),
            floor_col: F.floor(raw_fee).cast("bigint"),
        }
        charge_cols[f"_{currency}_fee"] = F.when(
            F.col("call_status") == PURCHASED, F.col(ceil_col)
        ).otherwise(F.col(floor_col))
    return (
        calls.join(warehouse.rates.withColumns(daily_fees), "date", "left")
        .withColumns(charge_cols)
        .drop(*daily_fees)
    )


def _currency_fee() -> Column:
    """Select the fee added by `_with_charges` that matches the investor's `currency`."""
    currency = F.col("currency")
    return (
        F.when(currency == "shekel", F.col("_shekel_fee"))
        .when(currency == "euro", F.col("_euro_fee"))
        .otherwise(0)
    )
