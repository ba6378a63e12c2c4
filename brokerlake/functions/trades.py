"""Parsing and valuation of the trades recorded in the call log.

The log's `value` column holds dollars (`512.4$`) or a number of shares (`27`); a leading minus marks a sale.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASED = "purchased"
SOLD = "sold"
DOLLARS = "dollars"
SHARES = "shares"

_TRADE_VALUE_PATTERN = r"\A *-?([0-9]{1,14}(?:\.[0-9]{1,4})?)\$? *\z"


def parse_trade_amount(value: Column | str) -> Column:
    """Extract the unsigned amount from a trade value. Return null if the value is malformed."""
    return F.regexp_extract(value, _TRADE_VALUE_PATTERN, 1).try_cast("decimal(18,4)")


def parse_trade_unit(value: Column | str, amount: Column | str) -> Column:
    """Return the unit of a trade value (`dollars` or `shares`), or null if the parsed `amount` is null."""
    return F.when(
        F.isnotnull(amount),
        F.when(F.contains(value, F.lit("$")), DOLLARS).otherwise(SHARES),
    )


def is_malformed(value: Column | str) -> Column:
    """Check whether a value is non-null but cannot be parsed. Never returns null."""
    return F.isnotnull(value) & ~F.rlike(value, F.lit(_TRADE_VALUE_PATTERN))


def is_no_deal(stock: Column | str) -> Column:
    """Check whether `stock` is the integer 0, the sentinel brokers enter for a call with no deal. Never returns null."""
    return F.isnotnull(stock) & F.rlike(stock, F.lit(r"\A *[+-]?0{1,18} *\z"))


def parse_trade_side(value: Column | str) -> Column:
    """Return `sold` or `purchased` based on the value's sign, even if it is malformed. Return null for a null value."""
    return F.when(F.ltrim(value).startswith("-"), SOLD).when(
        F.isnotnull(value), PURCHASED
    )


def cost_of_shares(amount: Column, price: Column) -> Column:
    """Multiply shares by price, rounding half up to four decimal places. Return null on overflow."""
    return (amount * price).try_cast("decimal(20,4)")


def trade_cost(unit: Column, amount: Column, price: Column) -> Column:
    """Return a trade's unsigned dollar value. `price` is only used for trades denominated in shares."""
    return F.when(unit == DOLLARS, amount).otherwise(cost_of_shares(amount, price))


def traded_shares(cost: Column, price: Column) -> Column:
    """Divide cost by price, rounding half up to six decimal places. Return null if the price is zero.

    Decimal division is slow, so a fast path uses doubles. Below a million shares, the floating-point error is under a
    thousandth of the last decimal place, so the result is safe unless it is close to a rounding tie. Other rows fall
    back to decimal division, where widening the divisor gives the quotient a scale of 18, enough to avoid
    double-rounding errors.
    """
    micro_shares = F.try_divide(cost.cast("double"), price.cast("double")) * 1e6
    rounded = F.rint(micro_shares)
    use_fast_path = (F.abs(micro_shares - rounded) < 0.49) & (F.abs(rounded) < 1e12)
    fast_result = rounded.try_cast("bigint").try_cast("decimal(12,0)") * Decimal(
        "0.000001"
    )
    return F.when(use_fast_path, fast_result).otherwise(
        F.round(F.try_divide(cost, price.cast("decimal(13,4)")), 6)
    )


def amount_for_side(side: str, amount: Column | str) -> Column:
    """Return `amount` where `call_status` equals `side`, and null otherwise."""
    return F.when(
        F.col("call_status") == side,
        F.col(amount) if isinstance(amount, str) else amount,
    )
