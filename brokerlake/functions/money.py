"""Exact decimal arithmetic for monetary amounts.

Floating-point sums depend on task completion order, which would make ranks and ties nondeterministic.
Amounts therefore stay decimal until the final output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scale of 8 fits a cost multiplied by a rate. Precision stays below Spark's maximum of 38 so that amounts can be
# added and subtracted without Spark reducing the scale.
MONEY_TYPE = "decimal(34,8)"


def to_money(amount: Column) -> Column:
    """Cast the amount to `MONEY_TYPE`."""
    return amount.cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if it has no non-null amounts."""
    return to_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null amounts."""
    return F.zeroifnull(total(amount))


def cast_to_doubles(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that casts decimal columns to double for output."""
    return {name: F.col(name).cast("double") for name in columns}
