"""Calendar keys for grouping and partitioning."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period expressions used to partition large tables: the `date` column as yyyymm, or the `month` column.
# Rows with a null date or month get period 0.
YEAR_MONTH_EXPR = "coalesce(year(date) * 100 + month(date), 0)"
MONTH_NUMBER_EXPR = "coalesce(month, 0)"


def month_keys(by_year: bool = True) -> list[Column]:
    """Return `year` and `month` keys from `date`. If `by_year` is false, return only `month` to group across years."""
    month = F.month("date").alias("month")
    return [F.year("date").alias("year"), month] if by_year else [month]


def month_index() -> Column:
    """Combine the `year` and `month` columns into a sequential month index."""
    return F.col("year") * 12 + F.col("month")


def in_periods(periods: Collection[int]) -> Column:
    """Check whether `date` is in one of the periods. Includes a range predicate to enable Parquet data skipping."""
    year_months = sorted(period for period in periods if period)
    if not year_months:
        return F.lit(False)
    first, last = (
        F.make_date(*map(F.lit, (*divmod(period, 100), 1)))
        for period in (year_months[0], year_months[-1])
    )
    return F.col("date").between(first, F.last_day(last)) & F.expr(
        YEAR_MONTH_EXPR
    ).isin(year_months)


def month_number(period: int) -> int:
    """Return the month of a period (1 to 12), or 0 for the null-date period."""
    return period % 100
