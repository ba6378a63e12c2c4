"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null.

    Unlike the single predicate that `dropna` generates, each check can be pushed down through joins and into the scan
    independently.
    """
    return reduce(and_, map(F.isnotnull, columns))
