"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.numbering import add_row_number_by_key
from brokerlake.sources.scratch import materialize

# Each row holds only a few integers, so this amounts to tens of megabytes.
_BROADCAST_ROWS = 1_000_000


def with_row_index(
    df: DataFrame, index_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row index, using range partitioning to spread the rows evenly.

    `order_by` must define a total order and may use columns of any type.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    keyed_df = materialize(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    return add_row_number_by_key(keyed_df, index_col, "_slot", first=0).drop("_slot")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of integer columns and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the text on the other side of the join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops Spark from coalescing by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
