"""Helpers that tune query execution without changing results."""

import math
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# A conservative estimate of a row's size in a sort or hash table, and the minimum row count that justifies a task.
_ROW_BYTES = 256
_MIN_ROWS_PER_TASK = 10_000


def rows_per_task(spark: SparkSession) -> int:
    """How many rows a task should hold in memory: as many as fill `spark.sql.files.maxPartitionBytes` there."""
    max_partition_size = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    amount, unit = re.search("([0-9]+)([kmgtp]?)", max_partition_size).groups()
    return math.ceil(int(amount) * 1024 ** "bkmgtp".index(unit or "b") / _ROW_BYTES)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate `row_count` rows.

    Spark sizes partitions by compressed bytes, which for narrow rows are a tenth or less of the in-memory size.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / rows_per_task(spark)), usable_cores, 1)


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan with so few splits that most cores would be idle. Large inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, unique_key)
    )


def repartition_across_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores ahead of a row explosion, since Spark sizes partitions by their current bytes."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*unique_key)
    )


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner while leaving the partitions unchanged.

    Adaptive query execution splits a skewed join key only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the join key, directly before or after the
    join, would otherwise disable the split. No data moves: the coalesce never reduces the partition count.
    """
    return df.coalesce(_INT_MAX)


def mark_for_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Enable shuffle reuse for an aggregate read by several branches of a plan, so its input is processed once.

    Spark reuses a shuffle only between identical subplans, and column pruning makes branches differ. This
    always-true filter references every column, which prevents pruning below it.
    """
    return df.filter(F.hash(*df.columns) >= _INT_MIN)


def split_after_join(
    joined_df: DataFrame, condition: Column, after: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows on a non-null `condition`, evaluated after the join that added the column `after`.

    Spark would otherwise push each filter down to a separate scan. Referencing that column blocks predicate pushdown,
    so both branches reuse the same shuffle.
    """
    post_join_condition = F.when(F.hash(after) >= _INT_MIN, condition)
    return joined_df.filter(post_join_condition), joined_df.filter(~post_join_condition)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. Waits for all of them before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
