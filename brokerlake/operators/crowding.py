"""Data skew handling: avoid shuffling all the rows of a hot key to a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.operators.execution import rows_per_task, estimate_task_count
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

# A key is hot if its rows exceed this fraction of a task's capacity, so there are at most four hot keys per task.
_HOT_KEY_THRESHOLD = 0.25

# Maps each hot key value to the number of salt buckets to split its rows into.
HotKeys = Mapping[int | str | None, int]


def find_hot_keys(rows: DataFrame, key: Column | str) -> HotKeys:
    """Return the hot values of `key`, which may include null, with their salt bucket counts."""
    max_rows_per_key = _HOT_KEY_THRESHOLD * rows_per_task(rows.sparkSession)
    hot_key_counts = rows.groupBy(key).count().filter(F.col("count") > max_rows_per_key)
    return {
        value: math.ceil(count / max_rows_per_key)
        for value, count in hot_key_counts.collect()
    }


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: HotKeys,
    salt_by: Sequence[str],
) -> DataFrame:
    """Like `lookup`, but salt hot keys with a hash of the `salt_by` columns and replicate their `table` rows per salt.

    Spark splits a key only once its compressed size exceeds the skew threshold; below that, one task sorts all its
    rows. Unlike `lookup_evenly`, this reads `rows` only once.
    """
    if not hot_keys:
        return lookup(rows, table, key)
    num_salts = F.when(
        _is_null_or_in_keys(key, hot_keys), max(hot_keys.values())
    ).otherwise(1)
    replicated_df = table.filter(F.isnotnull(key)).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = rows.withColumn("_part", F.pmod(F.hash(*salt_by), num_salts))
    return lookup(salted_df, replicated_df, [key, "_part"]).drop("_part")


def lookup_evenly(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Like `lookup`, but use a broadcast join for the few hot keys so that their rows are not shuffled."""
    is_hot = _is_hot_key(rows, key)
    return lookup(rows.filter(~is_hot), table, key).unionByName(
        _broadcast_lookup(rows, table, key, is_hot)
    )


def lookup_with_counts(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    groups: Mapping[str, Sequence[str]],
    source: DataFrame,
) -> DataFrame:
    """Like `lookup`, but also add a column per entry in `groups` with the row count by `key` and that group's columns.

    A count is null if any of its grouping columns is null. `source` must match `rows` in those columns and be cheaper
    to read. The join and all counts share one shuffle by `key`. Hot keys are aggregated separately and joined back.
    """
    is_hot = _is_hot_key(source, key)
    regular_df = rows.filter(~is_hot).repartition(
        estimate_task_count(rows.sparkSession, source.count()), key
    )
    hot_df = _broadcast_lookup(rows, table, key, is_hot)
    for count_col, columns in groups.items():
        group_keys = [key, *columns]
        has_keys = ~F.array_contains(F.array(*map(F.isnull, group_keys)), True)
        regular_df = regular_df.withColumn(
            count_col,
            F.when(has_keys, F.count("*").over(Window.partitionBy(*group_keys))),
        )
        hot_counts = (
            source.filter(is_hot & has_keys)
            .groupBy(*group_keys)
            .agg(F.count("*").alias(count_col))
        )
        hot_df = lookup(
            hot_df, materialize(hot_counts.filter(F.col(count_col) > 1)), group_keys
        )
        hot_df = hot_df.withColumn(
            count_col, F.when(has_keys, F.coalesce(count_col, F.lit(1)))
        )
    return lookup(regular_df, table, key).unionByName(hot_df)


def _is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a non-null predicate matching hot keys, and null keys since they need no shuffle."""
    return _is_null_or_in_keys(key, find_hot_keys(rows, key))


def _is_null_or_in_keys(key: str, hot_keys: HotKeys) -> Column:
    return F.isnull(key) | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )


def _broadcast_lookup(
    rows: DataFrame, table: DataFrame, key: str, is_hot: Column
) -> DataFrame:
    return rows.filter(is_hot).join(F.broadcast(table.filter(is_hot)), key, "left")
