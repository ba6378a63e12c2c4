"""Queries that find constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from brokerlake.functions.text import normalize_text
from brokerlake.operators.joins import union_all
from brokerlake.sources.scratch import materialize


class ColumnRule(NamedTuple):
    """A named validation rule for one column. `broken` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `key_value` with its count `n`. Strings are normalized before comparison."""
    key_expr = (
        normalize_text(column)
        if isinstance(df.schema[column].dataType, StringType)
        else F.col(column)
    )
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(key_expr.alias("key_value"))
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") > 1).select(F.col("key_value").cast("string"), "n")


def count_foreign_key_references(child: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count `n` per `column_name` in `keys` and non-null `key_value`, using a single scan.

    Rows are aggregated before any join, so a hot key is shuffled only once per task.
    """
    key_values = child.unpivot([], list(keys), "column_name", "key_value").filter(
        F.isnotnull("key_value")
    )
    return key_values.groupBy("column_name", "key_value").agg(F.count("*").alias("n"))


def find_unmatched_references(
    ref_counts: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter the output of `count_foreign_key_references` to keys missing from their column's parent table.

    If a column has no entry in `parents`, all of its keys are unmatched.
    Uses an outer join because Spark would push an anti-join down below the aggregation.
    """
    parent_keys = union_all(
        [
            parent.unpivot([], [key], "column_name", "key_value")
            for key, parent in parents.items()
        ]
    )
    joined_df = ref_counts.join(
        parent_keys.withColumn("_known", F.lit(True)),
        ["column_name", "key_value"],
        "left",
    )
    return joined_df.filter(F.isnull("_known")).select(ref_counts.columns)


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each non-null `key_value` in `child` that is missing from `parent`, with its row count `n`."""
    return find_unmatched_references(
        count_foreign_key_references(child, [key]), {key: parent}
    ).drop("column_name")


def filter_to_suspect_ids(
    child: DataFrame, parent: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Filter two large tables that share a dense id to the id blocks with an orphan or a duplicate in `parent`.

    Each block of 64 consecutive ids is aggregated into one bitmap, so valid tables shuffle up to 64 times fewer rows.
    """
    block = F.shiftright(key, 6).alias("_block")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(key) % 64)
    id_bits = union_all(
        [
            parent.select(block, bit.alias("has")),
            child.select(block, bit.alias("needs")),
        ]
    )
    parent_mask, child_mask = (
        F.zeroifnull(F.bit_or(side)) for side in ("has", "needs")
    )
    is_suspect = (F.count("has") > F.bit_count(parent_mask)) | (
        parent_mask.bitwiseOR(child_mask) != parent_mask
    )
    suspect_blocks = materialize(
        id_bits.groupBy("_block")
        .agg(is_suspect.alias("is_doubtful"))
        .filter("is_doubtful")
    )
    return tuple(
        df.select(key, block).join(suspect_blocks, "_block", "left_semi").select(key)
        for df in (child, parent)
    )


def count_rule_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row per rule with its violation count `n`, using a single scan."""
    counts = (
        F.struct(F.lit(rule.column), F.lit(rule.name), F.count_if(rule.broken))
        for rule in rules
    )
    return df.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts").alias("column_name", "rule", "n")
    )
