"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.operators.execution import clear_partitioning
from brokerlake.sources.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a `table` that has at most one row per join key. Set `nulls_match` for a null-safe join.

    There is no broadcast hint, because lookup tables grow with the business. Spark broadcasts the table while
    it is under `spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles it and splits skewed keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        return rows.join(clear_partitioning(table), join_keys, how)
    aliases = {key: f"_match_{key}" for key in join_keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(
        clear_partitioning(table.withColumnsRenamed(aliases)), condition, how
    ).drop(*aliases.values())


def lookup_in_history(
    incoming_df: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Like `lookup`, but for joining an incoming batch to a stored table that is usually much larger.

    An outer or anti join cannot broadcast its left side, and would shuffle all of `history_df`. A semi-join can
    broadcast the incoming keys if there are few enough, so one is used first to filter `history_df` to matching rows.
    """
    matched_df = lookup(
        history_df, incoming_df.select(*on), on, "left_semi", nulls_match=nulls_match
    )
    return lookup(incoming_df, matched_df, on, how, nulls_match=nulls_match)


def filter_new_records(
    incoming_df: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `incoming_df` whose `key` is not in `history_df`, deduplicated by `key`.

    Keys increase over time, so filtering to the incoming key range lets Parquet skip most stored files.
    Only the keys are compared at first, so full rows are shuffled for deduplication only if their key is duplicated.
    """
    min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
    keys_in_range = history_df.filter(F.col(key).between(min_key, max_key)).select(key)
    existing_keys = lookup(
        keys_in_range, incoming_df.select(key), key, "left_semi"
    ).withColumn("_stored", F.lit(True))
    key_counts = (
        union_all([incoming_df.select(key), existing_keys])
        .groupBy(key)
        .agg(F.count("*"), F.count("_stored"))
    )
    duplicate_keys = key_counts.toDF(key, "_all", "_stored").filter(F.col("_all") > 1)
    if duplicate_keys.isEmpty():
        return incoming_df
    duplicate_keys = materialize(duplicate_keys)
    unique_df = lookup(incoming_df, duplicate_keys, key, "left_anti", nulls_match=True)
    duplicates_df = lookup(
        incoming_df,
        duplicate_keys.filter(F.col("_stored") == 0),
        key,
        "left_semi",
        nulls_match=True,
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key]))


def lookup_as_of(
    rows: DataFrame, series: DataFrame, key: str, date_col: str, matched_date_col: str
) -> DataFrame:
    """As-of join each row to the latest entry for its key in a daily `series`, on or before the row's date.

    `series` has one row per key and date. Its other columns are added to `rows`, with the entry's date in
    `matched_date_col`. Entries are forward-filled over the distinct requested dates rather than over all rows,
    so even the hottest key's window has at most two rows per calendar day.
    """
    value_cols = [name for name in series.columns if name not in (key, date_col)]
    entries = series.select(
        key,
        date_col,
        F.struct(F.col(date_col).alias(matched_date_col), *value_cols).alias("_entry"),
    )
    requested_dates = rows.select(key, date_col).dropna().distinct()
    as_of_window = Window.partitionBy(key).orderBy(date_col)
    filled_df = (
        entries.unionByName(requested_dates, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(as_of_window))
        .filter(F.isnull("_entry"))
        .select(key, date_col, "_latest.*")
    )
    return lookup(rows, filled_df, [key, date_col])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
