"""Row counts and column profiles for checking that a load is complete."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import union_all


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")


def count_rows_per_frame(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the `row_count` of each DataFrame, with its name in `label_col`."""
    return union_all(
        [
            df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
            for name, df in dfs.items()
        ]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts and, for strings, the total length in code points.

    Columns are aggregated separately, so a task holds only one column's values and a single count for each.
    """

    def profile_column(name: str, dtype: str) -> DataFrame:
        value_counts = df.groupBy(F.col(name).alias("value")).agg(
            F.count("*").alias("n")
        )
        total_length = (
            F.zeroifnull(F.sum(F.length("value") * F.col("n")))
            if dtype == "string"
            else F.lit(None)
        )
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum("n")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("n")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            total_length.cast("bigint").alias("total_length"),
        )

    return union_all([profile_column(name, dtype) for name, dtype in df.dtypes])
