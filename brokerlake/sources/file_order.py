"""Recover the line order of text files, which Spark reads as unordered splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import union_all
from brokerlake.operators.numbering import add_row_number


def number_in_file_order(
    scans: Sequence[DataFrame], name: str, *, per_file: bool = False
) -> DataFrame:
    """Union scans of disjoint files, adding `file_path` and a 1-based row number ordered by path and position in file.

    With `per_file`, numbering restarts for each file. A window partition never holds more than one split.
    """
    position_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("_place"),
    ]
    combined_df = union_all([scan.select("*", *position_cols) for scan in scans])
    partition_cols, file_order_cols = (
        (["file_path"], []) if per_file else ([], [F.col("file_path")])
    )
    numbered_df = add_row_number(
        combined_df,
        name,
        ["_place"],
        [*file_order_cols, F.col("file_block_start")],
        within=partition_cols,
    )
    return numbered_df.drop("file_block_start", "_place")
