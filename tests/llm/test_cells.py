"""Tests that members of a large group are replicated to few cells and that each link is counted exactly once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brokerlake.llm.cells import find_links_within_groups
from brokerlake.llm.links import LinkTally
from brokerlake.llm.workers import ship_package
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("core_size", [0, 500])
def test_chain_members_are_replicated_only_to_candidate_cells(spark, core_size):
    ship_package(spark)
    chain_length = 2000
    rows_processed = spark.sparkContext.accumulator(0)

    class AdjacentNumberMatcher:
        """Links numbers that differ by at most one. The zeros form a fully connected core."""

        def core(self, hubs: pa.Array, items: pa.Array) -> np.ndarray:
            return items.cast(pa.int64()).to_numpy() == 0

        def link(
            self,
            items: pa.Array,
            pairs: Iterator[tuple[np.ndarray, np.ndarray]],
            tally: LinkTally,
        ) -> None:
            rows_processed.add(len(items))
            numbers = items.cast(pa.int64()).to_numpy()
            for left, right in pairs:
                is_adjacent = np.abs(numbers[left] - numbers[right]) <= 1
                tally.add(left[is_adjacent], right[is_adjacent])

    chain_df = spark.range(1 - core_size, chain_length + 1).selectExpr(
        "id AS node", "greatest(id, 0) AS number"
    )
    items_df = chain_df.selectExpr("node", "string(number) AS item")
    members_df = chain_df.selectExpr(
        "0L AS group", "node", "1L AS copies", "1 / 16 AS load"
    )
    buckets_df = chain_df.selectExpr(
        "node", "explode(array(number, number + 1)) AS bucket"
    )
    result_df = (
        find_links_within_groups(
            members_df, items_df, AdjacentNumberMatcher(), buckets_df
        )
        .groupBy("node")
        .agg(F.sum("links"))
    )
    assert collect_sorted_rows(result_df) == [
        *((node, core_size) for node in range(1 - core_size, 1)),
        (1, core_size + 1),
        *((node, 2) for node in range(2, chain_length)),
        (chain_length, 1),
    ]
    # Comparing against every tile would replicate each member at least 125 times.
    assert rows_processed.value <= 3 * (chain_length + core_size)
