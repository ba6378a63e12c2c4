"""Grouping sets with named levels, so that a null key cannot be mistaken for a subtotal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate `measures` by each level's grouping set. Keys that are not part of a row's `level` are null."""
    keys = list(
        dict.fromkeys(key for grouping_set in levels.values() for key in grouping_set)
    )
    # `grouping_id` has one bit per key, set if the key is not grouped on. The last key is the least significant bit.
    grouping_ids = {
        name: sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )
        for name, grouping_set in levels.items()
    }
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id, name)
            for name, grouping_id in grouping_ids.items()
        )
    )
    totals = df.groupingSets(
        [list(grouping_set) for grouping_set in levels.values()], *keys
    ).agg(
        level.alias("level"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.select("level", *keys, *measures)
