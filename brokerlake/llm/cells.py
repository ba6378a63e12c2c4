"""Pairwise comparison within arbitrarily large groups, with bounded task size.

A large group is hash-partitioned into tiles, and each pair of tiles (a cell) is compared separately, which distributes
the comparisons across the cluster. Pairs are only generated inside a task, one batch at a time.

Large groups usually consist of near-duplicates of one item. Each member is therefore first compared with a few pivots
(hubs) shared by the whole group, to find a core: a clique whose members are guaranteed to be linked to each other. Core
members are only compared with the remaining members (the fringe), so a group with no fringe takes linear time.

A large group can also be a chain, such as the revisions of one page, in which each member is similar to only a few
others. If the candidate buckets are provided, a member is replicated only to the cells in which it has a candidate, so
chains also take linear time.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.llm.batches import (
    find_group_starts,
    slice_batches,
    concat_ranges,
    rebatch_by_group,
)
from brokerlake.llm.links import TALLY_SCHEMA, LinkTally
from brokerlake.operators.joins import lookup, union_all
from brokerlake.sources.scratch import materialize

_CELL_KEYS = ["group", "low_tile", "high_tile"]
_HUBS_PER_GROUP = 5
_LOAD_RESOLUTION = 1 << 20
_PAIR_BATCH_SIZE = 1 << 18


class PairComparator(Protocol):
    """Interface for deciding whether two group members are linked."""

    def core(self, hubs: pa.Array, items: pa.Array) -> np.ndarray:
        """Return a mask of core items. All items selected with the same `hubs` must be linked to each other."""

    def link(
        self,
        items: pa.Array,
        pairs: Iterator[tuple[np.ndarray, np.ndarray]],
        tally: LinkTally,
    ) -> None:
        """Compare the given pairs of items and add the linked ones to `tally`."""


def find_links_within_groups(
    members_df: DataFrame,
    items_df: DataFrame,
    comparator: PairComparator,
    buckets_df: DataFrame | None = None,
) -> DataFrame:
    """Return link tallies for nodes in the same group, counting each pair of members once per group.

    `members_df` has the columns `group`, `node`, `copies` and `load` (the fraction of a tile that the node fills).
    `items_df` has one row per `node`, with the `item` to compare. The optional `buckets_df` maps each `node` to every
    `bucket` it belongs to, so pairs with no common bucket can be skipped. All three inputs are read more than once.
    """
    tiled_df = _assign_tiles(members_df.withColumn("in_core", F.lit(False)))
    tally_dfs = []
    if not (large_groups_df := tiled_df.filter(F.col("fringe_tiles") > 1)).isEmpty():
        core_df = _find_core_members(large_groups_df, items_df, comparator)
        totals_df = core_df.groupBy("group").agg(
            F.min("node").alias("root"), F.sum("copies").alias("all_copies")
        )
        tally_dfs.append(
            lookup(core_df, totals_df, "group").selectExpr(
                "node", "root", "all_copies - copies AS links"
            )
        )
        flags_df = core_df.select("group", "node", F.lit(True).alias("in_core"))
        tiled_df = _assign_tiles(
            lookup(
                tiled_df.select(members_df.columns), flags_df, ["group", "node"]
            ).fillna({"in_core": False})
        )

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in rebatch_by_group(slice_batches(batches, "item"), _CELL_KEYS):
            tally = LinkTally(cells["node"].to_numpy(), cells["copies"].to_numpy())
            comparator.link(
                cells["item"].combine_chunks(), _iter_cell_pairs(cells), tally
            )
            yield tally.report()

    cell_tallies_df = (
        _with_partner_tiles(tiled_df, buckets_df)
        .join(items_df, "node")
        .withColumn("other", F.explode("partner_tiles"))
        .withColumns(
            {
                "low_tile": F.least("tile", "other"),
                "high_tile": F.greatest("tile", "other"),
            }
        )
        .select(*_CELL_KEYS, "tile", "node", "copies", "item")
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "tile")
        .mapInArrow(compare_cells, TALLY_SCHEMA)
    )
    return union_all([cell_tallies_df, *tally_dfs])


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Add each group's `fringe_tiles` and `core_tiles` counts and each member's `tile`, numbering fringe tiles first."""
    masks = {"fringe_tiles": ~F.col("in_core"), "core_tiles": F.col("in_core")}
    # Sum loads as integers: a floating-point sum depends on row order and could change when a task is retried.
    load = F.ceil(F.least("load", F.lit(1.0)) * _LOAD_RESOLUTION)
    counts = (
        F.ceil(F.sum(F.when(mask, load).otherwise(0)) / _LOAD_RESOLUTION).alias(name)
        for name, mask in masks.items()
    )
    fringe_index, core_index = (
        F.pmod(F.xxhash64("node"), F.greatest(F.col(name), F.lit(1))) for name in masks
    )
    tile = F.when(F.col("in_core"), F.col("fringe_tiles") + core_index).otherwise(
        fringe_index
    )
    return materialize(
        lookup(
            members_df, members_df.groupBy("group").agg(*counts), "group"
        ).withColumn("tile", tile)
    )


def _with_partner_tiles(tiled_df: DataFrame, buckets_df: DataFrame | None) -> DataFrame:
    """Add `partner_tiles`, the tiles each member must be compared against, and drop members that have none."""
    num_tiles = F.col("fringe_tiles") + F.when(F.col("in_core"), 0).otherwise(
        F.col("core_tiles")
    )
    unpruned_df = tiled_df.filter(num_tiles > 0).withColumn(
        "partner_tiles", F.sequence(F.lit(0), num_tiles - 1)
    )
    is_large_group = F.col("fringe_tiles") > 1
    if buckets_df is None or tiled_df.filter(is_large_group).isEmpty():
        return unpruned_df

    bucketed_df = buckets_df.join(tiled_df.filter(is_large_group), "node")
    # Fringe members are compared with every member of their bucket, and core members only with the fringe.
    partner_flags = F.when(F.col("in_core"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    join_keys = ["group", "bucket", "in_core"]
    # Collect tile numbers rather than members, so a set is no larger than the partner list of any member it joins to.
    tile_sets_df = (
        bucketed_df.withColumn("in_core", F.explode(partner_flags))
        .groupBy(*join_keys)
        .agg(F.collect_set("tile").alias("tiles"))
    )
    partner_tiles = F.array_distinct(F.flatten(F.collect_list("tiles"))).alias(
        "partner_tiles"
    )
    pruned_df = (
        lookup(bucketed_df, tile_sets_df, join_keys, "inner")
        .groupBy(*tiled_df.columns)
        .agg(partner_tiles)
    )
    return unpruned_df.filter(~is_large_group).unionByName(materialize(pruned_df))


def _find_core_members(
    large_groups_df: DataFrame, items_df: DataFrame, comparator: PairComparator
) -> DataFrame:
    """Return the `group`, `node` and `copies` of core members. Hubs are sampled by hash and replicated to each tile."""
    hash_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.xxhash64("group", "node"), "node")
    )
    hubs_df = large_groups_df.withColumn("hub", hash_rank).filter(
        F.col("hub") <= _HUBS_PER_GROUP
    )
    replicas_df = hubs_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("fringe_tiles") - 1))
    )

    def filter_core_members(tile: pa.Table) -> pa.Table:
        hubs = tile.filter(tile["hub"].is_valid()).sort_by("hub")
        members = tile.filter(tile["hub"].is_null())
        in_core = comparator.core(
            hubs["item"].combine_chunks(), members["item"].combine_chunks()
        )
        return members.select(["group", "node", "copies"]).filter(in_core)

    combined_df = large_groups_df.unionByName(
        replicas_df, allowMissingColumns=True
    ).select("group", "tile", "hub", "node", "copies")
    grouped_by_tile = combined_df.join(items_df, "node").groupBy("group", "tile")
    return materialize(
        grouped_by_tile.applyInArrow(
            filter_core_members, "group long, node long, copies long"
        )
    )


def _iter_cell_pairs(cells: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within complete cells. Each batch pairs every row with its next few partners."""
    within_tile = cells["low_tile"].to_numpy() == cells["high_tile"].to_numpy()
    rows = np.arange(len(cells))
    next_partner = np.where(
        within_tile, rows + 1, _find_group_ends(cells, [*_CELL_KEYS, "tile"])
    )
    cell_end = _find_group_ends(cells, _CELL_KEYS)
    while (has_remaining := next_partner < cell_end).any():
        rows = rows[has_remaining]
        next_partner = next_partner[has_remaining]
        cell_end = cell_end[has_remaining]
        pair_counts = np.minimum(
            cell_end - next_partner, max(_PAIR_BATCH_SIZE // len(rows), 1)
        )
        yield np.repeat(rows, pair_counts), concat_ranges(next_partner, pair_counts)
        next_partner = next_partner + pair_counts


def _find_group_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Return the exclusive end index of each row's group."""
    bounds = np.append(find_group_starts(table, keys), len(table))
    return np.repeat(bounds[1:], np.diff(bounds))
