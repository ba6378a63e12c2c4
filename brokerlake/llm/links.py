"""Cluster linked items into duplicate classes without materializing the edge list.

A group of n near-duplicates has about n * n / 2 links. Each task therefore emits only two values per item: its link
count and its root, the lowest item it is connected to. Summing the counts gives each item's degree, and connected
components over the roots give the classes. Exact duplicates are collapsed into one `node`, identified by their lowest
id and weighted by their count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.components import connected_components
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

TALLY_SCHEMA = "node long, root long, links long"


class LinkTally:
    """Union-find with link counts over the rows of one task. A node may appear in several rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray | int = 1) -> None:
        self._nodes, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._copies = np.broadcast_to(copies, len(nodes))
        self._links = np.zeros(len(self._nodes), np.int64)
        self._roots = np.arange(len(self._nodes))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that are not yet in the same component."""
        return self._root_of(left) != self._root_of(right)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link for each pair of rows."""
        np.add.at(self._links, self._node_of_row[left], self._copies[right])
        np.add.at(self._links, self._node_of_row[right], self._copies[left])
        while (is_disconnected := self.apart(left, right)).any():
            left = left[is_disconnected]
            right = right[is_disconnected]
            pair_roots = self._root_of(left), self._root_of(right)
            np.minimum.at(self._roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def report(self) -> pa.RecordBatch:
        """Return one `TALLY_SCHEMA` row for each node with at least one link."""
        tallies = pa.record_batch(
            {
                "node": self._nodes,
                "root": self._nodes[self._roots],
                "links": self._links,
            }
        )
        return tallies.filter(self._links > 0)

    def _root_of(self, rows: np.ndarray) -> np.ndarray:
        return self._roots[self._node_of_row[rows]]


def assign_duplicate_classes(
    ids_df: DataFrame, members_df: DataFrame, tallies_df: DataFrame
) -> DataFrame:
    """Return `n_links` and `class_id`, the lowest `id` in its connected component, for each row of `ids_df`.

    `members_df` maps each linkable `id` to its `node` and that node's number of `copies`. `tallies_df` must count
    every link between nodes exactly once.
    """
    tallies_df = materialize(tallies_df)
    link_counts_df = tallies_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes_df = lookup(
        link_counts_df, connected_components(tallies_df.select("node", "root")), "node"
    )
    classes_df = lookup(
        members_df.select("id", "node", "copies"), linked_nodes_df, "node"
    ).select(
        "id",
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("component", "node").alias("class_id"),
    )
    return lookup(ids_df, classes_df.filter(F.col("n_links") > 0), "id").select(
        "id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
