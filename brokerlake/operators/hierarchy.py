"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both traversals use pointer jumping, which doubles the distance covered per iteration, so a chain of a million edges
takes about twenty iterations. Each iteration keeps one row per node and never builds (ancestor, descendant) pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize


def trace_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each `node` in `edges`, where `parent` is another node, or null for a root.

    Returns `node` with its `root` and `depth`. If the path leads into a cycle, both are null and
    `lowest_ancestor` is the minimum node among its ancestors.
    """
    is_root = F.isnull("parent")
    paths = materialize(
        edges.select(
            "node",
            F.coalesce("parent", "node").alias("ahead"),
            (~is_root).cast("bigint").alias("steps"),
            is_root.alias("arrived"),
            F.col("parent").alias("lowest"),
            (~is_root).alias("changed"),
        )
    )
    while not paths.filter("changed").isEmpty():
        paths = materialize(_pointer_jump(paths))
    reached_root = F.col("arrived")
    return paths.select(
        "node",
        F.when(reached_root, F.col("ahead")).alias("root"),
        F.when(reached_root, F.col("steps")).alias("depth"),
        F.when(~reached_root, F.col("lowest")).alias("lowest_ancestor"),
    )


def compute_descendant_totals(edges: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add `total_<weight>` for each non-null weight column: its sum over the node and all of its descendants.

    A cycle is broken by removing the parent edge of its minimum node, which becomes a root. The whole tree under
    that root descends from every node in the cycle, so they all get the root's totals, without double counting.
    """
    edges = materialize(edges)
    nodes = edges.join(trace_roots(edges).select("node", "lowest_ancestor"), "node")
    is_cycle_root = F.col("node").eqNullSafe(F.col("lowest_ancestor"))
    # A cycle consists of its root's former parent and that node's ancestors, so a marker weight there flags them all.
    cycle_markers = nodes.filter(is_cycle_root).select(
        F.col("parent").alias("node"), F.lit(1).alias("on_loop")
    )
    total_cols = {f"total_{name}": F.col(name) for name in weights}
    forest = lookup(nodes, cycle_markers, "node").withColumns(
        {
            "parent": F.when(~is_cycle_root, F.col("parent")),
            "on_loop": F.zeroifnull("on_loop"),
            **total_cols,
        }
    )
    totals = _compute_subtree_totals(forest, [*total_cols, "on_loop"])
    in_cycle = F.col("on_loop") > 0
    root_totals = totals.filter(is_cycle_root).select("lowest_ancestor", *total_cols)
    cycle_totals = lookup(
        totals.filter(in_cycle).drop(*total_cols), root_totals, "lowest_ancestor"
    )
    return (
        totals.filter(~in_cycle)
        .unionByName(cycle_totals)
        .select("node", *weights, *total_cols)
    )


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its current endpoint."""
    next_hops = paths.select(
        F.col("node").alias("ahead"),
        F.struct("ahead", "steps", "arrived", "lowest").alias("next"),
    )
    return lookup(paths, next_hops, "ahead").select(
        "node",
        "next.ahead",
        (F.col("steps") + F.col("next.steps")).alias("steps"),
        "next.arrived",
        F.least("lowest", "next.lowest").alias("lowest"),
        (
            ~F.col("arrived")
            & (F.col("next.arrived") | (F.col("next.lowest") < F.col("lowest")))
        ).alias("changed"),
    )


def _compute_subtree_totals(forest: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum `weights` over each node's subtree.

    After k iterations, a node's sums cover up to 2^k - 1 levels below it, and `parent` points 2^k levels above it.
    """
    forest = materialize(forest)
    dtypes = dict(forest.dtypes)
    while not (active_nodes := forest.filter(F.isnotnull("parent"))).isEmpty():
        child_totals = active_nodes.groupBy(F.col("parent").alias("node")).agg(
            F.struct(
                *(F.sum(name).cast(dtypes[name]).alias(name) for name in weights)
            ).alias("below")
        )
        grandparents = active_nodes.select("node", "parent").toDF(
            "parent", "grandparent"
        )
        sums = {
            name: (F.col(name) + F.zeroifnull(f"below.{name}")).cast(dtypes[name])
            for name in weights
        }
        joined_df = lookup(lookup(forest, child_totals, "node"), grandparents, "parent")
        forest = materialize(
            joined_df.withColumns({**sums, "parent": F.col("grandparent")}).select(
                *dtypes
            )
        )
    return forest
