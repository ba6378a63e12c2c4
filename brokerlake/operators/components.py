"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and the
number of iterations is logarithmic in the component size. Neighbours are only accessed through a partially
aggregated minimum, so a high-degree node with millions of edges is not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.execution import clear_partitioning
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize


def build_edges_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Connect all nodes that share a `key`, with one edge from each `node` to the key's minimum node."""
    hubs = node_keys.groupBy("key").agg(
        F.min("node").alias("hub"), F.count("*").alias("holders")
    )
    return lookup(node_keys, hubs.filter(F.col("holders") > 1), "key", "inner").select(
        "node", "hub"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` in a two-column edge list with its `component`, the minimum reachable node."""
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(oriented_edges.filter(F.col("high") > F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _find_min_neighbours(edges, "low"), "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = clear_partitioning(
        lookup(edges, _find_min_neighbours(edges, "high"), "high")
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("points_down"),
        )
    )
    return degrees.filter(F.col("points_down") & (F.col("degree") > 1)).isEmpty()
