"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs O(log^2 n) iterations regardless of graph diameter, and never increases the edge count.
Neighbours are aggregated with ``min`` rather than collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import materialize


def to_undirected(edges: DataFrame) -> DataFrame:
    """Normalize edges to ``high`` and ``low`` endpoints, dropping self-loops and duplicates."""
    src, dst = (col(name) for name in edges.columns)
    normalized = edges.where(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return normalized.distinct()


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge in both directions, as ``node`` and ``neighbour``."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("high", "low"), ("low", "high"))
    ]
    return edges.select(inline(array(*directed_edges)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``to_undirected`` edges with its ``component``'s minimum node."""
    while not _is_star_forest(edges):
        hot_keys = HotKeys.of(to_bidirectional(edges), "node")
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has only higher neighbours, or a single neighbour that is lower."""
    violates_star = (F.min("neighbour") < col("node")) & (count("*") > 1)
    nodes = (
        to_bidirectional(edges).groupBy("node").agg(violates_star.alias("is_neither"))
    )
    return nodes.where("is_neither").isEmpty()


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = salted_join(edges, min_neighbours, "low", hot=hot_keys)
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, min_neighbours, "high", "inner", hot_keys)
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
