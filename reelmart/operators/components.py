"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import salted_join
from reelmart.sources.scratch import materialize


def connected_components(
    edges_df: DataFrame, compact_edges: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return each non-root `node` with its component's root (the minimum id) as `parent`.

    Each row of `edges_df` has two ids, with `node` > `parent`. Following Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), each iteration links a node's other parents to its
    minimum parent, and relinks nodes to their parent's minimum parent. The edge count never grows,
    and a path of n nodes takes about log2(n) iterations.

    `compact_edges` may replace an iteration's edges with any set that has the same connectivity.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    while True:
        edges_df = materialize(edges_df)
        parents_df = edges_df.select(parent.alias("node"), F.lit(None).alias("parent"))
        unconverged_df = materialize(
            edges_df.unionByName(parents_df)
            .groupBy("node")
            .agg(F.min(parent).alias("least"), F.count("*").alias("links"))
            .where(min_parent.isNotNull() & (F.col("links") > 1))
            .drop("links")
        )
        if unconverged_df.isEmpty():
            return edges_df
        with_grandparent_df = salted_join(
            edges_df, unconverged_df.toDF("parent", "next"), ["parent"], "node", "left"
        )
        src = F.when(min_parent < parent, min_parent).otherwise(node)
        dst = F.coalesce("next", parent)
        relinked_df = (
            with_grandparent_df.join(unconverged_df, "node", "left")
            .where(src != dst)
            .select(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
        )
        edges_df = (
            compact_edges(relinked_df) if compact_edges else relinked_df.distinct()
        )
