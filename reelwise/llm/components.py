"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import frequent_hashes, keep, salted_lookup


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``links`` (columns ``a`` and ``b``) to ``root``, the smallest node in its component.

    Every edge points from a node to a smaller parent. In each iteration, a node with several parents keeps the smallest
    and reparents the others to it, then all edges shortcut to the grandparent (based on Liu and Tarjan, SOSA 2019). The
    edge count never grows and path lengths halve, so the iteration count is logarithmic in the component size. Each
    iteration is checkpointed, and high-degree nodes are salted.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    grandparent = F.col("above")
    directed_edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = keep(directed_edges.filter(node != parent).distinct())
    while True:
        hot_hashes = frequent_hashes(edges, F.explode(F.array(node, parent)))
        min_parents = edges.groupBy(node.alias("key")).agg(F.min(parent).alias("value"))
        joined = salted_lookup(edges, node, min_parents, "least", parent, hot_hashes)
        reparented = joined.select(
            F.when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent,
            parent,
        )
        shortcuts = salted_lookup(
            reparented, min_parent, min_parents, "above", node, hot_hashes
        )
        changed = F.bool_or((parent != min_parent) | grandparent.isNotNull()).alias(
            "moved"
        )
        checkpoint = keep(
            shortcuts.groupBy(
                node, F.coalesce(grandparent, min_parent).alias("root")
            ).agg(changed)
        )
        if checkpoint.filter("moved").isEmpty():
            return checkpoint.select("node", "root")
        edges = checkpoint.select("node", F.col("root").alias("parent"))
