"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) for every end of the links (``a``, ``b``).

    Each round hooks every node to its smallest neighbour, follows the hooks to their
    end and replaces the links by those between the merged nodes, so the table shrinks
    round by round. All steps are joins and aggregates over written tables: a node with
    very many links is split by adaptive execution, and nothing reaches the driver but
    whether links are left.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    labels = None
    while labels is None or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = cut_lineage(ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                            .select("id", F.least("id", "to").alias("to")))
        while True:
            further = hooks.select("id", "to").join(hooks.select(F.col("id").alias("to"), F.col("to").alias("end")), "to")
            if further.where("end <> to").isEmpty():
                break
            hooks = cut_lineage(further.select("id", F.col("end").alias("to")))
        if labels is None:
            labels = hooks.select("id", F.col("to").alias("component"))
        else:
            moved = hooks.select(F.col("id").alias("component"), "to")
            labels = cut_lineage(labels.join(moved, "component", "left")
                                 .select("id", F.coalesce("to", "component").alias("component")))
        links = cut_lineage(
            links.join(hooks.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(hooks.select(F.col("id").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels


class Forest:
    """Union-find over the nodes of one task: links that connect nothing new can be left out."""

    def __init__(self, size: int):
        self.up = list(range(size))

    def root(self, node: int) -> int:
        while self.up[node] != node:
            self.up[node] = node = self.up[self.up[node]]
        return node

    def join(self, a: int, b: int) -> bool:
        """Connect two nodes; False if they already were."""
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b
