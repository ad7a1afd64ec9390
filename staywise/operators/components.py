"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.sinks.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node``, ``component``.

    ``links`` has ``a`` and ``b``, in any direction, also repeated; a node without a
    link to another one appears only if it is linked with itself. Nodes are
    joined to ever smaller neighbours: first every larger neighbour of a node is
    linked with the node's smallest one, then every node with its own smallest,
    until nothing changes. That keeps the number of links and halves long chains,
    and a node with very many links is summed up by ``min`` before it moves.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node is not null").distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("_min")).select(
            F.col("node").alias("_node"), F.least("node", "_min").alias("_min")
        )
        large = (
            both.join(lowest, F.col("node") == F.col("_node"))
            .where(F.col("low") >= F.col("node"))
            .select(F.col("low").alias("node"), F.col("_min").alias("low"))
            .distinct()
        )
        own = large.groupBy("node").agg(F.min("low").alias("_min"))
        small = large.join(own.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"))
        linked = small.select(F.col("low").alias("node"), F.col("_min").alias("low")).unionByName(
            own.select("node", F.col("_min").alias("low"))
        )
        changed = cut_lineage(linked.distinct())
        same = changed.exceptAll(edges).isEmpty() and changed.count() == edges.count()
        edges = changed
        if same:
            return edges.groupBy("node").agg(F.min("low").alias("component"))
