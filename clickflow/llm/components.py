"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node
    of the links (``a``, ``b``).

    Each round takes the smallest label among a node's neighbours, then that label's
    own label, so the rounds needed grow with the logarithm of a chain's length.
    Labels are kept in the shared checkpoint folder between rounds."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b").distinct().checkpoint()
    labels = (both.groupBy("a").agg(F.min("b").alias("low"))
              .select(F.col("a").alias("node"), F.least("a", "low").alias("component"))).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("low")).withColumnRenamed("a", "near_node"))
        step = (labels.join(near, labels.node == near.near_node)
                .select("node", F.least("component", "low").alias("next"), "component"))
        parents = labels.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        moved = (step.join(parents, step.next == parents.parent, "left")
                 .select("node", F.least("next", F.coalesce("above", "next")).alias("next"), "component")).checkpoint()
        changed = moved.where(F.col("next") != F.col("component")).limit(1).count()
        labels = moved.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
