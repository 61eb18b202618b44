"""Connected components of large graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import reliable_checkpoint


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Component of every node: (``node``, ``root``), where root is the component's smallest node.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered.
    Each round every node takes the smallest root among its neighbours, then
    the root of its root, so long chains halve each time. ``known`` may hold
    components found before; their nodes stay together.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if known is not None:
        both = both.unionByName(known.select(F.col("node").alias("a"), F.col("root").alias("b"))).unionByName(
            known.select(F.col("root").alias("a"), F.col("node").alias("b")))
    both = reliable_checkpoint(both.distinct())
    roots = reliable_checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        found = reliable_checkpoint(lower.join(jump, "via").select("node", "old", F.least("via", "far").alias("root")))
        if found.where(F.col("old") != F.col("root")).isEmpty():
            return found.select("node", "root")
        roots = found.select("node", "root")
