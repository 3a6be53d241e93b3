"""Distributed union-find: connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``links(a, b)``, where ``root`` is the smallest node of its component.

    Large-star and small-star steps alternate until no link changes: a node's
    larger neighbours, then its smaller ones, are linked to the smallest node
    known around it. Every step is a grouped minimum and a join, so a node with
    very many links is reduced inside each task first. Each round is written to
    the shared folder. Links between equal nodes are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    current = stored(links.filter("a <> b").select(high.alias("u"), low.alias("v")).distinct(), "links")
    mark = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        now = current.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
