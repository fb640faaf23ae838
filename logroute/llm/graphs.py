"""Connected components of link tables, and links within small groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import join_hot, settled


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it.

    `links` has two BIGINT columns `a` and `b`, in any direction and repeated at will;
    null ends and links of a node to itself count for nothing.  Returns `node`,
    `component` for every node that has a link, none for others.

    Every step hangs a node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until all trees are stars.  A hub is never held in one task: minima are
    aggregated before the shuffle and handed back by a salted join.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges = settled(edges)
    while not _are_stars(edges):
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        hung = join_hot(both.where("low > node"), least, "node", "low")
        hung = hung.select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        moved = join_hot(hung, least, "node", "low").where("low <> least").select(F.col("low").alias("node"), "least")
        edges = settled(moved.union(least).toDF("node", "low").distinct())
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _are_stars(edges: DataFrame) -> bool:
    roles = edges.select("node", F.lit(1).alias("child"), F.lit(0).alias("parent"))
    roles = roles.union(edges.select("low", F.lit(0), F.lit(1)))
    roles = roles.groupBy("node").agg(F.sum("child").alias("child"), F.max("parent").alias("parent"))
    return roles.where("child > 1 or child = 1 and parent = 1").isEmpty()


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row reachable from it."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
