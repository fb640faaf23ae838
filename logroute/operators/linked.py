"""Groups of things that links connect, directly or through any chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.session import stored

# A member with very many links has them spread over this many join keys.
SALTS = 8


def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs ``(node, other)`` with ``least``, the smallest of a node and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    least = least.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int")
    return pairs.withColumn("_salt", salt).join(least, ["node", "_salt"]).drop("_salt")


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``label`` for every end of ``links`` (``a``, ``b``): the label is the
    smallest member of the group.  Links with a null end, or from a member to itself, are
    ignored, and members with no other link are left out.

    Links are moved towards smaller members until each member hangs on its group's
    smallest, which takes about as many steps as the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return edges.union(edges.select("other", "other").distinct()).toDF("member", "label")
        before = state
        # Larger neighbours first, then smaller ones, are hung on a member's smallest neighbour.
        both = _with_least(edges.union(edges.select("other", "node")))
        larger = both.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _with_least(larger)
        moved = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = stored(moved.where("node <> other").distinct())
