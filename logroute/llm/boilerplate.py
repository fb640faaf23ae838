"""Removal of boilerplate lines: those that many different sites share.

Each line keeps a HyperLogLog sketch of the sites it was seen on.  Sketches merge, so every
task summarises its own rows before anything is shuffled, and a line on every page of a huge
site costs no more than a rare one.  Where an estimate is too near the threshold to decide,
the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import join_hot, settled

LEAST_SITES = 10
_SKETCH_BITS = 11
_MARGIN = 0.1


def boilerplate_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """The lines (`line`, a hash) seen on at least `least_sites` different sites.

    `lines` has `line`, `site` and `place`; the result also has `first_place`, the smallest.
    Null is a site of its own.
    """
    site = F.coalesce(F.concat(F.lit("="), "site"), F.lit(""))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(_SKETCH_BITS))).alias("sites"), F.min("place").alias("first_place")
    )
    wide = settled(spread.where(F.col("sites") >= least_sites * (1 - _MARGIN)))
    sure = F.col("sites") > least_sites * (1 + _MARGIN)
    unsure = wide.where(~sure).select("line", "first_place")
    counted = join_hot(lines.select("line", "place", site.alias("site")), unsure, "line", "place").select("line", "first_place", "site")
    counted = counted.distinct().groupBy("line", "first_place").count().where(F.col("count") >= least_sites)
    return wide.where(sure).select("line", "first_place").union(counted.select("line", "first_place"))


def without_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """The texts without the lines that at least `least_sites` sources share.

    Reads `doc_id`, `source` (the site) and `text`.  Lines are compared without the white
    space around them; blank ones always stay.  The first copy of a line, in the smallest
    doc_id, stays too, so nothing vanishes from the corpus altogether.  Returns `doc_id`,
    `text`, `n_lines` and `n_removed`.  A null text stays null and has no lines.  Rows without
    a doc_id are left out, and rows that repeat a doc_id lose the same lines.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    trimmed = F.trim(F.translate("line", "\t\r\x0b\x0c", "    "))
    lines = docs.select("doc_id", "source", F.posexplode(F.split("text", "\n", -1)).alias("number", "line")).where(trimmed != "")
    key = F.concat_ws("/", F.xxhash64(trimmed), F.hash(trimmed))
    lines = lines.select(key.alias("line"), F.col("source").alias("site"), F.struct("doc_id", "number").alias("place"))
    shared = settled(boilerplate_lines(lines, least_sites))
    removed = join_hot(lines.drop("site"), shared, "line", "place").where("place > first_place")
    removed = removed.groupBy("place.doc_id").agg(F.collect_set("place.number").alias("removed"))
    found = docs.join(removed, "doc_id", "left")
    all_lines = F.split("text", "\n", -1)
    left = F.filter(all_lines, lambda x, i: ~F.array_contains("removed", i))
    return found.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"),
    )
