"""A Merkle tree over a corpus: one digest that vouches for every document.

Each language has a tree whose leaves are its documents' digests in the order of their
ids, and the languages' roots form one more tree.  A document's proof, the digests beside
its path to the root, shows that the document is in the corpus and unchanged, without
the other documents.

A leaf's place in its tree is the number of smaller ids.  No table is sorted for it: ids
are kept as bitmaps of 64, built by OR from partial ones, and a directory of their counts
gives the number before each.  Places then are keys: every 8 slots with the same key are
one array, whose digest takes the slot above.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logroute.llm.frames import settled
from logroute.operators.rules import small_side

FAN = 8

# Bits of a word's number that each level of the directory counts together, 58 in all:
# no window has more rows than 2 to that power, however the ids are spread.
DIRECTORY_BITS = (20, 19, 19)

# Digits of a leaf that split the rows with the same id before they are put in order.
TIE_DIGITS = 4

NO_PATH = "array<struct<left: string, right: string>>"


def digest(parts: Column) -> Column:
    """SHA-256 of an array of texts joined, as lower-case hex."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a record.  Each field is written with its length, so that no two records
    look alike; NULL is written as `-`."""
    texts = [f.cast("string") for f in fields]
    return digest(F.array(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _below(bit: Column) -> Column:
    """A word with all bits lower than `bit` set."""
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))


def _running(total: str, *keys: str, order: str) -> Column:
    """Sum of `total` over the rows before this one."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(window), F.lit(0))


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """Bitmaps of the ids in each tree with the number of rows before each.

    `ids` has `tree, id, rows`, one row for each id.  Returns `tree, word, bits, before`
    and `more`, the ids of the word that have more than one row.
    """
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    repeated = F.when(F.col("rows") > 1, F.struct(bit.alias("bit"), (F.col("rows") - 1).alias("extra")))
    words = ids.groupBy("tree", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"),
        F.collect_list(repeated).alias("more"),
        F.sum("rows").alias("rows"),
    )
    words = settled(words)
    levels = [words.select("tree", F.col("word").alias("key"), "rows")]
    for bits in DIRECTORY_BITS:
        levels.append(levels[-1].groupBy("tree", F.shiftright("key", bits).alias("key")).agg(F.sum("rows").alias("rows")))
    top = levels.pop()
    offsets = top.select("tree", F.col("key").alias("parent"), _running("rows", "tree", order="key").alias("before"))
    for level, bits in zip(reversed(levels), reversed(DIRECTORY_BITS)):
        level = level.withColumn("parent", F.shiftright("key", bits))
        level = level.withColumn("inside", _running("rows", "tree", "parent", order="key"))
        level = level.join(offsets, ["tree", "parent"])
        offsets = level.select("tree", F.col("key").alias("parent"), (F.col("before") + F.col("inside")).alias("before"))
    return words.drop("rows").join(offsets.withColumnRenamed("parent", "word"), ["tree", "word"])


def placed(leaves: DataFrame) -> DataFrame:
    """`leaves` (`tree, id, leaf` and others) with their `slot` in the tree.

    Slots follow the id; rows with the same id follow their leaf's digest.  Rows that are
    alike in all columns get neighbouring slots.
    """
    leaves = settled(leaves.groupBy(*leaves.columns).agg(F.count(F.lit(1)).alias("copies")))
    ids = leaves.groupBy("tree", "id").agg(F.sum("copies").alias("rows"))
    found = leaves.withColumn("word", F.shiftright("id", 6)).join(id_bitmaps(ids), ["tree", "word"])
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    found = found.withColumn("_bit", bit)
    lower = F.aggregate(
        F.filter("more", lambda m: m["bit"] < F.col("_bit")), F.lit(0).cast("bigint"), lambda n, m: n + m["extra"]
    )
    own = F.aggregate(
        F.filter("more", lambda m: m["bit"] == F.col("_bit")), F.lit(1).cast("bigint"), lambda n, m: n + m["extra"]
    )
    first = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(_below(F.col("_bit")))) + lower
    found = found.select(*leaves.columns, first.alias("slot"), (own > F.col("copies")).alias("_tied"))
    found = settled(found)

    tied = found.where("_tied").withColumn("_part", F.substring("leaf", 1, TIE_DIGITS))
    parts = tied.groupBy("tree", "id", "_part").agg(F.sum("copies").alias("_rows"))
    parts = parts.select("tree", "id", "_part", _running("_rows", "tree", "id", order="_part").alias("_earlier"))
    within = _running("copies", "tree", "id", "_part", order="leaf")
    tied = tied.withColumn("_within", within).join(parts, ["tree", "id", "_part"])
    tied = tied.withColumn("slot", F.col("slot") + F.col("_earlier") + F.col("_within"))
    every = found.where("NOT _tied").drop("_tied").union(tied.select(found.columns).drop("_tied"))
    copy = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))
    return every.withColumn("_copy", copy).withColumn("slot", F.col("slot") + F.col("_copy")).drop("_copy", "copies")


@dataclass
class Trees:
    """Digested trees: the runs of each level, and the single node of every tree."""

    runs: list[DataFrame]
    tops: list[DataFrame]


def grow(leaves: DataFrame) -> Trees:
    """Digests trees level by level.  `leaves` has `tree, slot, hash` and others.

    Every `FAN` neighbouring slots become one run, the array `nodes`, whose digest takes
    its place on the next level, until a tree has one node.
    """
    sizes = settled(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
    nodes = leaves.join(small_side(sizes), "tree")
    runs, tops = [], []
    while True:
        tops.append(nodes.where("size = 1"))
        rest = nodes.where("size > 1")
        if rest.isEmpty():
            return Trees(runs, tops)
        slots = F.struct("slot", *[c for c in nodes.columns if c not in ("tree", "slot", "size")])
        run = F.shiftright("slot", FAN.bit_length() - 1).alias("run")
        level = settled(rest.groupBy("tree", "size", run).agg(F.array_sort(F.collect_list(slots)).alias("nodes")))
        runs.append(level)
        nodes = level.select(
            "tree", F.col("run").alias("slot"), digest(F.col("nodes.hash")).alias("hash"),
            F.ceil(F.col("size") / FAN).cast("bigint").alias("size"),
        )


def with_paths(trees: Trees, above: DataFrame) -> DataFrame:
    """The leaves of `trees` with `path`: for each level what stands left and right of the
    node in its run.  `above` gives every tree's further path from its top on, and may have
    other columns for its leaves."""
    given = [c for c in above.columns if c not in ("tree", "path")]
    paths = None
    for depth in range(len(trees.runs), -1, -1):
        found = trees.tops[depth].drop("size").join(above, "tree")
        if paths is not None:
            up = paths.select("tree", F.col("slot").alias("run"), "path", *given)
            level = trees.runs[depth].drop("size").join(up, ["tree", "run"]).withColumn("hashes", F.col("nodes.hash"))
            level = level.select("tree", "path", "hashes", *given, F.posexplode("nodes").alias("at", "node"))
            left = F.array_join(F.slice("hashes", F.lit(1), F.col("at")), "")
            right = F.array_join(F.slice("hashes", F.col("at") + 2, F.lit(FAN)), "")
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            found = found.unionByName(level.select("tree", "node.*", *given, F.concat(step, "path").alias("path")))
        paths = found
    return paths


def proof_digest(path: Column) -> Column:
    """Digest of all digests beside a path, from the leaf to the root and left to right."""
    return digest(F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def audit(records: DataFrame) -> DataFrame:
    """Checks records against the root of a manifest built from them.

    `records` has `doc_id, lang, leaf` and `received`, the digest of the copy under test
    (see `leaf_digest`); other columns are ignored.  Returns one row for each record:
    `doc_id, leaf, subroot, root, path, folded_root` and `verified`, whether the copy leads
    to the root.

    A null language has a tree of its own, the first; a null id comes before all others.
    Rows that repeat an id are leaves of their own, ordered by their digest.  An empty table
    gives an empty result.
    """
    # Names of trees keep the order of the languages and are never null.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    smallest = F.lit(-(2**63)).cast("bigint")
    leaves = records.select(
        tree.alias("tree"), F.coalesce("doc_id", smallest).alias("id"), "doc_id", "leaf", "received"
    )
    leaves = placed(leaves).select("tree", "slot", F.col("leaf").alias("hash"), "doc_id", "received")
    languages = grow(settled(leaves))
    tops = languages.tops[0].select("tree", "hash")
    for level in languages.tops[1:]:
        tops = tops.union(level.select("tree", "hash"))

    # One row for each language.
    place = (F.row_number().over(Window.orderBy("language")) - 1).cast("bigint")
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "hash").withColumn("slot", place)
    corpus = grow(settled(subroots))
    root = corpus.tops[-1].select("tree", F.col("hash").alias("root"))
    paths = with_paths(corpus, root.select("tree", F.array().cast(NO_PATH).alias("path")))
    above = paths.join(root, "tree").select(F.col("language").alias("tree"), F.col("hash").alias("subroot"), "root", "path")

    proven = with_paths(languages, settled(above))
    proven = proven.withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return proven.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
