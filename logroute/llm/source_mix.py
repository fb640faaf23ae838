"""Mixing the sources of a corpus to target weights, in fixed-length blocks of words.

The words of a source, document after document, are cut into blocks.  The mix is a
sequence of slots, cut into output shards; a slot takes one block.  The sources of a
shard's slots are a multinomial draw, made without replacement from the slots that each
source is due in the whole mix, so that the shards vary and the mix as a whole does not.
Draws are pseudorandom permutations of indices, computed per slot: nothing is sorted or
held together, and every run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logroute.llm.frames import join_hot, settled

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
_BIN_WORDS = 1 << 20
_RUN_SLOTS = 1 << 13
_ROUNDS = 24
_WORD = r"[^\x20\x09-\x0D]+"
_SPACED_WORD = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of 0 to `size` - 1, another one for other `keys`.

    Each round pairs every index with another by reflection and, by a coin that both see,
    swaps them or not.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(turn, *keys) - x, size)
        coin = F.xxhash64(F.greatest(x, other), turn, *keys)
        return F.when(coin > 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("bigint"), swap)


def document_sizes(docs: DataFrame) -> DataFrame:
    """`doc_id`, `key` of the source and `size`, the number of words; a null text has 0."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    # Keys sort as sources do, with null last, and are never null themselves.
    key = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("2"))
    return docs.where("doc_id is not null").select("doc_id", key.alias("key"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """For each source its number, size, target in words, blocks and range of slots.

    Sources are ordered by code point, null last, and get the weights in turn.  Their
    targets share the size of the whole corpus; one that would exceed `most_repeats` times
    its source's size stops there, and the excess goes to the others by weight.  The table
    has a row for each source, so its windows are small however large the corpus is.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    table = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn("number", number)
    table = table.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # A source stops at its limit when, at the share where it would reach it, all together
    # still don't take more than there is.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_limit.rowsBetween(1, Window.unboundedFollowing)
    taken = F.sum("most").over(before) + F.col("most") / F.col("weight") * F.coalesce(F.sum("weight").over(after), F.lit(0.0))
    table = table.withColumn("total", F.sum("source_size").over(everything)).withColumn("stops", taken <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("stops"), F.col("most")).otherwise(0.0)).over(everything)
    shares = F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("stops"), F.col("most")).otherwise(left * F.col("weight") / shares)
    return table.select("key", "number", "source_size", target.alias("target"))


def _stream_starts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word in the word stream of its source.

    A source's documents are dealt into bins of about a million words, so running sums are
    taken over one bin at a time and over the bins.
    """
    dealt = join_hot(sizes.where("size > 0"), sources.select("key", "number", "source_size"), "key", "doc_id")
    dealt = dealt.withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_size") / _BIN_WORDS)))
    by_bin = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("number", "bin").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    bins = dealt.groupBy("number", "bin").agg(F.sum("size").alias("words"))
    bins = bins.select("number", "bin", F.coalesce(F.sum("words").over(by_bin), F.lit(0)).alias("bin_start"))
    start = F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("bin_start")
    return dealt.join(bins, ["number", "bin"]).select("number", "doc_id", "size", start.alias("start"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix's slots: `shard`, `slot`, and the source's `block` that each takes, with how
    many times the source had been used up before (`repeat`)."""
    blocks = F.ceil(F.col("source_size") / block_words)
    due = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0)
    due = sources.select("number", blocks.alias("blocks"), due.cast("bigint").alias("due"))
    first = F.coalesce(F.sum("due").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    due = due.withColumn("first", first).withColumn("all_slots", F.sum("due").over(everything)).where("due > 0")
    runs = due.withColumn("run", F.explode(F.sequence(F.lit(0), F.col("due") - 1, F.lit(_RUN_SLOTS))))
    # A given number of partitions: runs are few and small until their slots are drawn.
    runs = runs.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "run")
    last = F.least(F.col("run") + _RUN_SLOTS, F.col("due")) - 1
    slots = runs.withColumn("n", F.explode(F.sequence("run", last)))
    slots = slots.withColumn("repeat", F.floor(F.col("n") / F.col("blocks")))
    place = permuted(F.col("first") + F.col("n"), F.col("all_slots"))
    block = permuted(F.col("n") % F.col("blocks"), F.col("blocks"), F.col("number"), F.col("repeat"))
    slots = slots.select("number", "repeat", place.alias("place"), block.alias("block"))
    return slots.select("number", "repeat", "block", F.floor(F.col("place") / SHARD_SLOTS).alias("shard"), (F.col("place") % SHARD_SLOTS).alias("slot"))


def mix_sources(sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, as the pieces of documents that its blocks consist of.

    `sizes` and `sources` come from `document_sizes` and `source_targets`.  Returns `shard`,
    `slot`, `repeat`, `doc_id`, `first_word` and `n_words`.  A source takes its target to
    within a block, and none of its words more often than the targets' limit allows.
    """
    docs = _stream_starts(sizes, sources)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = docs.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("block") * block_words, "start")
    end = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    pieces = pieces.select("number", "block", "doc_id", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))
    # Spark measures the slots by the runs they are drawn from and would broadcast them.
    mixed = _slots(sources, block_words).hint("merge").join(pieces, ["number", "block"])
    return mixed.select("shard", "slot", "repeat", "doc_id", "first_word", "n_words")


def planned(docs: DataFrame, weights: tuple[float, ...], most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """The written-out sizes of documents and targets of sources."""
    sizes = settled(document_sizes(docs).groupBy("doc_id").agg(F.max_by(F.struct("key", "size"), F.struct("size", "key")).alias("row")).select("doc_id", "row.*"))
    return sizes, settled(source_targets(sizes, weights, most_repeats))


def mixed_sizes(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of every document.

    Reads `doc_id`, `source` and `text`.  Returns `doc_id`, `size`, `source_size`, `target`
    (of its source, in words) and `taken`, repeats counted.  A null text or one without words
    has size 0; null is a source of its own.  Rows without a doc_id are left out; of rows
    that repeat one, the longest text counts.
    """
    sizes, sources = planned(docs, weights, most_repeats)
    taken = mix_sources(sizes, sources).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    rows = join_hot(sizes, sources.select("key", "source_size", "target"), "key", "doc_id").join(taken, "doc_id", "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, block_words: int = 1024) -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    A document comes once for each time the mix goes through its source, with those of its
    blocks that were drawn, in order and with their white space.  `n_chars`, where there is
    such a column, is the length of the text that was taken.
    """
    sizes, sources = planned(docs, weights, most_repeats)
    parts = mix_sources(sizes, sources, block_words).groupBy("doc_id", "repeat")
    parts = parts.agg(F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"))
    parts = parts.join(sizes.select("doc_id", "size"), "doc_id").withColumnRenamed("size", "_size").drop("repeat")
    words = F.regexp_extract_all("text", F.lit(_SPACED_WORD), F.lit(0))
    cut = F.transform("_parts", lambda x: F.array_join(F.slice(words, x["first_word"] + 1, x["n_words"]), ""))
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(F.array_join(cut, ""))
    mixed = docs.dropDuplicates(["doc_id"]).join(parts, "doc_id").withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)
