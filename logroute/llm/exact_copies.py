"""Exact duplicates of texts, found with a live index of text digests.

The index is a table of shards.  A shard holds the digests that start with its number
and a cuckoo filter over them: a small table of fingerprints that answers "certainly
new" or "perhaps known", and that, unlike a Bloom filter, forgets digests again.  Only
"perhaps" is checked against the stored digests.  When a filter is full, it is rebuilt
at twice the size from the stored digests.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import settled

SHARD_DIGESTS = 20_000
LEAST_SHARDS = 256
_SLOTS = 4
_MOVES = 200
INDEX_SCHEMA = "shard int, shards int, filter binary, digests array<string>, keep_ids array<bigint>, copies array<bigint>"


class CuckooFilter:
    """Fingerprints of 16 bits in buckets of four; each key has two buckets to live in."""

    def __init__(self, capacity: int = 64, table: bytes | None = None) -> None:
        buckets = 1 << max(4, math.ceil(math.log2(capacity / _SLOTS / 0.9 + 1)))
        self.table = np.frombuffer(table, np.uint16).copy() if table else np.zeros(buckets * _SLOTS, np.uint16)
        self.mask = len(self.table) // _SLOTS - 1

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) % 65535 + 1
        first = key & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 8 & self.mask)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        """Puts `new` where the bucket has `old`, if it has it; 0 is a free slot."""
        slots = self.table[bucket * _SLOTS : (bucket + 1) * _SLOTS]
        for i, mark in enumerate(slots.tolist()):
            if mark == old:
                slots[i] = new
                return True
        return False

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return self._swap(first, mark, mark) or self._swap(second, mark, mark)

    def add(self, key: int) -> bool:
        """False when no place was found; the filter must then be rebuilt larger."""
        mark, first, second = self._places(key)
        if self._swap(first, 0, mark) or self._swap(second, 0, mark):
            return True
        bucket = second
        for move in range(_MOVES):
            at = bucket * _SLOTS + (mark + move) % _SLOTS
            mark, self.table[at] = int(self.table[at]), mark
            bucket = self._other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
        return False

    def remove(self, key: int) -> None:
        """Forgets a key that was added."""
        mark, first, second = self._places(key)
        if not self._swap(first, mark, 0):
            self._swap(second, mark, 0)


class Shard:
    """The live digests of one shard: what is stored, and the filter in front of it."""

    def __init__(self, filter_table: bytes | None = None, stored: dict[str, tuple[int, int]] | None = None) -> None:
        self.stored = stored or {}
        self.filter = CuckooFilter(table=filter_table)

    @staticmethod
    def _key(digest: str) -> int:
        return int(digest[8:24], 16)

    def _holds(self, digest: str) -> bool:
        return self._key(digest) in self.filter and digest in self.stored

    def add(self, digest: str, doc_id: int, copies: int) -> None:
        if self._holds(digest):
            keep_id, known = self.stored[digest]
            self.stored[digest] = max(keep_id, doc_id), known + copies
            return
        self.stored[digest] = doc_id, copies
        if not self.filter.add(self._key(digest)):
            self._grow()

    def remove(self, digest: str) -> None:
        if self._holds(digest):
            del self.stored[digest]
            self.filter.remove(self._key(digest))

    def _grow(self) -> None:
        size = 2 * len(self.filter.table)
        while True:
            self.filter = CuckooFilter(size)
            if all([self.filter.add(self._key(x)) for x in self.stored]):
                return
            size *= 2


def text_digests(docs: DataFrame) -> DataFrame:
    """`doc_id` and `digest`: SHA-256 in hex of the text with A-Z lower-cased; null is empty."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [hashlib.sha256((x.as_py() or b"").lower()).hexdigest() for x in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "digest"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(digests, "doc_id bigint, digest string")


def _shard(count: int):
    return (F.conv(F.substring("digest", 1, 7), 16, 10).cast("bigint") % count).cast("int")


def _folded(added: DataFrame) -> DataFrame:
    """`digest`, greatest `doc_id` and `copies` within each batch of rows.

    A text with a third of all copies reaches its shard as one row a batch; that rows of
    different batches have the same text is for the index to find.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ("doc_id", "count")])
            yield from groups.select(["digest", "doc_id_max", "doc_id_count"]).rename_columns(["digest", "doc_id", "copies"]).to_batches()

    return added.select("digest", "doc_id").mapInArrow(fold, "digest string, doc_id bigint, copies bigint")


def update_index(index: DataFrame | None, added: DataFrame, shards: int, removed: DataFrame | None = None) -> DataFrame:
    """The index after removing the digests in `removed`, then adding those in `added`.

    `added` has `doc_id` and `digest`, one row for each document; `removed` has `digest`.
    A removed digest goes with all its copies; one that the index doesn't hold is
    ignored.  An index that has another number of shards is dealt anew from its digests, so
    it can grow with the corpus.
    """
    spark = added.sparkSession
    index = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)
    changes = _folded(added)
    if not index.where(F.col("shards") != shards).isEmpty():
        held = index_entries(index).select("digest", F.col("keep_id").alias("doc_id"), F.col("group_size").alias("copies"))
        changes = changes.union(held if removed is None else held.join(removed.select("digest"), "digest", "left_anti"))
        index = spark.createDataFrame([], INDEX_SCHEMA)
    if removed is not None:
        changes = changes.union(removed.select("digest").distinct().select("digest", F.lit(None).cast("bigint"), F.lit(0)))
    changes = changes.select(_shard(shards).alias("shard"), "digest", "doc_id", "copies")

    def apply(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = Shard()
        for row in old.itertuples():
            shard = Shard(row.filter, dict(zip(row.digests, zip(row.keep_ids, row.copies))))
        for row in new[new.copies == 0].itertuples():
            shard.remove(row.digest)
        for row in new[new.copies > 0].itertuples():
            shard.add(row.digest, int(row.doc_id), int(row.copies))
        keep_ids, copies = zip(*shard.stored.values()) if shard.stored else ((), ())
        made = [key[0], shards, shard.filter.table.tobytes(), list(shard.stored), list(keep_ids), list(copies)]
        return pd.DataFrame([made], columns=["shard", "shards", "filter", "digests", "keep_ids", "copies"])

    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(apply, INDEX_SCHEMA)


def index_entries(index: DataFrame) -> DataFrame:
    """The live digests of an index: `digest`, `keep_id`, `group_size`."""
    rows = index.select(F.explode(F.arrays_zip("digests", "keep_ids", "copies")).alias("row"))
    return rows.select(
        F.col("row.digests").alias("digest"), F.col("row.keep_ids").alias("keep_id"), F.col("row.copies").alias("group_size")
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every document the one that stays of all with its text.

    Reads `doc_id` and `text`; other columns are ignored.  Texts are equal when they are
    identical after lower-casing A-Z; null counts as empty, and the largest doc_id stays.
    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.  Rows without a
    doc_id are left out; rows that repeat a doc_id and its text count as one document.
    """
    digests = settled(text_digests(docs).where("doc_id is not null").distinct())
    shards = max(LEAST_SHARDS, math.ceil(digests.count() / SHARD_DIGESTS))
    entries = index_entries(update_index(None, digests, shards))
    return digests.join(entries, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
