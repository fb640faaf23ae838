"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each distinct shingle set gets a fast similarity sketch: round after round throws every
shingle into a random bin that keeps its least value, until all bins are filled, which
takes few rounds for long texts.  Documents that share a band of bins become candidates.
Candidates only say which documents to hold together; links are then decided on the full
shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import join_hot, settled
from logroute.llm.graphs import components, roots
from logroute.llm.words import mix, shingle_sets

BANDS = 24
BAND_BINS = 7
TILE = 2048
_COLUMNS = 4096
_LOW_BITS = np.uint64(2**48 - 1)
_EMPTY = np.uint64(2**64 - 1)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Least value per bin; two sets agree in a bin with probability near their similarity.

    In the first `bins` rounds a shingle goes to a random bin, in round `bins + b` all go
    to bin b, so none stays empty.  Earlier rounds have lower values, so stopping once all
    bins are filled changes nothing.
    """
    best = np.full(bins, _EMPTY)
    step = max(1, 512 // len(shingles))
    for first in range(0, bins, step):
        rounds = np.arange(first, min(first + step, bins), dtype=np.uint64)[:, None]
        thrown = mix(shingles + mix(rounds, 1))
        values = (thrown & _LOW_BITS) | (rounds << np.uint64(48))
        np.minimum.at(best, ((thrown >> np.uint64(48)) % np.uint64(bins)).astype(np.int64).ravel(), values.ravel())
        if not (best == _EMPTY).any():
            return best
    for b in np.flatnonzero(best == _EMPTY).tolist():
        best[b] = (mix(shingles, bins + b) & _LOW_BITS).min() | np.uint64((bins + b) << 48)
    return best


def band_keys(bins: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of neighbouring bins."""
    rows = bins.reshape(bands, -1)
    keys = np.arange(bands, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys + column, 2)
    return keys.view(np.int64)


def sketched(docs: DataFrame, width: int, bands: int = BANDS, band_bins: int = BAND_BINS) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_id` (equal for equal sets) and `bands` of each text."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest())
                keys.append(band_keys(sketch(shingles, bands * band_bins), bands) if len(shingles) else [])
            arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(arrays, ["doc_id", "n_shingles", "set_id", "bands"])

    rows = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(sketches, "doc_id bigint, n_shingles bigint, set_id string, bands array<bigint>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - first)), np.float32)
        has[owner[lo:hi], column[lo:hi] - first] = 1
        common += has @ has.T
    common[np.diag_indices(len(sets))] = [len(x) for x in sets]
    return common


def _verified(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of a group that are similar enough, as a spanning forest.

    `members` has `doc_id`, `groups`: the groups in which to compare the document with all
    others.  A group has at most about two tiles of documents.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column("text"), width)]
            yield pa.record_batch([batch.column("groups"), batch.column("doc_id"), pa.array(found, pa.binary())], ["groups", "doc_id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        found = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in found], np.float32)
        common = overlaps(found)
        root = roots(100 * common >= percent * (sizes[:, None] + sizes - common))
        return pa.table({"a": ids, "b": ids[root]}).filter(pa.array(ids != ids[root]))

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(members, "doc_id")
    held = texts.select("groups", "doc_id", "text").mapInArrow(sets, "groups array<string>, doc_id bigint, shingles binary")
    held = held.select(F.explode("groups").alias("group"), "doc_id", "shingles")
    return held.groupBy("group").applyInArrow(compare, "a bigint, b bigint")


def _part(parts) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), parts)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents joined by links of similar shingle sets.

    Two documents are linked when their sets of `width`-word shingles (A-Z lower-cased)
    share at least `percent` hundredths of their union.  A text of fewer words has its word
    sequence as its only shingle; an empty or null one has none and is linked with nothing.
    Reads `doc_id` and `text`.  Returns `doc_id`, `n_shingles`, `component_id` (the smallest
    doc_id reachable by links) and `kept`, true for that document.  Rows without a doc_id
    are left out; of rows that repeat a doc_id, the one with the greatest set id counts.

    Documents with equal sets are compared once, as one.  Candidate groups above TILE
    documents are first compared with one tile of their own; only documents still outside
    the largest component then meet the whole group, so no link between components is
    missed and the work grows with the group, not with its square.
    """
    info = sketched(docs, width).groupBy("doc_id").agg(F.max_by(F.struct("n_shingles", "set_id", "bands"), "set_id").alias("row"))
    info = settled(info.select("doc_id", "row.*"))
    full = info.where("n_shingles > 0")
    same = full.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    firsts = full.join(same, (full.set_id == same.set_id) & (full.doc_id == same.first_id)).select("doc_id", F.explode("bands").alias("band"))
    heads = firsts.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = components(join_hot(firsts, heads, "band", "doc_id").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    near = settled(near.withColumnsRenamed({"node": "doc_id", "component": "near"}))

    parts = near.groupBy("near").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    near = settled(join_hot(near, parts, "near", "doc_id").withColumn("part", _part(F.col("parts"))))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    groups = F.when(F.col("part") == 0, everywhere).otherwise(F.array("part"))
    named = lambda parts, guest: F.transform(parts, lambda p: F.concat_ws("/", "near", guest, p))
    links = settled(_verified(near.select("doc_id", named(groups, F.lit("")).alias("groups")), docs, width, percent))

    found = settled(components(links))
    large = near.where("parts > 1")
    if not large.isEmpty():
        placed = large.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
        main = placed.groupBy("near", "component").count().groupBy("near").agg(F.max_by("component", "count").alias("main"))
        placed = join_hot(placed, main, "near", "doc_id").withColumn("guest", F.col("component") != F.col("main"))
        guests = placed.groupBy("near").agg(F.ceil(F.count_if("guest") / TILE).alias("guests")).where("guests > 0")
        placed = join_hot(placed, guests, "near", "doc_id")
        hosted = F.flatten(F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda g: named(F.array("part"), g)))
        groups = F.when(F.col("guest"), F.array_union(hosted, named(everywhere, _part(F.col("guests"))))).otherwise(hosted)
        more = _verified(placed.select("doc_id", groups.alias("groups")), docs, width, percent)
        found = settled(components(links.union(more)))

    found = found.withColumnRenamed("node", "first_id")
    same = same.join(found, "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    placed = join_hot(info.drop("bands"), same, "set_id", "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
