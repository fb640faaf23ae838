"""Hard negatives: for an anchor and a row of its own label, the rows of other labels that
are almost as close.

Every vector is turned by a random rotation and kept as one bit for each component, with
its length along that code and beside it.  For an anchor, whose components are cut to a few
bits, counts of common bits estimate the inner product; by Cauchy and Schwarz the part
beside the code can change it only so far.  Rows whose interval misses the scores asked for
are left out, all others are scored exactly in integers, so nothing is lost.

Anchors and rows meet in cells of bounded size, each a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logroute.llm.frames import settled

# A component x counts as floor(SCALE * x), at most LARGEST in size, so that scores of
# vectors with up to 8,192 components are exact in 64 bits.
SCALE = 256
LARGEST = 2**22

QUERY_BITS = 6
CELL_ROW_BYTES = 16 << 20
CELL_ANCHOR_BYTES = 4 << 20
BLOCK_ANCHORS, BLOCK_ROWS = 256, 4096

CODED = "vec_id BIGINT, label BIGINT, vector BINARY, code BINARY, along DOUBLE, beside DOUBLE"
FOUND = "anchor BIGINT, target INT, vec_id BIGINT, score BIGINT"
LOWEST, HIGHEST = -(2**62), 2**62


@lru_cache(maxsize=1)
def rotation(size: int) -> np.ndarray:
    """The same random rotation of `size` dimensions in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(bits, axis=1).view(np.uint64)


def _encoded(size: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            vectors = np.zeros((len(rows), size), np.int32)
            for vector, values in zip(vectors, rows.pop("embedding")):
                whole = np.floor(SCALE * np.asarray(values, np.float64))
                vector[: len(whole)] = np.clip(whole, -LARGEST, LARGEST)
            turned = vectors @ rotation(size)
            along = np.abs(turned).sum(axis=1) / np.sqrt(size)
            beside = np.sqrt(np.maximum(0, (turned**2).sum(axis=1) - along**2))
            rows["vector"] = [v.tobytes() for v in vectors]
            rows["code"] = [c.tobytes() for c in _packed(turned > 0)]
            yield rows.assign(along=along, beside=beside)

    return encode


def _unpacked(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def intervals(anchors: np.ndarray, codes: np.ndarray, along: np.ndarray, beside: np.ndarray):
    """Least and greatest possible inner product of each anchor with each coded row."""
    size = anchors.shape[1]
    turned = anchors @ rotation(size)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-9)
    cut = np.rint((turned - low) / step).astype(np.int64)
    missed = np.linalg.norm(turned - low - step * cut, axis=1, keepdims=True)

    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    common = np.zeros((len(anchors), len(codes)), np.int32)
    for bit in range(QUERY_BITS):
        plane = _packed((cut >> bit & 1).astype(bool))
        for word in range(codes.shape[1]):
            common += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int32) << bit
    # Along the code, whose components are all 1 or -1 over the root of their number.
    share = (2 * (low * ones + step * common) - low * size - step * cut.sum(axis=1, keepdims=True)) / np.sqrt(size)
    square = (turned**2).sum(axis=1, keepdims=True)
    rest = np.sqrt(np.maximum(0, square - np.maximum(0, np.abs(share) - missed) ** 2))
    width = along * missed + beside * rest
    width += 1 + 1e-9 * np.sqrt(square) * (along + beside)
    return along * share - width, along * share + width


def best(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int):
    """The `count` highest scores of each group, ties by the smaller id, with their ranks."""
    order = np.lexsort((vec_id, -score, group))
    group, score, vec_id = group[order], score[order], vec_id[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
    rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
    kept = rank < count
    return group[kept], score[kept], vec_id[kept], rank[kept]


def _search(same_label: bool, count: int):
    """Searches a cell: for each anchor and range of scores the best `count` rows."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame({"anchor": [], "target": [], "vec_id": [], "score": []}).astype("int64")]
        if len(rows) and len(anchors):
            codes, vectors = _unpacked(rows["code"], np.uint64), _unpacked(rows["vector"], np.int32)
            for at in range(0, len(anchors), BLOCK_ANCHORS):
                results.append(search_block(rows, codes, vectors, anchors.iloc[at : at + BLOCK_ANCHORS]))
        return pd.concat(results)

    def search_block(rows, codes, vectors, anchors):
        wanted = _unpacked(anchors["vector"], np.int32)
        low, high = np.stack(list(anchors["low"])), np.stack(list(anchors["high"]))
        targets = low.shape[1]
        labels, ids = anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        for at in range(0, len(rows), BLOCK_ROWS):
            part = slice(at, at + BLOCK_ROWS)
            row_ids, row_labels = rows["vec_id"].to_numpy()[part], rows["label"].to_numpy()[part]
            least, most = intervals(wanted, codes[part], rows["along"].to_numpy()[part], rows["beside"].to_numpy()[part])
            asked = (labels[:, None] == row_labels) == same_label
            asked &= (ids[:, None] != row_ids) & (most >= low.min(axis=1, keepdims=True)) & (least <= high.max(axis=1, keepdims=True))
            anchor, row = np.nonzero(asked)
            score = np.concatenate([
                np.einsum("ij,ij->i", wanted[anchor[i : i + 2**16]], vectors[part][row[i : i + 2**16]], dtype=np.int64)
                for i in range(0, len(row) + 1, 2**16)
            ])
            for target in range(targets):
                fits = (score >= low[anchor, target]) & (score <= high[anchor, target])
                new = anchor[fits] * targets + target, score[fits], row_ids[row[fits]]
                found = tuple(map(np.concatenate, zip(found, new)))
            *found, rank = best(*found, count)
            # Once a range has enough rows, only better ones matter.
            full = rank == count - 1
            low[found[0][full] // targets, found[0][full] % targets] = found[1][full]
        group, score, vec_id = found
        keys = anchors["row"].to_numpy()
        return pd.DataFrame({"anchor": keys[group // targets], "target": group % targets, "vec_id": vec_id, "score": score})

    return search


def _closest(rows: DataFrame, anchors: DataFrame, cells: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """The best `count` rows for each anchor and each of its ranges `low` to `high`:
    `anchor, target, vec_id, score, rank`, where `target` numbers the ranges from 0."""
    row_cells, anchor_cells = cells
    row_cell = F.pmod(F.xxhash64("row"), F.lit(row_cells)).cast("int")
    anchor_cell = F.pmod(F.xxhash64("row"), F.lit(anchor_cells)).cast("int")
    rows = rows.withColumn("_r", row_cell).withColumn("_a", F.explode(F.sequence(F.lit(0), F.lit(anchor_cells - 1))))
    anchors = anchors.withColumn("_a", anchor_cell).withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(row_cells - 1))))
    found = rows.groupBy("_r", "_a").cogroup(anchors.groupBy("_r", "_a")).applyInPandas(_search(same_label, count), FOUND)
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    `rows` has `vec_id, label, embedding`; other columns are ignored.  A score is the inner
    product of the vectors' whole components (see `SCALE`).  An anchor's positives are the
    best other rows of its label.  For each of them the best rows of other labels are
    returned that score at most as much as it does and at least `least_percent` of that.
    Ties go to the smaller `vec_id`.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part.  Rows alike in all columns count once; rows that share an anchor's id are not
    compared with it.  Short vectors are filled up with zeros.  An anchor without positives
    or with no row in range gives no result, and so does an empty table.
    """
    spark = rows.sparkSession
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    rows = rows.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding", "_anchor").distinct()
    rows = settled(rows)
    total, chosen, size = rows.agg(F.count("*"), F.count_if("_anchor"), F.max(F.size("embedding"))).first()
    size = max(1, size or 0)
    coded = rows.mapInPandas(_encoded(size), f"{CODED}, _anchor BOOLEAN")
    coded = settled(coded.withColumn("row", F.monotonically_increasing_id()))
    taken = ["row", "vec_id", "label", "vector"]
    # Renamed to themselves: the two sides of a cogroup may not share columns.
    anchors = coded.where("_anchor").select([F.col(c).alias(c) for c in taken])
    coded = coded.drop("_anchor")
    cells = (
        max(spark.sparkContext.defaultParallelism, -(-total * size * 4 // CELL_ROW_BYTES)),
        max(1, -(-chosen * size * 4 // CELL_ANCHOR_BYTES)),
    )

    everything = anchors.withColumn("low", F.array(F.lit(LOWEST))).withColumn("high", F.array(F.lit(HIGHEST)))
    near = settled(_closest(coded, everything, cells, True, positives))
    ranges = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("_best"))
    # Ranges that an anchor lacks are empty: no score lies between their ends.
    score = [F.try_element_at("_best", F.lit(i + 1))["score"] for i in range(positives)]
    least = [F.ceil(s.cast("decimal(20,0)") * least_percent / 100).cast("bigint") for s in score]
    ranged = anchors.join(ranges, anchors["row"] == ranges["anchor"]).select(
        "row", "vec_id", "label", "vector",
        F.array(*[F.coalesce(s, F.lit(HIGHEST)) for s in least]).alias("low"),
        F.array(*[F.coalesce(s, F.lit(LOWEST)) for s in score]).alias("high"),
    )
    far = _closest(coded, ranged, cells, False, negatives)
    far = far.select("anchor", (F.col("target") + 1).alias("_of"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    near = near.select("anchor", F.col("rank").alias("_of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return far.join(near, ["anchor", "_of"]).join(named, "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
