"""Quality of documents, learned from document labels by attention over passages.

A text is cut into passages.  Each becomes a vector of plain shape measures: how its bytes
spread over kinds of characters, how long its words are and how often they repeat.  A small
network encodes every passage, a gated attention decides how much each counts, and the
weighted sum gives the document's score.  So one spoiled passage can decide, though only
whole documents have labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.words import words

PASSAGE_WORDS = 100
SAMPLE_DOCUMENTS = 8000
_HIDDEN, _GATES, _EPOCHS, _BATCH, _RATE = 24, 12, 30, 128, 0.01


def _byte_kinds() -> np.ndarray:
    """A kind for each byte: every ASCII sign its own, letters and digits by class."""
    kinds = np.zeros(256, np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[signs] = np.arange(len(signs)) + 6
    kinds[48:58], kinds[65:91], kinds[97:123], kinds[9:14], kinds[128:] = 1, 2, 3, 4, 5
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
N_MEASURES = _N_KINDS + 5


def passage_measures(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of rows, the passages' measures and each row's first passage.

    A text without words is one passage with all measures 0.
    """
    for block in words(texts):
        counts = np.diff(block.bounds)
        per_row = np.maximum(1, -(-counts // PASSAGE_WORDS))
        first = np.r_[0, np.cumsum(per_row)]
        row = np.repeat(np.arange(len(counts)), counts)
        passage = first[row] + (np.arange(len(row)) - block.bounds[row]) // PASSAGE_WORDS
        n = int(first[-1])
        x = np.zeros((n, N_MEASURES), np.float32)
        if len(row):
            edges = np.r_[block.starts, block.edges[-1]]
            kinds = _KINDS[block.data[edges[0] : edges[-1]]]
            spread = np.bincount(np.repeat(passage * _N_KINDS, np.diff(edges)) + kinds, minlength=n * _N_KINDS).reshape(n, -1)
            held = np.maximum(1, np.bincount(passage, minlength=n))
            x[:, :_N_KINDS] = spread / np.maximum(1, spread.sum(axis=1, keepdims=True))
            order = np.lexsort((block.hashes, passage))
            fresh = np.r_[True, (np.diff(passage[order]) != 0) | (block.hashes[order][1:] != block.hashes[order][:-1])]
            x[:, -5] = np.bincount(passage[order][fresh], minlength=n) / held
            again = (block.hashes[1:] == block.hashes[:-1]) & (passage[1:] == passage[:-1])
            x[:, -4] = np.bincount(passage[1:][again], minlength=n) / held
            x[:, -3] = spread.sum(axis=1) / held / 10
            x[:, -2] = np.log1p(held) / 5
            x[:, -1] = np.bincount(passage, minlength=n) > 0
        yield x, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Attention:
    """The trained network: scales of the measures and weights by name."""

    mean: np.ndarray
    scale: np.ndarray
    w: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        h = np.tanh(x @ w["encode"] + w["offset"])
        a, g = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        e = (a * g) @ w["attend"]
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        p = np.exp(e - np.maximum.reduceat(e, first[:-1])[row])
        p /= np.add.reduceat(p, first[:-1])[row]
        z = np.add.reduceat(p[:, None] * h, first[:-1])
        return {"h": h, "a": a, "g": g, "p": p, "row": row, "z": z, "score": _sigmoid(z @ w["out"] + w["bias"])}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document, given its passages' measures."""
        return self._forward((x - self.mean) / self.scale, first)["score"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, self._forward(x, first)
        error = (f["score"] - labels) / len(labels)
        dz = (error[:, None] * w["out"])[f["row"]]
        pull = (dz * f["h"]).sum(axis=1)
        de = f["p"] * (pull - np.add.reduceat(f["p"] * pull, first[:-1])[f["row"]])
        dag = de[:, None] * w["attend"]
        da, dg = dag * f["g"] * (1 - f["a"] ** 2), dag * f["a"] * f["g"] * (1 - f["g"])
        dh = (f["p"][:, None] * dz + da @ w["look"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ dh, "offset": dh.sum(axis=0), "look": f["h"].T @ da, "gate": f["h"].T @ dg,
            "attend": (f["a"] * f["g"]).T @ de, "out": f["z"].T @ error, "bias": error.sum(keepdims=True),
        }


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 7) -> Attention:
    """Trains on documents whose passages are rows `first[i]` to `first[i + 1]` of `x`."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], _HIDDEN), "offset": _HIDDEN, "look": (_HIDDEN, _GATES), "gate": (_HIDDEN, _GATES), "attend": _GATES, "out": _HIDDEN, "bias": 1}
    w = {k: rng.normal(0, 0.2, n) for k, n in shapes.items()}
    model = Attention(x.mean(axis=0), x.std(axis=0) + 0.01, w)
    x = (x - model.mean) / model.scale
    momentum, size = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(_EPOCHS):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // _BATCH)):
            counts = first[rows + 1] - first[rows]
            begins = np.r_[0, np.cumsum(counts)]
            passages = np.repeat(first[rows] - begins[:-1], counts) + np.arange(begins[-1])
            step += 1
            for k, d in model._gradients(x[passages], begins, labels[rows]).items():
                momentum[k] += 0.1 * (d - momentum[k])
                size[k] += 0.001 * (d**2 - size[k])
                w[k] -= _RATE * momentum[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Attention | None:
    """Trains on up to `sample` labelled documents, those first in order of a hash of doc_id.

    `labels` has `doc_id` and `quality`, 0 or 1; rows where one is null count for nothing.
    Of a sampled document all passages are used.  None if nothing is labelled.
    """
    rows = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[a:b].tobytes() for x, first in passage_measures(batch.column("text")) for a, b in zip(first, first[1:])]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())], ["doc_id", "quality", "measures"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rows), "doc_id")
    texts = texts.select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    found = texts.mapInArrow(measure, "doc_id bigint, quality int, measures binary").toArrow().sort_by("doc_id")
    if not len(found):
        return None
    held = [np.frombuffer(x.as_py(), np.float32).reshape(-1, N_MEASURES) for x in found["measures"]]
    return fit(np.concatenate(held).astype(float), np.r_[0, np.cumsum([len(x) for x in held])], found["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Attention | None) -> DataFrame:
    """`doc_id` and `score` (0 to 1, the probability of label 1) of every row of `docs`.

    Only `text` is looked at.  Null and empty texts are scored like a text with one empty
    passage.  Without a model every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(x, first) for x, first in passage_measures(batch.column("text"))] if model else [np.full(batch.num_rows, 0.5)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([*found, np.zeros(0)]))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id bigint, score double")
