"""Language of texts, by comparing hyperdimensional letter profiles.

Every letter has a random vector of signs.  Three letters in a row are bound into one vector
by shifting each by its place and multiplying; the sum over a text is its profile, and the
sum over a language's texts is the language's prototype.  Random vectors of this size are
almost orthogonal, so the cosine of two profiles tells how alike their letter runs are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1024
UNKNOWN = "und"
_SIGNS = 128
_ROWS = 256
_CHARS = 1 << 20
_CODES: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """For each code point 0, or the number of its lower-case letter's vector.

    a to z have vectors of their own; all other letters share the remaining 101.
    """
    if not _CODES:
        codes = np.zeros(0x110000, np.uint8)
        for point in range(len(codes)):
            if (letter := chr(point)).isalpha():
                low = ord(letter.lower()[0])
                codes[point] = low - 96 if 97 <= low < 123 else 27 + low * 40503 // 64 % (_SIGNS - 27)
        _CODES.append(codes)
    return _CODES[0]


def _letter_vectors(size: int) -> list[np.ndarray]:
    signs = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (_SIGNS, size))
    return [np.roll(signs, shift, axis=1) for shift in (0, 1, 2)]


def _bound(runs: np.ndarray, vectors: list[np.ndarray]) -> np.ndarray:
    first, second, third = vectors
    return (first[runs >> 14] * second[runs >> 7 & 127] * third[runs & 127]).astype(np.float32)


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of three letters, with the text each is from.

    Whatever stands between letters counts as one blank; a run may begin or end with it.
    """
    joined = "\n".join(x or "" for x in texts)
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(x or "") + 1 for x in texts])[: len(codes)]
    held = np.flatnonzero((codes > 0) | np.r_[True, codes[:-1] > 0])
    codes, text = np.r_[0, codes[held], 0].astype(np.int64), np.r_[0, text[held], len(texts)]
    runs = codes[:-2] << 14 | codes[1:-1] << 7 | codes[2:]
    inside = codes[1:-1] > 0
    return runs[inside], text[1:-1][inside]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    first = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= _CHARS or i - first + 1 == _ROWS or i + 1 == len(texts):
            yield first, i + 1
            first, chars = i + 1, 0


def learn_prototypes(docs: DataFrame, size: int = SIZE) -> dict[str, np.ndarray]:
    """A unit vector for each `lang` of the texts; rows without text or lang are ignored.

    The runs of a language are counted over all tasks before its prototype is bundled from
    them in one task; there are at most 2**21 different runs, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, codes = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            texts = batch.column("text").to_pylist()
            found = []
            for first, last in _slices(texts):
                runs, text = letter_runs(texts[first:last])
                found.append(np.unique(codes[first:last][text] << 21 | runs, return_counts=True))
            keys = np.concatenate([x for x, _ in found] or [np.zeros(0, np.int64)])
            n = np.concatenate([x for _, x in found] or [np.zeros(0, np.int64)])
            keys, at = np.unique(keys, return_inverse=True)
            n = np.bincount(at, n, len(keys)).astype(np.int64)
            yield pa.record_batch([pa.array(langs[keys >> 21].tolist(), pa.string()), pa.array(keys & (1 << 21) - 1), pa.array(n)], ["lang", "run", "n"])

    def bundle(table: pa.Table) -> pa.Table:
        runs, n, vectors = table["run"].to_numpy(), table["n"].to_numpy().astype(np.float64), _letter_vectors(size)
        total = sum(n[i : i + 4096] @ _bound(runs[i : i + 4096], vectors) for i in range(0, len(runs), 4096))
        return pa.table({"lang": table["lang"][:1], "prototype": pa.array([total / max(np.linalg.norm(total), 1e-9)], pa.list_(pa.float64()))})

    rows = docs.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = rows.mapInArrow(count, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = counts.groupBy("lang").applyInArrow(bundle, "lang string, prototype array<double>").toArrow()
    return dict(sorted(zip(found["lang"].to_pylist(), map(np.array, found["prototype"].to_pylist()))))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` of every row, from its whole `text` alone.

    `score` is the cosine with the nearest prototype, at least 0; of equally near ones the
    first by name wins.  A text that is null or has no letters is `und` with score 0, and so
    is every text when there are no prototypes.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    size = len(next(iter(prototypes.values()), np.zeros(1)))
    compass = np.array([*prototypes.values()], np.float32).reshape(-1, size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = _letter_vectors(size)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            best, scores = np.full(len(texts), len(compass)), np.zeros(len(texts))
            for first, last in _slices(texts) if prototypes else ():
                runs, text = letter_runs(texts[first:last])
                held = np.zeros(1 << 21, bool)
                held[runs] = True
                different = np.flatnonzero(held)
                column = np.cumsum(held) - 1
                profile = np.zeros((last - first, size), np.float32)
                for at in range(0, len(different), 4096):
                    some = different[at : at + 4096]
                    mine = (runs >= some[0]) & (runs <= some[-1])
                    cells = text[mine] * len(some) + column[runs[mine]] - at
                    counts = np.bincount(cells, minlength=(last - first) * len(some)).astype(np.float32)
                    profile += counts.reshape(last - first, -1) @ _bound(some, vectors)
                length = np.linalg.norm(profile, axis=1)
                cosine = profile @ compass.T / np.maximum(length, 1e-9)[:, None]
                lettered = np.bincount(text, minlength=last - first) > 0
                best[first:last][lettered] = cosine.argmax(axis=1)[lettered]
                scores[first:last][lettered] = np.clip(cosine.max(axis=1), 0, 1)[lettered]
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
