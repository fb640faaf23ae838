"""Byte-pair encoding of texts with a published vocabulary, and decoding.

A text is cut into words by the pattern that byte-level vocabularies are made for.  A word
is an array of parts with, beside it, the merge rank of each two neighbours.  The pair of
least rank is joined: one boundary goes, and the two ranks next to it are looked up anew.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = 1 << 60
_SHORT = 128
_MOST_WORDS = 200_000
_SLICE_BYTES = 4 << 20


def _byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write bytes as: printable bytes stand for
    themselves, the others, in order, for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec(dict):
    """Encodes and decodes with one vocabulary; as a dictionary, the words encoded last."""

    def __init__(self, vocabulary: str) -> None:
        """`vocabulary`: the JSON text of a byte-level BPE tokenizer file."""
        file = json.loads(vocabulary)
        letters, ids = _byte_letters(), file["model"]["vocab"]
        raw = lambda token: bytes(letters[x] for x in token)
        merges = [x.split(" ") if isinstance(x, str) else x for x in file["model"]["merges"]]
        self.byte_ids = {raw(x): n for x, n in ids.items() if len(x) == 1}
        self.byte_ids = [self.byte_ids[bytes([b])] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in reversed([*enumerate(merges)])}
        self.joined = [ids[a + b] for a, b in merges]
        self.specials = {x["content"]: x["id"] for x in file.get("added_tokens", [])}
        self.tokens = {n: raw(x) for x, n in ids.items() if x not in self.specials}
        self.tokens |= {n: x.encode() for x, n in self.specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> bytes:
        parts = [self.byte_ids[b] for b in word.encode()]
        parts = self._join_short(parts) if len(parts) <= _SHORT else self._join_long(parts)
        packed = np.array(parts, "<u4").tobytes()
        if len(self) >= _MOST_WORDS:
            self.clear()
        if len(word) <= _SHORT:
            self[word] = packed
        return packed

    def _join_short(self, parts: list[int]) -> list[int]:
        rank_of = self.ranks.get
        ranks = [rank_of(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != _NEVER:
            at = ranks.index(least)
            parts[at] = self.joined[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), _NEVER)
        return parts

    def _join_long(self, parts: list[int]) -> list[int]:
        """The same result for words of any length, with a heap instead of scans."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] < 0 or right < 0 or self.ranks.get((parts[at], parts[right])) != rank:
                continue
            parts[at], parts[right], after[at] = self.joined[rank], -1, after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    new = self.ranks.get((parts[left], parts[after[left]]))
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [x for x in parts if x >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.specials or not any(x in text for x in self.specials):
            return b"".join(map(self.__getitem__, _SPLIT.findall(text)))
        pieces = self.special.split(text)
        return b"".join(np.array([self.specials[x]], "<u4").tobytes() if i % 2 else b"".join(map(self.__getitem__, _SPLIT.findall(x))) for i, x in enumerate(pieces))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_CODECS: dict[str, Codec] = {}


def _codec(vocabulary: str) -> Codec:
    if vocabulary not in _CODECS:
        _CODECS.clear()
        _CODECS[vocabulary] = Codec(vocabulary)
    return _CODECS[vocabulary]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, min(batch.num_rows, batch.num_rows * _SLICE_BYTES // max(1, batch.nbytes)))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id` and `tokens` of every row: its ids packed as little-endian 32-bit integers.

    `tokenizer` is the path, readable by the driver, of a byte-level BPE file in the JSON
    form of the tokenizers library.  Null and empty texts have no tokens.  Special tokens
    that are spelled out in a text are encoded as such.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in _slices(batches):
            found = [codec.encode(x or "") for x in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "tokens"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, "doc_id bigint, tokens binary")


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds `text`, the decoded tokens, to the `doc_id` and `tokens` of `encode_texts`."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in _slices(batches):
            found = [codec.decode(x or b"") for x in batch.column("tokens").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("tokens"), pa.array(found, pa.string())], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id bigint, tokens binary, text string")
