"""Words of texts as 64-bit hashes, computed for whole Arrow columns at a time.

A word is a run of bytes other than space and the ASCII controls 9 to 13, with A-Z
lower-cased.  Its hash depends on its bytes only, so equal words get equal hashes in
every task.  Two different words share a hash with probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER_CODE = np.random.default_rng(20260301).integers(1, 2**64, 256, np.uint64, endpoint=False)
_LETTER_CODE[65:91] = _LETTER_CODE[97:123]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit integers; each seed gives another hash function."""
    x = x ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a block is longer."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            cls.up, cls.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )
        return cls.up, cls.down


@dataclass
class Words:
    """The words of rows `first` to `last` (exclusive) of a column.

    `bounds[i]:bounds[i + 1]` are the words of row `first + i`.  `starts` are the
    words' byte positions in `data`, where the rows' bytes lie between `edges`.
    `endings` hashes each word's last bytes together with its length up to a limit.
    """

    first: int
    last: int
    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    edges: np.ndarray
    data: np.ndarray


def _hash_piece(data: np.ndarray, row_starts: np.ndarray, ending: int):
    """Word starts, hashes and ending hashes of bytes in which rows begin at `row_starts`."""
    inside = ~_IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[row_starts] = inside[row_starts]
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _Powers.get(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER_CODE[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    if not ending:
        return start, hashes, hashes[:0]
    tail = np.maximum(start, end - ending)
    length = np.minimum(end - start, ending + 1).astype(np.uint64)
    return start, hashes, mix((total[end] - total[tail]) * down[tail] + length)


def words(texts: pa.Array, ending: int = 0, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a text column, in blocks of rows of about `block_bytes` bytes.

    Null texts have no words.  Memory follows the block size, or the longest text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(first + 1, last), len(texts))
        edges = offsets[first : last + 1]
        found = []
        at = int(edges[0])
        while at < edges[-1]:
            to = min(int(edges[-1]), at + 2 * block_bytes)
            while to < edges[-1] and not _IS_SPACE[data[to]]:
                to += 1
            begins = edges[(edges >= at) & (edges < to)] - at
            start, *hashed = _hash_piece(data[at:to], begins, ending)
            found.append((start + at, *hashed))
            at = to
        empty = np.zeros(0, np.uint64)
        starts, hashes, endings = map(np.concatenate, zip(*found)) if found else (empty.astype(np.int64), empty, empty)
        yield Words(first, last, hashes, endings, np.searchsorted(starts, edges), starts, edges, data)
        first = last


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words, or null, has an empty set.
    """
    for block in words(texts):
        rolled = rolling(block.hashes, width)
        for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            if end - start >= width:
                yield np.unique(rolled[start : end - width + 1])
            else:
                yield rolling(block.hashes[start:end], max(1, end - start))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of `width` neighbouring words."""
    n = max(0, len(hashes) - width + 1)
    joined = hashes[:n]
    for k in range(1, width):
        joined = mix(joined) + hashes[k : n + k]
    return mix(joined, width)
