"""A hidden Markov language model: how likely texts are, given a corpus.

A text is a sequence of words and one end token.  Latent states follow each other as a
Markov chain and emit word classes (words with the same ending and about the same length);
a class emits its words by their counts in the corpus.  The chain is trained by Baum-Welch:
every task sums the expected counts over its part of the texts, and the sums over all tasks
give the next parameters.  A text's probability is computed exactly by the scaled forward
recursion over the whole text.

The size of what each task gets is bounded: the chain's parameters, and the logarithms of
the words that make up at least a millionth of the corpus.  Other words meet their counts
in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.llm.frames import settled
from logroute.llm.words import words

STATES = 8
CLASSES = 4096
ROUNDS = 5
_ENDING = 4
_SEGMENT = 64
_SEGMENTS = 4096
_FREQUENT = 1 << 20
_END_WORD = np.uint64(0x656E64)


def _tokens(texts: pa.Array, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and classes of all rows, an end token after each row, and row bounds."""
    hashes, kinds, counts = [], [], [np.zeros(1, np.int64)]
    for block in words(texts, ending=_ENDING):
        ends = block.bounds[1:]
        hashes.append(np.insert(block.hashes, ends, _END_WORD))
        kinds.append(np.insert((block.endings % np.uint64(classes - 1)).astype(np.int32) + 1, ends, 0))
        counts.append(np.diff(block.bounds) + 1)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), counts[0]
    return np.concatenate(hashes), np.concatenate(kinds), np.cumsum(np.concatenate(counts))


@dataclass
class Chain:
    """Start, continuation, transition and emission probabilities of the latent states.

    `middle` is how the states are spread inside texts, where training cuts long ones.
    """

    start: np.ndarray
    middle: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first_guess(cls, shares: np.ndarray, states: int, seed: int = 11) -> Chain:
        emit = shares[:, None] * np.exp(np.random.default_rng(seed).normal(0, 0.5, (len(shares), states)))
        even = np.full(states, 1 / states)
        return cls(even, even, np.full((states, states), 0.05 / states) + 0.95 * np.eye(states), emit / emit.sum(axis=0))

    def expected_counts(self, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected numbers of starts, middles, moves and emissions over some texts, in a row."""
        k, m = len(self.start), len(self.emit)
        starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((m, k))
        counts = np.diff(bounds)
        pieces = -(-counts // _SEGMENT)
        row = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(row)) - np.r_[0, np.cumsum(pieces)][row]
        begin = bounds[row] + number * _SEGMENT
        length = np.minimum(_SEGMENT, bounds[row + 1] - begin)
        order = np.argsort(-length, kind="stable")
        for at in range(0, len(order), _SEGMENTS):
            rows = order[at : at + _SEGMENTS]
            active = [int(n) for n in np.searchsorted(-length[rows], -np.arange(length[rows[0]]), "left")]
            seen = [kinds[begin[rows[:n]] + t] for t, n in enumerate(active)]
            opens = (number[rows] == 0)[:, None]
            ahead, scales, state = [], [], np.where(opens, self.start, self.middle)
            for t, n in enumerate(active):
                state = (state[:n] @ self.move if t else state) * self.emit[seen[t]]
                scale = state.sum(axis=1, keepdims=True)
                state = state / scale
                ahead.append(state)
                scales.append(scale)
            back = np.ones((active[-1], k))
            for t in range(len(active) - 1, -1, -1):
                likely = ahead[t] * back
                for s in range(k):
                    emits[:, s] += np.bincount(seen[t], likely[:, s], m)
                if t:
                    later = self.emit[seen[t]] * back / scales[t]
                    moves += ahead[t - 1][: active[t]].T @ later
                    back = np.ones((active[t - 1], k))
                    back[: active[t]] = later @ self.move.T
                else:
                    starts += likely[opens[:, 0]].sum(axis=0)

        return np.concatenate([starts, emits.sum(axis=0), (moves * self.move).ravel(), emits.ravel()])

    def improved(self, counts: np.ndarray, shares: np.ndarray) -> Chain:
        """The chain that fits expected counts best, lightly smoothed."""
        k = len(self.start)
        start, middle, moves, emits = np.split(counts, [k, 2 * k, 2 * k + k * k])
        moves, emits = moves.reshape(k, k) + 0.01, emits.reshape(-1, k) + 10 * shares[:, None]
        start, middle = start + 0.01, middle + 0.01
        return Chain(start / start.sum(), middle / middle.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def log10_likelihoods(self, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each text's sequence of classes."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        total = np.zeros(len(length))
        longest = int(length.max(initial=0))
        active = np.searchsorted(-length[order], -np.arange(longest), "left").tolist()
        begin, state = bounds[:-1][order], np.tile(self.start, (len(order), 1))
        for t, n in enumerate(active):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[kinds[begin[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        found = np.empty(len(length))
        found[order] = total
        return found


@dataclass
class LanguageModel:
    """`counts` (word, kind, n) holds every word of the training texts; `tokens` and
    `vocabulary` are its sum and size, `weights` the smoothed total of each class."""

    counts: DataFrame
    tokens: int
    vocabulary: int
    weights: np.ndarray
    chain: Chain


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def train(docs: DataFrame, states: int = STATES, classes: int = CLASSES, rounds: int = ROUNDS) -> LanguageModel:
    """Learns from the whole `text` of every row; a null text is an empty one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, kinds, _ = _tokens(batch.column("text"), classes)
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(kinds[at]), pa.array(n)], ["word", "kind", "n"])

    counts = _texts(docs).mapInArrow(count, "word bigint, kind int, n bigint")
    counts = settled(counts.groupBy("word", "kind").agg(F.sum("n").alias("n")))
    by_kind = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    kinds, n, distinct = (by_kind[x].to_numpy() for x in ("kind", "n", "words"))
    weights = np.full(classes, 0.5)
    weights[kinds] += n + 0.5 * distinct
    weights[0] = max(0.5, weights[0] - 0.5)  # only the end token is in this class
    shares = weights / weights.sum()
    chain = Chain.first_guess(shares, states)

    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], chain: Chain = chain) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0)
            for batch in batches:
                _, kinds, bounds = _tokens(batch.column("text"), classes)
                if len(kinds):
                    total = chain.expected_counts(kinds, bounds) + (total if len(total) else 0)
            cell = np.flatnonzero(total)
            yield pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(total[cell])], ["cell", "value"])

        sums = _texts(docs).mapInArrow(expect, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        expected = np.zeros(2 * states + states * states + classes * states)
        expected[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        chain = chain.improved(expected, shares)
    return LanguageModel(counts, int(n.sum()), int(distinct.sum()), weights, chain)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """How likely each text is: `doc_id`, `n_tokens`, `n_known`, `base_score`, `score`.

    `n_tokens` counts words and the end token, `n_known` those seen in training.  Scores are
    log10 probabilities of the whole text: `base_score` from word counts alone, `score` from
    the chain.  In both, a word has its count plus 0.5, and one that was never seen 0.5.
    Null texts are scored as empty ones.  Rows without a doc_id are left out, and rows that
    repeat one should be made distinct before.
    """
    chain, classes = model.chain, len(model.weights)
    known = model.counts.where(F.col("n") >= max(1, model.tokens // _FREQUENT)).select("word", "n").toArrow()
    order = np.argsort(known["word"].to_numpy().view(np.uint64))
    frequent = np.r_[known["word"].to_numpy().view(np.uint64)[order], np.uint64(2**64 - 1)]
    logs = np.r_[np.log10(known["n"].to_numpy()[order] + 0.5), 0]
    weight_logs = np.log10(model.weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, kinds, bounds = _tokens(batch.column("text"), classes)
            if not len(hashes):
                continue
            ids = batch.column("doc_id").to_numpy()
            model_part = chain.log10_likelihoods(kinds, bounds) - np.add.reduceat(weight_logs[kinds], bounds[:-1])
            at = np.searchsorted(frequent, hashes)
            at[frequent[at] != hashes] = -1
            words_part = np.add.reduceat(np.where(at >= 0, logs[at], 0), bounds[:-1])
            n_known = np.add.reduceat((at >= 0).astype(np.int64), bounds[:-1])
            # First a row for each text, then one for each of its words that is not frequent.
            rare = np.flatnonzero(at < 0)
            none = np.zeros(len(rare))
            columns = {
                "doc_id": np.r_[ids, ids[np.searchsorted(bounds, rare, "right") - 1]],
                "word": np.r_[hashes[bounds[:-1]] ^ ids.astype(np.uint64), hashes[rare]].view(np.int64),
                "n_tokens": np.r_[np.diff(bounds), none.astype(np.int64)],
                "n_known": np.r_[n_known, none.astype(np.int64)],
                "words_part": np.r_[words_part, none],
                "model_part": np.r_[model_part, none],
            }
            yield pa.record_batch([pa.array(x) for x in columns.values()], list(columns))

    schema = "doc_id bigint, word bigint, n_tokens bigint, n_known bigint, words_part double, model_part double"
    parts = _texts(docs).where("doc_id is not null").mapInArrow(measure, schema)
    parts = parts.join(model.counts.select("word", "n"), "word", "left")
    rare = F.col("n_tokens") == 0
    sums = parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(rare, F.col("n").isNotNull().cast("bigint")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(F.col("words_part"))).alias("words_part"),
        F.sum("model_part").alias("model_part"),
    )
    everything = F.lit(float(np.log10(model.tokens + 0.5 * (model.vocabulary + 1))))
    return sums.select(
        "doc_id", "n_tokens", "n_known",
        (F.col("words_part") - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("words_part") + F.col("model_part")).alias("score"),
    )
