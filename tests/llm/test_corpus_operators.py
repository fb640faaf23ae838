"""The corpus operators against plain Python versions, on small rows made up here."""

import hashlib
import itertools
import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logroute.llm import (
    boilerplate,
    byte_pairs,
    exact_copies,
    language_id,
    language_model,
    near_copies,
    near_vectors,
    source_mix,
    text_quality,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, digest STRING, band INT"


def frame(spark, texts, sources=("a",), langs=("xx",)):
    """Documents with ids from 0; `digest` and `band` clash with names used inside."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def invented(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [invented(rng, n) for n in (3, 60, 200, 400)]
    edited = base[2].split()
    edited[100] = "changed"
    odd = [None, "", " \n\t ", "one", "One", "one two", "x " * 500, "Été été", "a b c", "w" * 5000]
    return base + odd + [base[1].upper(), base[3], " ".join(edited), base[3] + " tail"] + [invented(rng, 80) for _ in range(6)]


def words(text):
    return (text or "").encode().lower().split()


def smallest_reachable(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_exact_copies(spark, texts):
    docs = frame(spark, texts)
    got = rows_by_id(exact_copies.exact_copies(docs.union(docs.limit(3))))
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest())
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_cuckoo_filter_forgets_and_grows():
    shard, digests = exact_copies.Shard(), [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000)]
    for i, digest in enumerate(digests):
        shard.add(digest, i, 1)
    assert len(shard.filter.table) >= 3000 and all(shard._key(x) in shard.filter for x in digests)
    for digest in digests[:2900]:
        shard.remove(digest)
    assert set(shard.stored) == set(digests[2900:])
    assert all(shard._key(x) in shard.filter for x in digests[2900:])
    assert sum(shard._key(x) in shard.filter for x in digests[:2900]) < 30


def test_index_update_removes_and_adds(spark):
    first = spark.createDataFrame([(1, "aa" * 32), (2, "aa" * 32), (3, "bb" * 32)], "doc_id BIGINT, digest STRING")
    index = exact_copies.update_index(None, first, 4)
    index = exact_copies.update_index(index, first.where("doc_id = 3"), 4, removed=first.where("doc_id = 1"))
    assert [tuple(r) for r in exact_copies.index_entries(index).collect()] == [("bb" * 32, 3, 2)]


def test_index_grows_to_more_shards(spark):
    rows = [(i, hashlib.sha256(str(i % 60).encode()).hexdigest()) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, digest STRING")
    index = exact_copies.update_index(None, docs.where("doc_id < 80"), 2)
    index = exact_copies.update_index(index, docs.where("doc_id >= 80"), 7, removed=docs.where("doc_id = 5"))
    got = {r.digest: (r.keep_id, r.group_size) for r in exact_copies.index_entries(index).collect()}
    assert got == {rows[i][1]: (i + 60, 2) if i < 40 else (i, 1) for i in range(60) if i != 5}


def test_copies_in_different_tasks_meet_in_the_filter(spark, monkeypatch):
    """With a filter that never finds anything, no copies are found either."""
    docs = spark.createDataFrame([(i, "same" if i % 2 else f"text {i}") for i in range(40)], "doc_id BIGINT, text STRING")
    docs = docs.repartition(8, "doc_id")
    digests = exact_copies.text_digests(docs)

    def sizes():
        return sorted(r.group_size for r in exact_copies.index_entries(exact_copies.update_index(None, digests, 2)).collect())

    assert sizes() == [1] * 20 + [20]
    blind = exact_copies.Shard

    class Blind(blind):
        def _holds(self, digest):
            return False

    monkeypatch.setattr(exact_copies, "Shard", Blind)
    assert sizes()[-1] < 20


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_copies(spark, texts, width, percent):
    def shingles(text):
        w = words(text)
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = rows_by_id(near_copies.near_copies(frame(spark, texts), width, percent))
    want = smallest_reachable(len(sets), pairs)
    assert [tuple(got[i]) for i in range(len(sets))] == [(i, len(s), want[i], want[i] == i) for i, s in enumerate(sets)]
    assert near_copies.near_copies(frame(spark, texts).limit(0), width, percent).count() == 0


def test_near_copies_in_groups_above_a_tile(spark, monkeypatch):
    """A chain of texts, each near only to the next ones, in tiles of three."""
    monkeypatch.setattr(near_copies, "TILE", 3)
    rng = random.Random(3)
    stream = invented(rng, 260).split()
    chain = [" ".join(stream[i * 5 : i * 5 + 100]) for i in range(16)]
    got = rows_by_id(near_copies.near_copies(frame(spark, chain), 3, 85))
    assert {r.component_id for r in got.values()} == {0}


def test_source_mix(spark):
    rng = random.Random(2)
    texts = [None, ""] + [invented(rng, rng.randint(1, 900)) for _ in range(60)]
    sources = ["b", "a", None, "b", "é", "b"]
    docs = frame(spark, texts, sources)
    got = rows_by_id(source_mix.mixed_sizes(docs))
    assert got == rows_by_id(source_mix.mixed_sizes(docs.repartition(5)))
    size = Counter()
    for i, t in enumerate(texts):
        size[sources[i % 6]] += len(words(t))
        assert got[i].size == len(words(t)) and 0 <= got[i].taken <= 3 * got[i].size
    left, open_, target = sum(size.values()), dict(zip(["a", "b", "é", None], [5, 2, 1, 5])), {}
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 3 * size[s]]:
        for s in over:
            target[s] = 3 * size[s]
        left, open_ = sum(size.values()) - sum(target.values()), {s: w for s, w in open_.items() if s not in target}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s in size:
        mine = [got[i] for i in got if sources[i % 6] == s]
        assert mine[0].source_size == size[s] and mine[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in mine) == pytest.approx(target[s], abs=source_mix.BLOCK_WORDS)
    assert source_mix.mixed_sizes(docs.limit(0)).count() == 0


def test_mixed_documents_keep_columns_and_words(spark, texts):
    docs = frame(spark, texts, ["a", "b"])
    mixed = source_mix.mixed_documents(docs, block_words=50)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        assert row.n_chars == len(row.text) and set(words(row.text)) <= set(words(texts[row.doc_id]))


def test_permutation_is_one(spark):
    for n in (1, 2, 7, 1000):
        places = spark.range(n).select(source_mix.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in places) == list(range(n))


def test_byte_pairs_equal_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    signs = "ab  \n\t'éß中\U0001f600́\x00\x1c 　<|>!?09sก"
    texts = texts + ["a <|endoftext|> b<|endoftext|>", "don't  they'll\r\n \n"] + ["".join(rng.choices(signs, k=60)) for _ in range(200)]
    library = Tokenizer.from_file(path)
    for row in byte_pairs.decode_tokens(byte_pairs.encode_texts(frame(spark, texts), path), path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.tokens) // 4}I", row.tokens)) == want
        assert row.text == library.decode(want, skip_special_tokens=False)


def test_language_model_scores(spark, texts):
    docs = frame(spark, texts)
    train = [t for i, t in enumerate(texts) if i % 3]
    model = language_model.train(docs.where("doc_id % 3 <> 0"), states=2, classes=64, rounds=2)
    counts = Counter(w for t in train for w in [*words(t), None])
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = rows_by_id(language_model.score(docs, model))
    for i, t in enumerate(texts):
        tokens = [*words(t), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(x in counts for x in tokens))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[x] + 0.5) / total) for x in tokens))
        assert got[i].score < 0
    assert model.tokens == sum(counts.values())
    assert language_model.score(docs, language_model.train(docs.limit(0), 2, 64, 1)).count() == len(texts)


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(0)
    part = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1] or None)
    chain = language_model.Chain(part(3), part(3), part(3, 3), part(3, 5).T)
    kinds = np.array([1, 4, 2, 0, 3, 0])
    got = chain.log10_likelihoods(kinds, np.array([0, 4, 6]))
    for found, seen in zip(got, ([1, 4, 2, 0], [3, 0])):
        total = 0
        for path in itertools.product(range(3), repeat=len(seen)):
            p = chain.start[path[0]] * chain.emit[seen[0], path[0]]
            for t in range(1, len(seen)):
                p *= chain.move[path[t - 1], path[t]] * chain.emit[seen[t], path[t]]
            total += p
        assert found == pytest.approx(math.log10(total))


def test_language_id_on_held_out_texts(spark):
    rng = random.Random(5)
    alphabets = {"p": "aeioklm", "q": "aeiorst", "r": "абвгд"}
    langs = [*alphabets]
    texts = [invented(rng, 40, alphabets[langs[i % 3]]) for i in range(90)] + [None, "", "12 !?"]
    docs = frame(spark, texts, langs=langs)
    got = rows_by_id(language_id.identify(docs, language_id.learn_prototypes(docs.where("doc_id < 45"))))
    assert all(got[i].lang_pred == langs[i % 3] and 0 < got[i].score <= 1 for i in range(90))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (90, 91, 92))
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_text_quality_on_held_out_texts(spark):
    """Made-up spoiled texts: shouting in one passage of three."""
    rng = random.Random(6)
    fine = [invented(rng, 300) for _ in range(150)]
    spoiled = [" ".join([invented(rng, 200), invented(rng, 100).upper().replace(" ", "!! ")]) for _ in range(150)]
    texts = [t for pair in zip(fine, spoiled) for t in pair] + [None, ""]
    docs = frame(spark, texts)
    labels = docs.where("doc_id < 200").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    got = rows_by_id(text_quality.score_quality(docs, text_quality.learn_quality(docs, labels)))
    right = [(got[i].score >= 0.5) == (i % 2 == 0) for i in range(200, 300)]
    assert sum(right) >= 95 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in text_quality.score_quality(docs, text_quality.learn_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_near_vectors(spark):
    rng = np.random.default_rng(7)
    rows = [x.tolist() for x in rng.normal(size=(40, 16))]
    rows += [(np.array(rows[i % 5]) + rng.normal(0, 0.12, 16)).tolist() for i in range(40)] + [rows[0], (2 * np.array(rows[0])).tolist()]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16]
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    want = smallest_reachable(len(x), np.argwhere(linked).tolist())
    vectors = spark.createDataFrame([*enumerate(rows + bad + [[1.0, 2.0]])], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = rows_by_id(near_vectors.near_vectors(vectors), "vec_id")
    for i in range(len(rows)):
        assert tuple(got[i]) == (i, linked[i].sum(), want[i], want[i] == i)
    assert all(tuple(got[i]) == (i, 0, i, True) for i in range(len(rows), len(rows) + len(bad) + 1))
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0


def test_more_vectors_get_more_passes(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(6000, 32))
    x[3000:] += 2 * rng.normal(size=32)  # half of them lie close together
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(400, 32))
    aside -= (aside * x[::15]).sum(axis=1, keepdims=True) * x[::15]
    x = np.r_[x, 0.91 * x[::15] + math.sqrt(1 - 0.91**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)]
    vectors = spark.createDataFrame([*enumerate(x.tolist())], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = rows_by_id(near_vectors.near_vectors(vectors, passes=1, window=16), "vec_id")
    linked = np.argwhere(np.triu(x @ x.T >= 0.9, 1)).tolist()
    assert len(linked) >= 400 and sum(got[a].component_id == got[b].component_id for a, b in linked) >= 0.99 * len(linked)


def test_boilerplate_lines(spark):
    sources = [None, *"abcdefghijk"]
    texts = [f"line {i}\n\n  Shared by all \nonly here {i}" for i in range(24)] + [None, ""]
    texts[3] += "\nfew"
    texts[4] += "\nfew"
    got = rows_by_id(boilerplate.without_boilerplate(frame(spark, texts, sources), least_sites=12))
    assert (got[0].text, got[0].n_removed) == (texts[0], 0)
    for i in range(1, 24):
        assert got[i].text == texts[i].replace("  Shared by all \n", "") and got[i].n_removed == 1
    assert (got[24].text, got[24].n_lines, got[25].text) == (None, 0, "")
    got = boilerplate.without_boilerplate(frame(spark, texts, sources), least_sites=13)
    assert got.agg(F.sum("n_removed")).first()[0] == 0
