"""The manifest against a Merkle tree in plain Python, on records made up here."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logroute.llm import manifest

SCHEMA = "doc_id BIGINT, lang STRING, text STRING, id STRING, slot INT, tree INT"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """The root, and for each leaf the digests left and right of its path."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(spans):
            run = i - i % 8
            for leaf in below:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        spans = [sum(spans[i : i + 8], []) for i in range(0, len(spans), 8)]
    return nodes[0], paths


def expected(rows, received):
    trees = defaultdict(list)
    for doc_id, lang, text, *_ in rows:
        first = -(2**63) if doc_id is None else doc_id
        trees["" if lang is None else "=" + lang].append((first, record(doc_id, text), doc_id, record(doc_id, received(text))))
    names = sorted(trees, key=str.encode)
    grown = {name: tree([leaf for _, leaf, _, _ in sorted(trees[name], key=lambda r: r[:2])]) for name in names}
    root, above = tree([grown[name][0] for name in names])
    found = []
    for name, further in zip(names, above):
        subroot, paths = grown[name]
        for (_, leaf, doc_id, shown), path in zip(sorted(trees[name], key=lambda r: r[:2]), paths):
            for left, right in path + further:
                shown = digest(left + shown + right)
            proof = digest("".join(left + right for left, right in path + further))
            found.append((str(doc_id), leaf, subroot, root, proof, shown, shown == root))
    return sorted(found)


def audited(spark, rows, received="text"):
    frame = spark.createDataFrame(rows, SCHEMA)
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    frame = frame.withColumn("leaf", leaf).withColumn("received", manifest.leaf_digest(F.col("doc_id"), F.expr(received)))
    found = manifest.audit(frame).withColumn("path", manifest.proof_digest(F.col("path")))
    return sorted((str(r[0]), *r[1:]) for r in found.collect())


def rows_of(ids, langs=("a",)):
    return [(i, langs[n % len(langs)], f"Text {i}", "x", 1, 1) for n, i in enumerate(ids)]


@pytest.mark.parametrize("count", [0, 1, 2, 8, 9])
def test_small_trees(spark, count):
    rows = rows_of(range(count))
    assert audited(spark, rows) == (expected(rows, lambda t: t) if rows else [])


def test_far_apart_null_and_repeated_ids(spark):
    rng = random.Random(2)
    ids = [*range(-70, 90), *(rng.randrange(-(2**62), 2**62) for _ in range(60)), 2**63 - 1, None]
    rows = rows_of(ids, ("en", "é", None, "", "z"))
    rows += rows[:30] + [(5, "en", f"Other {i}", "x", 1, 1) for i in range(50)] + [(7, "en", None, None, None, None)] * 3
    lowered = audited(spark, rows, "lower(text)")
    assert lowered == expected(rows, lambda t: None if t is None else t.lower())
    assert {r[-1] for r in lowered} == {True, False}
