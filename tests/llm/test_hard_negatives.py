"""Hard negatives against scoring every pair in plain Python, on vectors made up here."""

import math

import numpy as np
from pyspark.sql import functions as F

from logroute.llm.hard_negatives import _encoded, _unpacked, hard_negatives, intervals

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>, score STRING, row INT"


def expected(rows, is_anchor, least_percent=80):
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id, label, tuple(np.float32(vector))] = [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for (vec_id, label, _), vector in usable.items():
        if not is_anchor(vec_id):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, lab) for (i, lab, _), v in usable.items() if i != vec_id]
        scored = [(-s, i, lab) for s, i, lab in sorted(scored)]
        for ps, pid, _ in [r for r in scored if r[2] == label][:5]:
            negatives = [r for r in scored if r[2] != label and least_percent * ps <= 100 * r[0] <= 100 * ps][:5]
            found += [(vec_id, pid, k, nid, ps, ns) for k, (ns, nid, _) in enumerate(negatives, 1)]
    return sorted(found)


def test_same_negatives_as_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 70))
    rows = []
    for i in range(600):
        vector = centres[i % 5] + rng.normal(size=70) * 0.6
        rows.append((i - 100, int(rng.integers(4)) if i % 3 else i % 5, (vector / 9).tolist(), "x", 1))
    rows += [(1000 + i, i % 3, rows[0][2], "x", 1) for i in range(40)]  # one vector under many ids and labels
    rows += rows[:20]
    odd = [[0.0] * 70, [math.nan] + [0.1] * 69, [math.inf] + [0.1] * 69, [None] + [0.1] * 69, None, [], [0.3] * 5]
    rows += [(2000 + i, 1, v, None, None) for i, v in enumerate(odd)]
    rows += [(None, 1, rows[0][2], "x", 1), (3000, None, rows[0][2], "x", 1)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 500
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_or_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    some = spark.createDataFrame([(1, 1, [0.5, 0.5], "x", 1)], SCHEMA)
    assert hard_negatives(some, F.lit(False)).collect() == []
    assert hard_negatives(some, F.lit(True)).collect() == []


def test_intervals_hold_every_score_and_are_narrow():
    import pandas as pd

    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"vec_id": range(500), "embedding": list(rng.normal(size=(500, 100)))})
    coded = next(_encoded(100)(iter([rows])))
    vectors = _unpacked(coded["vector"], np.int32)
    least, most = intervals(vectors[:50], _unpacked(coded["code"], np.uint64), coded["along"].to_numpy(), coded["beside"].to_numpy())
    scores = vectors[:50].astype(np.int64) @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    length = np.linalg.norm(vectors, axis=1)
    assert ((most - least) / (length[:50, None] * length)).mean() < 1.4
