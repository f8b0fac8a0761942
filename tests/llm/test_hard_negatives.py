"""Hard negatives against scoring every pair of small made-up vectors."""

import numpy as np
import pytest

from fleetlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def brute(rows, every, positives, negatives, window):
    rows = {(i, label, tuple(int(np.floor(256 * float(np.float32(x)))) for x in v)) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    size = max((len(v) for _, _, v in rows), default=0)
    ids, labels = [r[0] for r in rows], [r[1] for r in rows]
    full = [np.array(v + (0,) * (size - len(v)), dtype=np.int64) for _, _, v in rows]
    found = set()
    for a, vector in enumerate(full):
        if ids[a] % every:
            continue
        scored = sorted((-int(v @ vector), ids[i], labels[i] == labels[a]) for i, v in enumerate(full) if i != a)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            inside = [s for s in scored if not s[2] and window[0] * -score <= 100 * -s[0] <= window[1] * -score]
            for rank, (low, negative, _) in enumerate(inside[:negatives], 1):
                found.add((ids[a], positive, rank, negative, -score, -low))
    return found


@pytest.mark.parametrize("tree", [4, 1024])
def test_equals_scoring_every_pair(spark, monkeypatch, tree):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "TREES_AT_ONCE", 2)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.6 * rng.normal(size=12)).tolist(), int(rng.integers(3)), "own") for i in range(400)]
    # Ties, copies, short and empty vectors, and rows that take no part.
    rows += [(400 + i, rows[0][1], i % 3, None) for i in range(30)]
    rows += [(500, [1.0, 2.0], 1, None), (501, [], 1, None), (510, [0.0] * 12, 2, None)]
    rows += [(520, None, 1, None), (521, rows[0][1], None, None), (530, [float("nan")] * 12, 1, None)]
    rows += [(531, [None] * 12, 1, None), (None, rows[0][1], 1, None), (540, [float("inf")] * 12, 1, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    mined = [tuple(r) for r in hard_negatives.mine_hard_negatives(frame, anchor_every=10, positives=3, negatives=4).collect()]
    want = brute(rows, 10, 3, 4, (30, 90))
    assert len(mined) == len(want) > 300 and set(mined) == want


def test_bounds_follow_the_tree():
    rows = np.array([[3.0, 0], [4, 0], [4, 1], [-5, 0]])
    order, depths, edges = hard_negatives.span(rows)
    assert sorted(zip(order, depths, edges)) == [(0, 1, 3), (1, 2, 1), (2, 3, 1), (3, 1, 5)]


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
