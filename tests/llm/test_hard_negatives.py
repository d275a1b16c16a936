"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import hard_negatives as mining

VECTORS = "vec_id long, label int, embedding array<double>, row string, leaf string"


def brute_force(rows, anchor_every):
    good = {(i, label, tuple(int(np.floor(256 * c)) for c in v)) for i, label, v in rows if None not in (i, label, v) and v and all(c is not None and np.isfinite(c) for c in v)}
    good = sorted(good)
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2], strict=True))
    found = []
    for anchor in good:
        if anchor[0] % anchor_every:
            continue
        ranked = sorted((-score(anchor, other), other[0], other[1]) for other in good if other is not anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == anchor[1]][:5]:
            fit = [r for r in ranked if r[2] != anchor[1] and 80 * -minus <= 100 * -r[0] <= 100 * -minus][:5]
            found += [(anchor[0], positive, n, r[1], -minus, -r[0]) for n, r in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, anchor_every):
    vectors = spark.createDataFrame([(*r, "clashing", "names") for r in rows], VECTORS).select("vec_id", "label", "embedding", "row", "leaf")
    return sorted(tuple(r) for r in mining.mine_negatives(vectors, F.col("vec_id") % anchor_every == 0).collect())


def clusters(n, n_clusters, noise, seed=0):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(n_clusters, 8))
    return [(i, i % 3, (centres[i % n_clusters] + noise * random.normal(size=8)).tolist()) for i in range(n)]


@pytest.mark.parametrize("n_clusters,noise", [(1, 1.0), (12, 0.1)], ids=["even", "clustered"])
def test_all_pairs(spark, n_clusters, noise):
    rows = [(i, label, v) for (label, v), i in zip([r[1:] for r in clusters(400, n_clusters, noise)], range(400), strict=True)]
    want = brute_force(rows, 20)
    assert want and mined(spark, rows, 20) == want


def test_ties_repeats_and_odd_rows(spark):
    rows = [(i, i % 2, [1.0, 0.5]) for i in range(300)] + [(i, 0, [0.9, 0.5]) for i in range(300, 310)]
    rows += rows[:50] + [(5, 1, [0.95, 0.5])]
    rows += [(None, 1, [1.0, 1.0]), (900, None, [1.0, 1.0]), (901, 1, None), (902, 1, [None, 1.0]), (903, 1, [float("nan"), 1.0]), (904, 1, []), (905, 1, [0.0, 0.0]), (100000, 7, [-1.0, 0.0])]
    assert mined(spark, rows, 50) == brute_force(rows, 50)
    assert mined(spark, [], 1) == []
    assert mined(spark, [(0, 1, [1.0])], 1) == []


def test_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 20)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 3)
    rows = clusters(300, 5, 0.3)
    assert mined(spark, rows, 10) == brute_force(rows, 10)


def test_leaves_outside_the_window_are_left_out():
    x = np.floor(256 * np.array([r[2] for r in clusters(2000, 10, 0.05)]))
    tree = mining.Tree(x, len(x), float((x**2).sum(axis=1).max()))
    leaf, seen = tree.place(x)
    tree.set_ranges({int(n): (np.min([s for s, k in zip(seen, leaf) if k == n], axis=0), np.max([s for s, k in zip(seen, leaf) if k == n], axis=0)) for n in set(leaf)})
    scores = x[:50] @ x.T
    highest = np.sort(scores, axis=1)[:, -2]
    opened = tree.leaves(x[:50], 0.95 * highest, highest)
    for row, leaves, low, high in zip(scores, opened, 0.95 * highest, highest, strict=True):
        assert set(leaf[(row >= low) & (row <= high)]) <= set(leaves)
    assert np.mean([len(leaves) for leaves in opened]) < 0.6 * len(set(leaf))
