"""Mined negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import hard_negatives


def _brute(ids, labels, x, anchors):
    out = []
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and ids[j] != ids[a]][:5]:
            inside = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(inside[:3])]
    return sorted(tuple(int(v) for v in row) for row in out)


@pytest.fixture()
def small_cells(monkeypatch):
    """Many leaves, cells and blocks for few rows."""
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)


def test_matches_all_pairs_with_copies_and_ties(spark, small_cells):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * 60
    x = (centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * 12).astype(int)
    x[100:300] = x[100]  # a third of the rows are equal
    x[300:320] = 0
    labels = rng.integers(0, 4, 600)
    labels[599] = 9  # no other row has this label
    ids = rng.permutation(600)
    rows = spark.createDataFrame([(int(i), int(l), v) for i, l, v in zip(ids, labels, x.tolist())], "id long, label int, vector array<int>")
    got = hard_negatives.mine(rows.repartition(5), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _brute(ids, labels, x, np.flatnonzero(ids % 10 == 0))


def test_tree_opens_few_leaves_for_near_rows():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(40, 4)) * 1000, 50, axis=0) + rng.normal(size=(2000, 4))
    tree = hard_negatives.Tree.grow(x, 40)
    assert tree.leaves >= 20
    shape = (len(tree.nodes), hard_negatives.WAYS + 1, hard_negatives.WAYS)
    tree.near, tree.far = np.full(shape, np.inf), np.full(shape, -np.inf)
    for node, _, distances, side in tree.descend(x):
        for s in np.unique(side):
            tree.near[node, : distances.shape[1], s] = distances[side == s].min(0)
            tree.far[node, : distances.shape[1], s] = distances[side == s].max(0)
    scores = x[:1] @ x.T
    low, high = np.sort(scores[0])[-3:-2], np.sort(scores[0])[-1:]
    opened = [leaf for leaf, _ in tree.reached(x[:1], low, high)]
    within = np.flatnonzero((scores[0] >= low) & (scores[0] <= high))
    assert set(tree.leaf(x[within])) <= set(opened) and len(opened) < tree.leaves / 2


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [3, 1]), (1, 1, [3, 0]), (2, 2, [2, 0]), (2, 2, [2, 0]), (None, 2, [2, 0]), (4, None, [2, 0]), (5, 2, None), (6, 2, [2]), (0, 2, [2, 1])]
    rows = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<int>, cell string")
    got = hard_negatives.mine(rows, F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 9, 6), (0, 1, 2, 2, 9, 6)]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, label int, vector array<int>")
    assert hard_negatives.mine(rows, F.col("id") == 0).count() == 0
