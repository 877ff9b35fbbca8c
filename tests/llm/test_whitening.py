"""Whitening against a direct computation with exact fractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import vectors, whitening


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, row string, vector array<bigint>")


def test_whitened_vectors_are_uncorrelated_far_from_zero(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 20).astype(int) + 3_000_000
    rows = _table(spark, [(k, "x", v) for k, v in enumerate(x.tolist())]).repartition(7)
    model = whitening.fit(rows)
    got = {r["row"].vec_id: r for r in whitening.whiten(rows, model, ["vec_id", "row"]).collect()}
    white = np.array([got[k].whitened for k in range(400)])
    assert np.allclose(white.T @ white / 400, np.eye(6), atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.variances, np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1])
    sums = x.sum(0)
    assert [got[k].deviation for k in range(400)] == [int(((400 * v - sums) ** 2).sum()) for v in x]


def test_covariance_is_exact_for_large_numbers():
    x = np.array([[1, 2**22], [0, 2**22 - 1], [5, 3]], np.int64)
    want = [[14 / 3 * 1.0, 0], [0, 0]]
    got = whitening.covariance(3, 2, [int(v) for v in whitening._squares(x)])
    a, b = [1, 0, 5], [2**22, 2**22 - 1, 3]
    cross = (3 * sum(i * j for i, j in zip(a, b)) - sum(a) * sum(b)) / 9
    assert got[0, 0] == want[0][0] and got[0, 1] == got[1, 0] == cross


def test_flat_directions_other_lengths_and_nulls_are_left_out(spark):
    rows = [(k, None, [k, 2 * k, 7]) for k in range(10)] * 2 + [(20, None, None), (21, None, [1, 2]), (22, None, [])]
    model = whitening.fit(_table(spark, rows))
    assert model.n == 20 and len(model.variances) == 1
    assert whitening.whiten(_table(spark, rows), model, ["vec_id"]).count() == 20


def test_no_vectors_and_equal_vectors(spark):
    empty = _table(spark, [])
    assert whitening.fit(empty) is None and whitening.whiten(empty, None, ["vec_id"]).count() == 0
    equal = _table(spark, [(1, None, [4, 4])] * 3)
    assert [len(r.whitened) for r in whitening.whiten(equal, whitening.fit(equal), ["vec_id"]).collect()] == [0, 0, 0]


def test_deviation_beyond_a_long_is_null(spark):
    rows = _table(spark, [(0, None, [0]), (1, None, [2**31])] * 2)
    assert {r.deviation for r in whitening.whiten(rows, whitening.fit(rows), ["vec_id"]).collect()} == {None}


def test_finite_vectors_on_the_grid(spark):
    inf, nan = float("inf"), float("nan")
    rows = spark.createDataFrame([([0.5, -0.01],), ([nan, 1.0],), ([inf, 1.0],), ([None, 1.0],), (None,), ([1e30, 0.0],)], "v array<float>")
    got = rows.where(vectors.finite(F.col("v"))).select(vectors.on_grid(F.col("v"), 64, 100).alias("x")).collect()
    assert [r.x for r in got] == [[132, 99]]
