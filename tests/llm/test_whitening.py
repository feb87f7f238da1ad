"""Whitening against numpy's eigenvalues and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vantage.llm import whitening as W

ROWS = "vec_id long, embedding array<float>, label int, n long, steps string"


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (9, 9), (12, 5), (40, 40)])
def test_components_equal_eigenvectors(size, rank):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(200, rank)) @ (rng.normal(size=(rank, size)) * np.logspace(0, -3, size))
    matrix = points.T @ points
    values, vectors = W.principal_components(matrix)
    want, directions = np.linalg.eigh(matrix)
    assert len(values) == rank
    assert np.allclose(values, want[::-1][:rank], rtol=1e-9, atol=1e-12 * want[-1])
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :rank]).sum(axis=0)), 1, atol=1e-9)


def test_the_factor_reproduces_its_matrix():
    half = np.random.default_rng(1).normal(size=(8, 5))
    factor = W.pivoted_cholesky(half @ half.T)
    assert factor.shape == (8, 5) and np.allclose(factor @ factor.T, half @ half.T)
    assert W.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_rows_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    odd = [None, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [], [1.0, 2.0]]
    rows = [(i, v, None, 1, "x") for i, v in enumerate(vectors + vectors[:9] * 3 + odd)] + [(None, vectors[0], 1, 1, "x")]
    got = W.whiten(spark.createDataFrame(rows, ROWS)).collect()

    steps = [[math.floor(256 * c) for c in v] for v in vectors]
    distinct = [list(v) for v in {tuple(v) for v in steps}]
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array(distinct) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * (60 + 27 + 1)
    for r in got:
        v = steps[0 if r.vec_id is None else r.vec_id if r.vec_id < 60 else (r.vec_id - 60) % 9]
        assert r.n == n and r.deviation == sum((n * x - s) ** 2 for x, s in zip(v, sums))
        value, direction = values[-r.component], directions[:, -r.component]
        assert abs(r.whitened) == pytest.approx(abs((np.array(v) - np.array(sums) / n) @ direction / value**0.5), abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9


def test_nothing_to_whiten_gives_no_rows(spark):
    same = spark.createDataFrame([(i, [0.5, 1.0], 1, 1, "x") for i in range(3)], ROWS)
    assert W.whiten(same).count() == 0
    assert W.whiten(same.where("false")).count() == 0


def test_a_deviation_beyond_63_bits_is_null(spark):
    rows = [(i, [float(i) * 2**30, 0.0], 1, 1, "x") for i in range(4)]
    assert {r.deviation for r in W.whiten(spark.createDataFrame(rows, ROWS)).collect()} == {None}
