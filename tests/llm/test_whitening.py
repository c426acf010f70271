"""Whitened components against a dense eigendecomposition of the covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cinelake.llm import whitening


def dense(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1], vectors[:, ::-1]


def table(spark, rows: np.ndarray):
    return spark.createDataFrame([(i, [float(c) for c in r]) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")


@pytest.mark.parametrize("dimensions", [5, 50])
def test_coordinates_equal_those_of_a_dense_solver(spark, dimensions):
    draw = np.random.default_rng(dimensions)
    rows = draw.standard_normal((400, dimensions)) * np.linspace(1, 0.5, dimensions)
    vectors = whitening.whole_vectors(table(spark, rows))
    found = whitening.leading_components(vectors, 4)
    x = np.floor(1024 * rows) + 100_000
    values, basis = dense(x)
    assert found.residual < 1e-12
    got = {(r.vec_id, r.component): r for r in whitening.whitened(vectors, found).collect()}
    assert len(got) == 400 * 4
    for c in range(4):
        want = (x - x.mean(0)) @ basis[:, c] / math.sqrt(values[c])
        have = np.array([got[i, c + 1].whitened for i in range(400)])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-8
        assert abs(got[0, c + 1].explained / (values[c] / values.sum()) - 1) < 1e-10
    whole = x.astype(int).tolist()
    sums = [sum(column) for column in zip(*whole)]
    for i in (0, 17, 399):
        assert got[i, 1].deviation == sum((400 * a - s) ** 2 for a, s in zip(whole[i], sums))
    assert got[0, 1].identity_error < 1e-9 and got[0, 1].n == 400


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, []), (7, [1.0]), (8, [2.0, 2.0]), (None, [3.0, 2.0])]
    vectors = whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = whitening.whitened(vectors, whitening.leading_components(vectors)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == [(0, 1, 3), (1, 1, 3), (8, 1, 3)]
    assert np.allclose(sorted(r.whitened for r in found), [-math.sqrt(1.5), 0, math.sqrt(1.5)])


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    vectors = whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert whitening.whitened(vectors, whitening.leading_components(vectors)).collect() == []


def test_deviations_beyond_a_long_are_null():
    x = np.array([[0, 0], [10**12, 1]])
    assert whitening.deviations(x, 10**6, [5, 5]) == [2 * 5**2, None]
