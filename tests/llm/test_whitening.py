"""Whitened coordinates against numpy's own eigenvectors."""

import math

import numpy as np
import pytest

from basketlake.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("matrix", [
    np.eye(8) * 3, np.ones((5, 5)), np.diag([5.0, 5, 5, 1, 0]), np.array([[2.0]]), np.zeros((3, 3)),
    np.kron(np.eye(3), np.array([[2.0, 1], [1, 3]])), np.cov(np.random.default_rng(1).standard_normal((64, 300)))])
def test_components_are_eigenvectors(matrix):
    values, found = leading_components(matrix, 4)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    assert np.allclose(values, expected[:len(values)], rtol=1e-12, atol=1e-12) and np.allclose(expected[len(values):], 0, atol=1e-12)
    assert np.allclose(found @ matrix, values[:, None] * found, atol=1e-11)
    assert np.allclose(found @ found.T, np.eye(len(values)), atol=1e-12)


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((60, 6)) * [1, 5, 2, 3, 0.1, 1]).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:1] * 40)]
    odd = [(200, None, "x"), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (202, [math.nan] * 6, "x"), (203, [math.inf] * 6, "x"),
           (204, [1.0, 2.0], "x"), (205, [], "x"), (None, vectors[3], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, steps string")
    found = whiten(table, 3).collect()
    assert len(found) == 3 * 101 and {r.n for r in found} == {60}
    steps = np.floor(256 * np.array(vectors, np.float64))
    mean, covariance = steps.mean(axis=0), np.cov(steps.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for component in (1, 2, 3):
        expected = (steps - mean) @ axes[:, -component] / math.sqrt(values[-component])
        own = {r.vec_id: r for r in found if r.component == component}
        got = np.array([own[i].whitened for i in range(60)])
        assert np.allclose(got, expected) or np.allclose(-got, expected)
        assert own[0].whitened == own[99].whitened and own[None].whitened == own[3].whitened
        assert math.isclose(own[7].explained, values[-component] / values.sum())
        assert own[7].deviation == sum(int(60 * a - b) ** 2 for a, b in zip(steps[7], steps.sum(axis=0), strict=True))
    assert max(r.identity_error for r in found) < 1e-9


def test_tables_without_a_component(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []
