"""Whitening against numpy's eigenvectors."""

import numpy as np
import pytest

from nextblock.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"  # the last column clashes with the result's


def whitened(spark, vectors):
    rows = whiten(spark.createDataFrame([(i, None if v is None else [None if e is None else float(e) for e in v], "x")
                                         for i, v in enumerate(vectors)], SCHEMA)).collect()
    return sorted(rows, key=lambda r: (r.vec_id, r.component))


@pytest.mark.parametrize("rank", [1, 3, 8])
def test_factor_gives_eigenvalues_of_singular_matrices(rank):
    b = np.random.default_rng(rank).normal(size=(8, rank)) * 10.0 ** -np.arange(rank)
    factor = pivoted_cholesky(b @ b.T)
    rotated = orthogonal_columns(factor)
    assert factor.shape == (8, rank) and np.allclose(factor @ factor.T, b @ b.T, atol=1e-14)
    assert np.allclose(np.sort((rotated**2).sum(0))[::-1], np.linalg.svd(b, compute_uv=False) ** 2, rtol=1e-9)


def test_components_equal_those_of_a_plain_version(spark):
    draw = np.random.default_rng(5)
    made_up = (draw.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 3000).astype(np.float32)  # far from zero
    vectors = [*made_up, *[made_up[0]] * 200, None, [1, None, 1, 1, 1, 1], [float("nan")] * 6, [float("inf")] * 6, [1, 2], []]
    x = np.floor(256 * np.array(vectors[:500], float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    variances, components = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    variances, components = variances[::-1], components[:, ::-1]
    got = whitened(spark, vectors)
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(500) for c in (1, 2, 3, 4)]
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert [r.deviation for r in got[::4]] == ((n * x - sums) ** 2).sum(1).tolist()
    values = np.array([r.whitened for r in got]).reshape(-1, 4)
    want = (x - sums / n) @ components[:, :4] / np.sqrt(variances[:4])
    assert np.allclose(values * np.sign((values * want).sum(0)), want, atol=1e-8)
    assert np.allclose([r.explained for r in got[:4]], variances[:4] / variances.sum(), rtol=1e-9)


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[1, 2], [1, 2]], 0), ([[1, 2], [2, 4], [3, 6]], 3), ([[]], 0)])
def test_directions_without_variance_are_no_components(spark, vectors, rows):
    assert len(whitened(spark, vectors)) == rows
