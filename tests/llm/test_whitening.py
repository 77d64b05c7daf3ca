"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from seqledger.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


def _vectors(rows: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    return (rng.normal(size=(rows, width)) @ rng.normal(size=(width, width))).astype(np.float32)


def test_equals_dense_eigenvectors(spark):
    vectors = _vectors(300, 6)
    vectors[250:] = vectors[0]
    odd = [None, [], [float("nan")] * 6, [1.0] * 5 + [None], [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = whiten(spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(4), components=4).toPandas()
    assert len(found) == 301 * 4 and set(found.vec_id) == set(range(300))

    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions / np.sqrt(variances)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    for i, part in found.drop_duplicates(["vec_id", "component"]).groupby("component"):
        part = part.sort_values("vec_id")
        own, other = part.whitened.to_numpy(), expected[:, i - 1]
        assert np.allclose(own * np.sign(own[0] * other[0]), other, atol=1e-8)
        assert np.allclose(part.explained, variances[i - 1] / variances.sum())
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_axes_without_variance(spark):
    vectors = [[float(i), 2.0 * i, 1.0] for i in range(9)]
    found = whiten(spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], SCHEMA)).toPandas()
    assert len(found) == 27
    assert found[found.component == 1].whitened.notna().all() and found[found.component > 1].whitened.isna().all()
    assert found[found.component == 1].explained.iloc[0] == pytest.approx(1)


def test_equal_vectors_and_no_vectors(spark):
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], 1) for i in range(3)], SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in same)
    assert whiten(spark.createDataFrame([(1, None, 1)], SCHEMA)).isEmpty()


def test_factor_keeps_small_eigenvalues():
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    wanted = np.array([1e6, 1.0, 1e-2, 1e-3, 1e-5])
    factor = pivoted_cholesky(basis * wanted @ basis.T)
    columns = orthogonal_columns(factor)
    assert np.sort((columns**2).sum(axis=0))[::-1] == pytest.approx(wanted, rel=1e-3)
