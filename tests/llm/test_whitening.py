import math

import numpy as np
import pytest

from ballotlake.llm.whitening import eigenvalues_above, fit_whitening, identity_error, leading_eigenpairs, whole_vectors

SCHEMA = "vec_id long, embedding array<double>"


def covariance(size, spectrum, seed=2):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    return basis * spectrum @ basis.T


def test_counts_of_eigenvalues():
    pick = np.random.default_rng(1)
    for size in (1, 2, 5, 30):
        a = pick.normal(size=(size, size))
        a = a + a.T
        for shift in (-3.0, -0.1, 0.0, 0.5, 4.0):
            assert eigenvalues_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert eigenvalues_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 2, 40), 1 + np.arange(40) * 1e-7, np.geomspace(1e-9, 1e6, 40), np.r_[np.zeros(35), 1, 2, 3, 4, 5.0],
])
def test_leading_pairs(spectrum):
    matrix = covariance(40, spectrum)
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 8)
    expected = [v for v in sorted(spectrum, reverse=True)[:8] if v > 0]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-13 * max(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-9)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-12 * max(spectrum))


def test_equal_eigenvalues():
    values, vectors = leading_eigenpairs(np.diag([2.0, 2.0, 2.0, 1.0, 1.0]), 5)
    assert np.allclose(values, [2, 2, 2, 1, 1]) and np.allclose(vectors @ vectors.T, np.eye(5))


def test_whitened_vectors(spark):
    pick = np.random.default_rng(7)
    data = pick.normal(size=(3000, 12)) @ pick.normal(size=(12, 12)) + 1e5
    odd = [(-1, None), (-2, [1.0, None] * 6), (-3, [math.nan] * 12), (-4, [math.inf] * 12), (-5, []), (-6, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5, data[5].tolist()), (None, data[6].tolist())]
    df = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "'x' AS component", "1 AS cell").repartition(7)
    vectors = whole_vectors(df)
    model = fit_whitening(vectors, 5)
    used = np.array([v for _, v in rows])
    assert model.moments.n == 3002 and np.allclose(model.moments.covariance, np.cov(used.T, bias=True), rtol=1e-9, atol=1e-9)
    values, basis = np.linalg.eigh(np.cov(used.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:5]) and np.allclose(model.explained, values[::-1][:5] / values.sum())
    whitened = model.transform(vectors)
    assert identity_error(whitened) < 1e-9
    got = whitened.collect()
    assert len(got) == 3002 and [r["vec_id"] for r in got].count(5) == 2
    expected = np.abs((used - used.mean(0)) @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    for row in got:
        if row["vec_id"] is not None:
            assert np.allclose(np.abs(row["whitened"]), expected[row["vec_id"]], atol=1e-7)


def test_vectors_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [3.0, 4.0])] * 4, [(1, None)]):
        vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
        model = fit_whitening(vectors)
        whitened = model.transform(vectors)
        assert len(model.variances) == 0 and identity_error(whitened) == 0
        assert [len(r["whitened"]) for r in whitened.collect()] == [0] * len([r for r in rows if r[1]])
