"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from latewatch.llm.whitening import eigenvalues_above, fit_whitening, leading_eigenpairs, usable_vectors, whiten, whitening_error


def with_eigenvalues(values, seed=0):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = turned * np.array(values, float) @ turned.T
    return (matrix + matrix.T) / 2


def test_pivots_count_eigenvalues():
    for seed in range(30):
        drawn = np.random.default_rng(seed).standard_normal((12, 12))
        matrix = drawn + drawn.T
        values = np.linalg.eigvalsh(matrix)
        for shift in (*np.random.default_rng(seed).uniform(-8, 8, 5), values[3] + 1e-9, values[3] - 1e-9):
            assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [
    [9, 7, 4, 3, 2.5, 1, 0.5, 0.1, 0.01],
    [5, 5 - 1e-7, 5 - 2e-7, 1, 0.3],  # close together
    [4, 4, 4, 2, 2, 1],  # repeated
    [3, 1, 0, 0, 0],  # two directions only
    [0, 0, 0],
])
def test_leading_eigenpairs(values):
    matrix = with_eigenvalues(values)
    found, vectors = leading_eigenpairs(matrix, 4)
    expected = [value for value in values[:4] if value > 0]
    assert np.allclose(found, expected, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)


def test_whitened_vectors(spark):
    drawn = np.random.default_rng(3)
    rows = np.floor(drawn.standard_normal((400, 6)) @ drawn.standard_normal((6, 6)) * 500).astype(int) + 100_000
    odd = [(1000, None), (1001, []), (1002, [1, 2]), (1003, [None, 1, 1, 1, 1, 1]), (None, rows[0].tolist()), (7, rows[7].tolist())]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)] + odd, "vec_id long, vector array<long>")
    vectors = usable_vectors(table)
    model = fit_whitening(vectors, 4)
    used = np.vstack([rows, rows[0], rows[7]])
    assert (model.count, model.sums) == (402, tuple(used.sum(axis=0)))

    values, axes = np.linalg.eigh(np.cov(used.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4])
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert whitening_error(vectors, model) < 1e-9

    found = {row["id"]: row for row in whiten(vectors, model).collect()}
    assert len(found) == 401 and None in found
    expected = (rows[5] - used.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found[5]["whitened"]), np.abs(expected))
    assert found[5]["deviation"] == sum((402 * int(x) - int(s)) ** 2 for x, s in zip(rows[5], used.sum(axis=0)))


def test_deviations_beyond_64_bits(spark):
    rows = [[2**31 - 1, 5], [-(2**31) + 1, 7], [2**31 - 1, -9]]
    vectors = usable_vectors(spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "vec_id long, vector array<long>"))
    found = {row["id"]: int(row["deviation"]) for row in whiten(vectors, fit_whitening(vectors)).collect()}
    sums = [sum(column) for column in zip(*rows)]
    assert found == {i: sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for i, row in enumerate(rows)}


def test_nothing_to_whiten(spark):
    for rows, count in ([], 0), ([(1, None)], 0), ([(1, [4, 4]), (2, [4, 4])], 2):
        vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
        model = fit_whitening(vectors)
        assert (model.count, len(model.variances), whitening_error(vectors, model)) == (count, 0, 0.0)
        assert [row["whitened"] for row in whiten(vectors, model).collect()] == [[]] * count
