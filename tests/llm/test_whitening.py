"""Whitening against a full eigenvalue decomposition, and sliced spectra with equal eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from formcast.llm.whitening import count_above, leading_components, tridiagonal, whitened

VECTORS = "vec_id bigint, vector array<bigint>"


def matrix_with(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 2, 1], [3], [4, 4], [7, 3, 0, 0], [1e6, 1, 1e-6, 1e-7], [5, 5 - 1e-9, 1, 1],
                                    list(range(1, 65)), [0, 0, 0]])
def test_leading_components(values):
    matrix = matrix_with(values)
    found, vectors = leading_components(matrix, 4)
    expected = [v for v in sorted(values, reverse=True)[:4] if v > 0]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, *values))


def test_counts_of_eigenvalues():
    form = tridiagonal(matrix_with([1, 2, 3, 4, 5, 5]))
    assert [count_above(form, shift) for shift in (0, 1.5, 3.5, 4.9, 5.1)] == [6, 5, 3, 2, 0]


def test_against_a_full_decomposition(spark):
    pick = np.random.default_rng(5)
    x = (pick.standard_normal((700, 12)) * np.arange(1, 13) * 40).astype(int) + 100_000
    rows = [(k, [int(v) for v in row]) for k, row in enumerate(x)]
    odd = [(900, None), (901, [1, None] * 6), (902, [1, 2]), (903, [])]
    frame = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "1 as n", "2 as component")
    got = {(r.vec_id, r.component): r for r in whitened(frame, 5).collect()}
    assert len(got) == 700 * 5

    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(1, 6):
        expected = (x - x.mean(axis=0)) @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([got[k, c].whitened for k in range(700)])
        assert np.allclose(found, expected * np.sign(found @ expected), atol=1e-9)
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    total = [sum(int(v) for v in x[:, j]) for j in range(12)]
    for k in (0, 17, 699):
        assert got[k, 1].deviation == sum((700 * int(x[k, j]) - total[j]) ** 2 for j in range(12))
        assert got[k, 1].n == 700 and got[k, 1].identity_error < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, [4, 5])], [(1, [4, 5])] * 3, [(1, None)], [(1, [])]):
        assert whitened(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_deviation_beyond_a_bigint_is_null(spark):
    rows = [(1, [2 ** 30, 0]), (2, [-2 ** 30, 1]), (3, [0, 0])]
    got = {r.vec_id: r.deviation for r in whitened(spark.createDataFrame(rows, VECTORS), 1).collect()}
    assert got == {1: None, 2: None, 3: 1}
