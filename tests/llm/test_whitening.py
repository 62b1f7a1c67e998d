"""Exact eigenvalues and whitened embeddings."""

from fractions import Fraction

import numpy as np
import pytest

from fishwork.llm.whitening import (
    characteristic_polynomial,
    deviations,
    largest_roots,
    null_vectors,
    polynomials_modulo,
    scatter,
    whiten,
)


def determinant(matrix):
    rows, result = [[Fraction(int(c)) for c in row] for row in matrix], Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        rows[k], rows[pivot] = rows[pivot], rows[k]
        result *= rows[k][k] * (-1 if pivot != k else 1)
        for i in range(k + 1, len(rows)):
            factor = rows[i][k] / rows[k][k]
            rows[i] = [a - factor * b for a, b in zip(rows[i], rows[k])]
    return result


def value(polynomial, x):
    return sum(c * x**i for i, c in enumerate(polynomial))


def expand(roots):
    polynomial = [1]
    for root in roots:
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    return polynomial


def test_polynomial_equals_determinants(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-(10**6), 10**6, (20, 7)).astype(object)
    matrix = x.T @ x
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial[-1] == 1
    for point in (0, 1, -5, 10**14 + 3):
        assert value(polynomial, point) == determinant(point * np.eye(7, dtype=int).astype(object) - matrix)


def test_polynomials_modulo_small_primes_need_pivots():
    rng = np.random.default_rng(4)
    for _ in range(50):
        matrix, prime = rng.integers(0, 3, (5, 5)).astype(object), 3
        found = polynomials_modulo(matrix, np.array([prime]))[0].tolist()
        for point in range(3):
            assert (value(found, point) - int(determinant(point * np.eye(5, dtype=int).astype(object) - matrix))) % prime == 0


def test_repeated_roots_have_components_at_right_angles():
    # Four times the diagonal, turned by a rotation with whole numbers.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag(np.array([9, 4, 4, 0], object)) @ turn
    roots, bits = largest_roots(expand([36, 16, 16, 0]), 4)
    assert [root / (1 << bits) for root in roots] == [36, 16, 16]
    vectors = null_vectors(matrix, roots, bits)
    assert vectors @ vectors.T == pytest.approx(np.eye(3), abs=1e-15)
    assert matrix.astype(float) @ vectors.T == pytest.approx(vectors.T * [36, 16, 16], abs=1e-13)


def test_sums_of_large_numbers_are_exact():
    x = np.array([[1 << 61, -3], [5, (1 << 40) + 1], [0, 7]])
    exact = np.column_stack((np.ones(3, int), x)).astype(object)
    assert (scatter(x) == exact.T @ exact).all()
    small, sums = np.array([[3, -4], [100, 7]]), np.array([10**15 + 1, -(10**13)], object)
    for rows in (small, small * (1 << 30)):
        assert deviations(rows, 10**11, sums) == ((10**11 * rows.astype(object) - sums) ** 2).sum(axis=1).tolist()


def test_whitened_values_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = [(i, vector, 0.5) for i, vector in enumerate([*good, *odd, good[0]])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double"), components=4).toPandas()
    assert len(found) == 301 * 4 and set(found["n"]) == {301}
    x = np.floor(1024 * np.array([*good, good[0]]))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(wide) == pytest.approx(np.abs(expected), abs=1e-9)
    assert found["identity_error"].max() < 1e-9
    assert found.groupby("component")["explained"].first().tolist() == pytest.approx((values / values.sum())[::-1][:4].tolist())


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    # Two vectors span one dimension.
    found = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).collect()
    assert [r.component for r in found] == [1, 1] and sorted(r.whitened for r in found) == pytest.approx([-1, 1])
