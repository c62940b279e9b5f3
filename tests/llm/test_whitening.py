from fractions import Fraction

import numpy as np
import pytest

from quarry.llm.polynomials import FRACTION, combined, eigenvectors, largest_roots, polynomial_modulo, primes
from quarry.llm.whitening import whiten, whitening_report

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def exact_polynomial(a):
    """By the Faddeev-LeVerrier recurrence in fractions."""
    d = len(a)
    m, c = [[Fraction(0)] * d for _ in a], [Fraction(1)]
    for k in range(1, d + 1):
        m = [[sum(a[i][x] * m[x][j] for x in range(d)) + (c[-1] if i == j else 0) for j in range(d)] for i in range(d)]
        c.append(-sum(a[i][x] * m[x][i] for i in range(d) for x in range(d)) / k)
    return [int(x) for x in c]


@pytest.mark.parametrize("seed", range(4))
def test_polynomial_and_roots(seed):
    random = np.random.default_rng(seed)
    x = random.integers(-50, 50, (9, 6))
    x[:, 3] = x[:, 1] * (seed % 2)  # odd seeds: two equal columns; even seeds: an empty one
    a = (x.T @ x).astype(object)
    found = combined((p, polynomial_modulo(a, p)) for p in primes(10 ** 60))
    assert found == exact_polynomial(a.tolist())
    values = np.linalg.eigvalsh(a.astype(float))[::-1]
    roots = [r / 2 ** FRACTION for r in largest_roots(found, 6)]
    assert len(roots) == 5 and np.allclose(roots, values[:5], rtol=1e-9)


def test_equal_eigenvalues_get_orthogonal_vectors():
    a = np.diag([7, 3, 7, 0, 7]).astype(object)
    roots = largest_roots(exact_polynomial(a.tolist()), 8)
    assert [r >> FRACTION for r in roots] in ([7, 7, 7, 3], [6, 6, 6, 2]) and len(roots) == 4
    v = eigenvectors(a, roots)
    assert np.allclose(v @ v.T, np.eye(4), atol=1e-15)
    assert np.allclose(v @ a.astype(float), np.array([7, 7, 7, 3])[:, None] * v, atol=1e-14)


def test_whitened_vectors_equal_a_plain_computation(spark):
    random = np.random.default_rng(3)
    x = (random.normal(size=(700, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    x[300:500] = x[7]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [1.0]), (904, []), (905, [float("-inf")] * 12)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(*r, "x") for r in odd]
    found = whitening_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).orderBy("vec_id", "component").collect()
    y = np.floor(1024 * x.astype(float)).astype(np.int64) + 100_000
    n, s = len(y), y.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(y.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    plain = (y - s / n) @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in found]).reshape(n, 8)
    assert np.allclose(np.abs(got), np.abs(plain), atol=1e-8)
    assert np.allclose([r.explained for r in found[:8]], values / np.trace(np.cov(y.T, bias=True)), rtol=1e-10)
    assert [r.deviation for r in found[::8]] == [int(((n * v - s) ** 2).sum()) for v in y]
    assert {r.n for r in found} == {n} and len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


def test_huge_equal_and_no_vectors(spark):
    large = spark.createDataFrame([(0, [1e25, 0.0], "x"), (1, [0.0, 1.0], "x"), (2, [0.0, 0.0], "x")], SCHEMA)
    rows = whiten(large).orderBy("vec_id").collect()
    assert len(rows[0].whitened) == 2 and rows[0].deviation is None and abs(rows[0].whitened[0]) == pytest.approx(2 ** 0.5)
    equal = spark.createDataFrame([(i, [0.5, 0.25], "x") for i in range(4)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened) for r in whiten(equal).collect()] == [(4, 0, [])] * 4
    assert whitening_report(equal).count() == 0
    assert whitening_report(equal.where("false")).count() == 0
