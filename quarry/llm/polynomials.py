"""Characteristic polynomials of integer matrices, their largest roots and the matching eigenvectors, exactly or to any precision."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np

#: Binary digits after the point of the roots, and decimal digits of the eigenvectors' arithmetic.
FRACTION = 64
DIGITS = 80


def primes(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    sieve = np.ones(46_342, bool)
    sieve[:2] = False
    for i in range(2, 216):
        if sieve[i]:
            sieve[i * i::i] = False
    small = np.flatnonzero(sieve)
    found, product, n = [], 1, 2 ** 31 - 1
    while product <= bound:
        if (n % small).all():
            found.append(n)
            product *= n
        n -= 2
    return found


def coefficient_bound(matrix: np.ndarray) -> int:
    """No coefficient of the characteristic polynomial of a positive semidefinite matrix is larger.

    The eigenvalues add up to the trace, and the product of all ``1 + eigenvalue`` is largest when they are equal.
    """
    d = len(matrix)
    return (2 + int(np.trace(matrix)) // d) ** d


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial modulo a prime below 2**31, highest power first.

    The matrix is brought to Hessenberg form by row and column operations that keep the polynomial, which then
    follows from those of its leading blocks.
    """
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        r = k + pivots[0]
        h[[k, r]] = h[[r, k]]
        h[:, [k, r]] = h[:, [r, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)  # row k: the k-th leading block's polynomial, lowest power first
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - (blocks[:k] * weights[:, None] % p).sum(axis=0)) % p
    return blocks[d, ::-1].tolist()


def combined(residues: Iterator[tuple[int, list[int]]]) -> list[int]:
    """The integers with the given residues modulo each prime, by Chinese remaindering; of least absolute value."""
    whole, product = None, 1
    for p, values in residues:
        if whole is None:
            whole, product = list(values), p
            continue
        inverse = pow(product, -1, p)
        whole = [w + product * ((v - w) * inverse % p) for w, v in zip(whole, values)]
        product *= p
    return [w - product if 2 * w > product else w for w in whole]


def roots_above(polynomial: list[int], t: int) -> int:
    """How many roots exceed ``t``, with their multiplicity, if all are real.

    These are the positive roots of the polynomial shifted by ``t``; there are as many as its signs change.
    """
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += t * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], k: int) -> list[int]:
    """The ``k`` largest positive roots of a polynomial whose roots are all real, in units of ``2**-FRACTION``.

    Each root is first isolated by counting the roots above a point, then halved in on by the polynomial's sign.
    Roots are rounded down; one of multiplicity m is given m times.
    """
    fine = [c << FRACTION * i for i, c in enumerate(polynomial)]
    top = 1 << max(abs(c).bit_length() // i + 2 for i, c in enumerate(fine) if i)
    found: list[int] = []
    for n in range(1, min(k, roots_above(fine, 0)) + 1):
        low, high, over_low, over_high = 0, top, roots_above(fine, 0), 0
        while high - low > 1:
            middle = (low + high) // 2
            if over_low - over_high == 1:
                value = 0
                for c in fine:
                    value = value * middle + c
                above = n if value and (value > 0) == (n % 2 == 0) else n - 1
            else:
                above = roots_above(fine, middle)
            if above >= n:
                low, over_low = middle, above
            else:
                high, over_high = middle, above
        found.append(low)
    return found


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors of a symmetric integer matrix for its largest eigenvalues, as rows of doubles.

    Inverse iteration: with an eigenvalue taken off the diagonal the matrix is all but singular, and solving with it
    turns any vector into its null space. Vectors are kept orthogonal to those before, so equal eigenvalues get different ones.
    """
    d = len(matrix)
    exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(d, d)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS + len(str(max(roots, default=0)))
        tiny = Decimal(10) ** -context.prec
        for n, root in enumerate(roots):
            a = exact.copy()
            a[np.diag_indices(d)] -= Decimal(root) / Decimal(1 << FRACTION)
            order = np.arange(d)
            for i in range(d):
                pivot = i + int(np.argmax(np.abs(a[i:, i])))
                a[[i, pivot]], order[[i, pivot]] = a[[pivot, i]], order[[pivot, i]]
                a[i, i] = a[i, i] or tiny
                a[i + 1:, i] /= a[i, i]
                a[i + 1:, i + 1:] -= np.multiply.outer(a[i + 1:, i], a[i, i + 1:])
            v = np.array([Decimal(int(x)) for x in np.random.default_rng(n).integers(1, 1 << 30, d)], object)
            for _ in range(4):
                v = v[order]
                for i in range(d):
                    v[i] -= (a[i, :i] * v[:i]).sum()
                for i in range(d - 1, -1, -1):
                    v[i] = (v[i] - (a[i, i + 1:] * v[i + 1:]).sum()) / a[i, i]
                for _ in range(2):
                    for u in found:
                        v = v - u * (u * v).sum()
                    v = v / (v * v).sum().sqrt()
            found.append(v * (1 if v[np.argmax(np.abs(v))] > 0 else -1))
    return np.array(found, float).reshape(len(found), d)
