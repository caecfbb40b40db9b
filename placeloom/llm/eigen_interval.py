"""The largest eigenvalues of a symmetric matrix and their vectors.

Contour integration: the integral of (z - A)^-1 along a circle around an
interval projects any vectors onto the eigenvectors with values in there. A few
points of the circle approximate it, each by solving one shifted system, and
Rayleigh-Ritz takes the values and vectors from what the projection leaves.
How many values lie above a bound follows from the signs in a factorisation of
the matrix. That places the intervals, and afterwards proves that none is missing.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Points on the upper half of the circle.
NODES = 8


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues lie above the bound.

    The symmetric factorisation with pivots of one or two rows keeps the number
    of positive signs; a pivot of two rows always has one of each.
    """
    rest = np.array(matrix, float)
    rest[np.diag_indices_from(rest)] -= bound
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = sizes.diagonal().copy()
        np.fill_diagonal(sizes, 0)
        one = int(diagonal.argmax())
        pair = np.unravel_index(sizes.argmax(), sizes.shape)
        pivot = [one] if diagonal[one] >= 0.64 * sizes[pair] else list(map(int, pair))
        block = rest[np.ix_(pivot, pivot)]
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        if not block.any():
            break  # nothing but zeros is left: values at the bound
        across = np.delete(rest[pivot], pivot, 1)
        rest = np.delete(np.delete(rest, pivot, 0), pivot, 1)
        rest -= across.T @ np.linalg.solve(block, across)
    return above


def _intervals(matrix: np.ndarray, k: int, top: float, least: float, cut: float) -> list[tuple[float, float, int, int]]:
    """(from, to, values inside, values near) of intervals that hold the k largest values, or a few more.

    An interval is cut in two until few values lie near its circle: these are
    the ones that a projection does not tell clearly from those inside.
    """
    above = lru_cache(None)(lambda bound: count_above(matrix, bound))
    low, high = least, top
    while above(low) > k + k // 2 and high - low > 1e-9 * top:
        middle = low + cut * (high - low)
        low, high = (middle, high) if above(middle) >= k else (low, middle)
    open_ones, found = [(low, top)], []
    while open_ones:
        low, high = open_ones.pop()
        inside, radius = above(low) - above(high), (high - low) / 2
        near = above(low - radius) - above(high + radius)
        if near > inside + 8 and radius > 1e-9 * top:
            middle = low + cut * (high - low)
            open_ones += [(low, middle), (middle, high)] if inside else []
        elif inside:
            found.append((low, high, inside, near))
    return found


def _ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrix's values and vectors, rising, within the space of the given vectors."""
    basis, _ = np.linalg.qr(vectors)
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ inner


def _inside(matrix: np.ndarray, low: float, high: float, inside: int, near: int, error: float) -> np.ndarray:
    """The eigenvectors with values from low to high, by projections of a few more vectors."""
    size = len(matrix)
    x, weights = np.polynomial.legendre.leggauss(NODES)
    turns = (high - low) / 2 * np.exp(0.5j * np.pi * (1 - x))
    vectors = np.random.default_rng(1).standard_normal((size, min(size, near + 4)))
    for _ in range(20):
        projected = sum(w / 2 * (t * np.linalg.solve(((low + high) / 2 + t) * np.eye(size) - matrix, vectors)).real
                        for t, w in zip(turns, weights, strict=True))
        values, vectors = _ritz(matrix, projected)
        chosen = np.argsort(np.maximum(low - values, values - high).clip(0), kind="stable")[:inside]
        if np.linalg.norm(matrix @ vectors[:, chosen] - vectors[:, chosen] * values[chosen], axis=0).max() <= error:
            break
    return vectors[:, chosen]


def largest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer if fewer are positive beyond rounding. The matrix has no negative ones.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(1).max(initial=0)) * 1.001
    error = top * size * np.finfo(float).eps
    k = min(k, count_above(matrix, error)) if top else 0
    if not k:
        return np.empty(0), np.empty((size, 0))
    for cut in (0.487, 0.531, 0.463):  # a value right at the end of an interval may be missed: cut elsewhere
        parts = [_inside(matrix, *interval, error) for interval in _intervals(matrix, k, top, error, cut)]
        values, vectors = _ritz(matrix, np.hstack(parts))
        values, vectors = values[::-1], vectors[:, ::-1]
        bound = values[k - 1] - 100 * error
        off = np.linalg.norm(matrix @ vectors[:, :k] - vectors[:, :k] * values[:k], axis=0).max()
        if off <= 100 * error and count_above(matrix, bound) == np.count_nonzero(values > bound):
            return values[:k], vectors[:, :k]
    raise ArithmeticError(f"no {k} eigenvectors found that leave out none above them")
