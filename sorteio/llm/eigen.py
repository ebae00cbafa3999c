"""Leading eigenvectors of a symmetric matrix.

The matrix is brought to three diagonals by Householder reflections. How many
eigenvalues lie below a number then follows from signs alone (Sturm's count),
so bisection finds just the largest ones. Inverse iteration gives their vectors;
vectors of eigenvalues that lie close together are kept orthogonal on the way.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar matrix, and the unit vectors of the reflections."""
    a = a.copy()
    mirrors = []
    for k in range(len(a) - 2):
        x = a[k + 1:, k]
        length = np.linalg.norm(x)
        v = np.zeros_like(x)
        if np.abs(x[1:]).max() > 0:
            v = x.copy()
            v[0] += np.copysign(length, x[0])
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            p -= (p @ v) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1, k] = -np.copysign(length, x[0])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each of ``x``."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-290)
    count = np.zeros(len(x), np.int64)
    q = np.ones(len(x))
    for d, b in zip(diagonal, np.concatenate([[0.0], off])):
        q = d - x - b * b / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    below = len(diagonal) - 1 - np.arange(k)
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max() * (1 + 4 * _EPS) + 1e-290)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        more = count_below(diagonal, off, middle) > below
        low, high = np.where(more, low, middle), np.where(more, middle, high)


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns.

    The largest entry of a vector is positive. Equal eigenvalues get any
    orthogonal vectors of their space.
    """
    k = min(k, len(a))
    scale = np.abs(a).max(initial=0.0)
    if not scale:
        return np.zeros(k), np.eye(len(a))[:, :k]
    diagonal, off, mirrors = tridiagonal(a / scale)
    values = largest_eigenvalues(diagonal, off, k)
    size = np.abs(values).max() + np.abs(off).max(initial=0)
    three = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.random.default_rng(0).standard_normal((len(a), k))
    for i in range(k):
        near = vectors[:, :i][:, np.abs(values[:i] - values[i]) < 1e-3 * size]
        # A hair beside the eigenvalue, a little further for each equal one, the system can be solved.
        shifted = three - (values[i] + (1 + near.shape[1]) * 2 * _EPS * size) * np.eye(len(a))
        z = vectors[:, i]
        for _ in range(5):
            z = np.linalg.solve(shifted, z / np.linalg.norm(z))
            for _ in range(2):
                z = z / np.linalg.norm(z)
                z = z - near @ (near.T @ z)
        vectors[:, i] = z / np.linalg.norm(z)
    for k_, v in reversed(list(enumerate(mirrors))):
        vectors[k_ + 1:] -= 2 * np.outer(v, v @ vectors[k_ + 1:])
    top = np.abs(vectors).argmax(0)
    return values * scale, vectors * np.sign(vectors[top, np.arange(k)])
