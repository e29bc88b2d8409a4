"""Singular values and right singular vectors of a small matrix, from its bidiagonal form.

Householder reflections make the matrix bidiagonal, the dqds algorithm finds
its singular values to high relative accuracy, and twisted factorisations of
the tridiagonal normal matrix give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Neighbouring eigenvalues closer than this share of their size get vectors that are made orthogonal explicitly.
CLUSTER = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and orthogonal ``right`` with ``matrix = left @ bidiagonal @ right.T``."""
    a = np.array(matrix, float)
    n = a.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One step: new squares of both diagonals and the pivots; None if the shift was too large."""
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for k, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift if total else q[k + 1] - shift
        pivots.append(d)
    return (new_q + [d], new_e, pivots) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    Each round takes a step without a shift, whose pivots bound the smallest
    value from below, and then one with that bound as its shift.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    q, e = ((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist()
    found, taken = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (taken + q[-1]) or taken + q[-1] + e[-1] < np.finfo(float).tiny:
            found.append(taken + q.pop())
            if e:
                e.pop()
            continue
        q, e, pivots = _dqds(q, e, 0.0)
        if min(pivots) <= 0:
            continue
        shift = (1 - 4 * len(q) * EPS) / sum(1 / p for p in pivots)
        while shift > EPS * taken and (step := _dqds(q, e, shift)) is None:
            shift /= 2
        if shift > EPS * taken:
            q, e, _ = step
            taken += shift
    return np.sort(found)[::-1] * scale**2


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T @ B - value`` from the top and from the bottom, and the twist pivots where they meet."""
    n, tiny = len(diagonal), EPS**2 * value
    d, low = diagonal**2, above / diagonal[:-1]
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0] = -value
    for k in range(n - 1):
        down[k] = d[k] * low[k] / ((s[k] + d[k]) or tiny)
        s[k + 1] = down[k] * low[k] * s[k] - value
    p[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / ((d[k] * low[k] ** 2 + p[k + 1]) or tiny)
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    return down, up, s + p + value


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down) + 1)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, len(down)):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` squared singular values of a square matrix, largest first, and their right vectors as columns.

    Values that are zero to working precision are left out. Where values
    coincide, the vectors are an orthonormal basis of their common space.
    """
    n = len(matrix)
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[values > values[:1].sum() * (n * EPS) ** 2][:most]
    vectors = np.zeros((n, len(values)))
    # Changes below the rounding error of the matrix, which keep separate parts apart and pivots away from zero.
    least = EPS * np.sqrt(values[:1].sum())
    above = np.where(np.abs(above) <= n * least, 0.0, above)
    diagonal = np.where(np.abs(diagonal) <= least, least, diagonal)
    for j, value in enumerate(values):
        near = [i for i in range(j) if values[i] - value <= CLUSTER * values[i]]
        down, up, pivots = _twisted(diagonal, above, value)
        best, size = None, 0.0
        for twist in np.argsort(np.abs(pivots)):
            z = _vector(down, up, twist)
            for _ in range(2 if near else 0):
                z = z - vectors[:, near] @ (vectors[:, near].T @ z)
            left = np.linalg.norm(z)
            if left > 2 * size:
                best, size = z / left, left
            if size > 0.1:
                break
        vectors[:, j] = best
    return values, right @ vectors
