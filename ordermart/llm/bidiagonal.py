"""Singular values and right singular vectors of a small square matrix.

The matrix is made bidiagonal by Householder reflections.  The differential qd algorithm
finds all singular values with high relative accuracy, and a twisted factorisation gives
the vector of each value that is wanted.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and ``v``, with ``a = u @ bidiagonal @ v.T`` for an orthogonal ``u``."""
    a, n = a.copy(), len(a)
    v = np.eye(n)
    for k in range(n):
        _reflect(a[k:, k:], a[k:, k].copy())
        if k < n - 2:
            w = _reflect(a[k:, k + 1:].T, a[k, k + 1:].copy())
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflect(a: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Apply to ``a`` the reflection that leaves only the first entry of ``column``, and return its vector."""
    length = np.linalg.norm(column)
    if length == 0:
        return column
    column = column / length
    column[0] += np.copysign(1, column[0])
    column /= np.linalg.norm(column)
    a -= 2 * np.outer(column, column @ a)
    return column


def _qd(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd transform; the third result must stay positive for a valid shift."""
    q, e, d = q.copy(), e.copy(), np.empty(len(q))
    d[0] = q[0] - shift
    for i in range(len(e)):
        following = q[i + 1]
        q[i] = d[i] + e[i]
        ratio = following / q[i] if q[i] else 0.0
        e[i] *= ratio
        d[i + 1] = d[i] * ratio - shift
    q[-1] = d[-1]
    return q, e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix, in falling order."""
    found = []
    parts = [(diagonal ** 2, above ** 2, 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            free = np.flatnonzero(e <= EPS ** 2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(free):  # two independent matrices
                at = free[-1] + 1
                parts.append((q[:at], e[:at - 1], shifted))
                q, e = q[at:], e[at:]
                continue
            q, e, d = _qd(q, e, 0.0)
            # Newton's step from zero, which never exceeds the smallest value
            step = 1 / np.sum(1 / d) if d.min() > 0 else 0.0
            after = _qd(q, e, step) if step > EPS * shifted else None
            if after and after[2].min() >= 0:
                q, e, shifted = after[0], after[1], shifted + step
        found.append(q[0] + shifted)
    return np.sort(np.array(found))[::-1]


def _twisted(t: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """The vector of an eigenvalue of a tridiagonal matrix: eliminate from both ends and
    meet where the remainder is smallest."""
    n = len(t)
    tiny = EPS * (np.abs(t).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    down, up = t - value, t - value
    for i in range(1, n):
        down[i - 1] = down[i - 1] or tiny
        down[i] -= off[i - 1] ** 2 / down[i - 1]
    for i in range(n - 2, -1, -1):
        up[i + 1] = up[i + 1] or tiny
        up[i] -= off[i] ** 2 / up[i + 1]
    k = int(np.argmin(np.abs(down + up - (t - value))))
    z = np.zeros(n)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -off[i] / down[i] * z[i + 1]
    for i in range(k + 1, n):
        z[i] = -off[i - 1] / up[i] * z[i - 1]
    return z / np.linalg.norm(z)


def leading_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` squared singular values of ``r`` that aren't zero, and their right
    singular vectors as columns."""
    diagonal, above, v = bidiagonalise(r)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    above[np.abs(above) <= EPS * scale] = 0
    pairs = []  # of each independent part: values, where it begins and ends
    bounds = [0, *(np.flatnonzero(above == 0) + 1).tolist(), len(r)]
    for start, end in zip(bounds[:-1], bounds[1:]):
        values = squared_singular_values(diagonal[start:end], above[start:end - 1])
        pairs += [(x, start, end) for x in values]
    pairs = sorted(pairs, key=lambda pair: -pair[0])
    pairs = [pair for pair in pairs if pair[0] > len(r) * EPS * pairs[0][0]][:count]

    t = diagonal ** 2
    t[1:] += above ** 2
    off = diagonal[:-1] * above
    vectors = np.zeros((len(r), len(pairs)))
    for k, (value, start, end) in enumerate(pairs):
        part, link = t[start:end], off[start:end - 1]
        z = _twisted(part, link, value)
        earlier = vectors[start:end, :k]
        if np.abs(earlier.T @ z).max(initial=0) > 1e-12:  # values so close that the vectors are not yet at right angles
            solved = np.linalg.solve(np.diag(part - value * (1 + 4 * EPS)) + np.diag(link, 1) + np.diag(link, -1),
                                     _across(earlier, np.cos(np.arange(end - start) + k)))
            z = _across(earlier, solved)
        vectors[start:end, k] = z
    return np.array([pair[0] for pair in pairs]), v @ vectors


def _across(earlier: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``z`` without what it has in common with earlier unit vectors, at length 1."""
    for _ in range(2):
        z = z - earlier @ (earlier.T @ z)
        z = z / np.linalg.norm(z)
    return z
