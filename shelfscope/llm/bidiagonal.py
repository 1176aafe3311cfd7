"""Singular values and right singular vectors of a small square matrix by qd steps.

Householder reflections bring the matrix into upper bidiagonal form. Its singular
values come from differential qd steps with shifts (dqds), which never subtract
computed quantities except for the shift and so find small values accurately, too.
Each vector comes from a twisted factorisation of the shifted tridiagonal matrix.
Vectors of values that lie close together are made orthogonal by inverse iteration
with the same factorisation.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 2.0**-52
#: Values that differ by less than this share need their vectors made orthogonal.
_CLOSE = 1e-3
#: Squared values below this share of the largest can't be told from zero.
_ZERO = 1e-26


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U' * matrix * V, and V."""
    a = np.array(matrix, dtype=np.float64)
    n = len(a)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection sends ``x`` to a multiple of the first axis; zero if it lies there."""
    v = x.copy()
    v[0] += math.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length and np.any(x[1:]) else np.zeros(len(x))


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float]:
    """One dqds step; also the least d, and a bound that no eigenvalue of what is left lies below."""
    new_q, new_e = [], []
    d = q[0] - shift
    least, inverse = d, 0.0
    for i in range(len(e)):
        inverse += 1 / d if d > 0 else math.inf
        total = d + e[i]
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
        if d < 0:
            break
    new_q.append(d)
    inverse += 1 / d if d > 0 else math.inf
    return new_q, new_e, least, 1 / inverse if inverse else 0.0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    floor = max(q + e, default=0.0) * 1e-40
    blocks = [([max(x, floor) for x in q], e, 0.0, 0.0)]
    found = []
    while blocks:
        q, e, moved, shift = blocks.pop()
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (_EPS / 4) ** 2 * (moved + q[i + 1])), None)
        if cut is not None:
            blocks += [(q[: cut + 1], e[:cut], moved, 0.0), (q[cut + 1 :], e[cut + 1 :], moved, 0.0)]
        elif len(q) == 1:
            found.append(moved + q[0])
        else:
            new_q, new_e, least, bound = _qd_step(q, e, shift)
            if least < 0:
                # The shift was above the least value: find out what is surely below it.
                shift = 0.0
                new_q, new_e, least, bound = _qd_step(q, e, shift)
                blocks.append((new_q, new_e, moved, bound * (1 - 1e-3)))
            else:
                blocks.append((new_q, new_e, moved + shift, max(bound, least * (1 - 1 / len(q)) - new_e[-1]) * (1 - 1e-3)))
    return np.array(sorted(found, reverse=True))


class _Twisted:
    """The factorisation N * D * N' of B' * B minus a value, which meets from both ends where it is most singular."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        n = len(diagonal)
        tiny = max(float(np.max(diagonal**2)), value) * _EPS**2 or 1.0
        diagonal = np.where(diagonal == 0, math.sqrt(tiny), diagonal)
        d, lower = diagonal**2, upper / diagonal[:-1]
        down, above, s = np.empty(n), np.empty(n - 1), np.empty(n)
        s[0] = -value
        for i in range(n):
            down[i] = d[i] + s[i] or tiny
            if i + 1 < n:
                above[i] = d[i] * lower[i] / down[i]
                s[i + 1] = above[i] * lower[i] * s[i] - value
        up, below, p = np.empty(n), np.empty(n - 1), np.empty(n)
        p[n - 1] = d[n - 1] - value
        up[n - 1] = p[n - 1] or tiny
        for i in range(n - 2, -1, -1):
            up[i + 1] = d[i] * lower[i] ** 2 + p[i + 1] or tiny
            ratio = d[i] / up[i + 1]
            below[i] = lower[i] * ratio
            p[i] = p[i + 1] * ratio - value
        gamma = s + p + value
        self.at = k = int(np.argmin(np.abs(gamma)))
        self.above, self.below = above[:k], below[k:]
        self.scale = np.concatenate([down[:k], [gamma[k] or tiny], up[k + 1 :]])

    def outwards(self, x: np.ndarray) -> np.ndarray:
        """Solve N' * y = x."""
        y = x.copy()
        for i in range(self.at - 1, -1, -1):
            y[i] -= self.above[i] * y[i + 1]
        for i in range(self.at, len(x) - 1):
            y[i + 1] -= self.below[i - self.at] * y[i]
        return y

    def inwards(self, x: np.ndarray) -> np.ndarray:
        """Solve N * y = x."""
        y = x.copy()
        for i in range(self.at):
            y[i + 1] -= self.above[i] * y[i]
        for i in range(len(x) - 2, self.at - 1, -1):
            y[i] -= self.below[i - self.at] * y[i + 1]
        return y

    def solve(self, x: np.ndarray) -> np.ndarray:
        y = self.outwards(self.inwards(x) / self.scale)
        return y / np.linalg.norm(y)


def bidiagonal_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (as columns) for the given squared singular values, which must fall."""
    n = len(diagonal)
    vectors = np.empty((n, len(values)))
    start = np.random.default_rng(0)
    group = 0
    for j, value in enumerate(values.tolist()):
        if j and values[j - 1] - value > _CLOSE * values[j - 1] and values[j - 1] > _ZERO * values[0]:
            group = j
        twisted = _Twisted(diagonal, upper, value)
        axis = np.zeros(n)
        axis[twisted.at] = 1
        x = twisted.outwards(axis)
        x /= np.linalg.norm(x)
        near = vectors[:, group:j]
        if j > group:
            x -= near @ (near.T @ x)
            if np.linalg.norm(x) < 0.1:
                x = start.standard_normal(n)
            for _ in range(3):
                x = twisted.solve(x / np.linalg.norm(x))
                for _ in range(2):
                    x -= near @ (near.T @ x)
                    x /= np.linalg.norm(x)
        vectors[:, j] = x
    return vectors


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of all singular values, falling, and the right singular vectors (columns) of the first ``count``."""
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)
    return values, right @ bidiagonal_vectors(diagonal, upper, values[:count])
