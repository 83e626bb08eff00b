"""Singular values and right singular vectors of a small matrix by way of a bidiagonal one.

Householder reflections from both sides make the matrix upper bidiagonal. Its squared singular values come
from the differential quotient-difference algorithm with shifts (dqds), which only adds, multiplies
and divides positive numbers and so keeps small values as accurate as large ones. A twisted factorisation then gives each
vector: the matrix less its eigenvalue is factorised from both ends, and the vector starts where the two meet with
the smallest remainder.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector ``h`` for which (1 - 2hh') x is a multiple of the first axis; zeros where nothing is to do."""
    h = x.copy()
    h[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(h)
    return h / length if length else h


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) of B where the matrix is U B V' for some orthogonal U."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for i in range(size - 1):
        h = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(h, h @ a[i:, i:])
        if i < size - 2:
            h = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ h, h)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ h, h)
    diagonal = np.diag(a).copy()
    least = EPS * max(float(np.abs(a).max(initial=0.0)), 1e-150)
    diagonal[np.abs(diagonal) < least] = least  # far below what the reflections round off
    return diagonal, np.diag(a, 1).copy(), right


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, falling.

    Each shift is one over the trace of the inverse, which never exceeds the smallest value left, so no sweep fails.
    """
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    shifted, found = 0.0, []
    while q:
        last = len(q) - 1
        if last == 0 or e[last - 1] <= (10 * EPS) ** 2 * (shifted + q[last]):
            found.append(shifted + q.pop())
            if e:
                e.pop()
            continue
        d = q[0]
        inverse = 1 / d
        for i in range(last):
            d *= q[i + 1] / (d + e[i])
            if d <= 0:
                break
            inverse += 1 / d
        shift = 0.0 if d <= 0 or inverse == float("inf") else (1 - 4 * EPS * len(q)) / inverse
        d = q[0] - shift
        for i in range(last):
            q[i] = d + e[i]
            ratio = q[i + 1] / q[i] if q[i] else 0.0
            e[i] *= ratio
            d = max(d * ratio - shift, 0.0)
        q[last] = d
        shifted += shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue."""
    size, tiny = len(diagonal), EPS * EPS * max(value, 1e-300)
    pivots, lower = (diagonal**2).tolist(), (above / diagonal[:-1]).tolist()
    down, up = [0.0] * (size - 1), [0.0] * (size - 1)
    top, bottom = [-value] * size, [0.0] * size
    for i in range(size - 1):
        pivot = top[i] + pivots[i] or tiny
        down[i] = pivots[i] * lower[i] / pivot
        top[i + 1] = down[i] * lower[i] * top[i] - value
    bottom[-1] = pivots[-1] - value
    for i in range(size - 2, -1, -1):
        pivot = pivots[i] * lower[i] ** 2 + bottom[i + 1] or tiny
        ratio = pivots[i] / pivot
        up[i] = lower[i] * ratio
        bottom[i] = bottom[i + 1] * ratio - value
    meet = int(np.argmin(np.abs(np.array(top) + np.array(bottom) + value)))
    vector = np.zeros(size)
    vector[meet] = 1
    for i in range(meet - 1, -1, -1):
        vector[i] = -down[i] * vector[i + 1]
    for i in range(meet, size - 1):
        vector[i + 1] = -up[i] * vector[i]
    return vector / np.linalg.norm(vector)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(squared singular values, right singular vectors as columns, sum of all squares), largest first.

    At most ``count``, and none for values that are zero but for rounding. Each direction is taken out of the
    matrix before the next is sought, so repeated values get orthogonal directions. The
    largest entry of each is positive.
    """
    diagonal, above, _ = bidiagonal(matrix)
    squares = squared_values(diagonal, above)
    total = float(squares.sum())
    least = (len(matrix) * EPS) ** 2 * max(float(squares[0]) if len(squares) else 0.0, 1e-200)
    wanted, rest, vectors = squares[:count][squares[:count] > least], matrix.astype(float), []
    for value in wanted:
        diagonal, above, right = bidiagonal(rest)
        vector = right @ twisted_vector(diagonal, above, float(value))
        for other in vectors:
            vector -= other * (other @ vector)
        vector /= np.linalg.norm(vector)
        vector *= np.sign(vector[np.abs(vector).argmax()])
        vectors.append(vector)
        rest = rest - np.outer(rest @ vector, vector)
    return wanted, np.array(vectors).reshape(len(wanted), len(matrix)).T, total
