"""Singular values and right singular vectors of a small square matrix, through its bidiagonal form."""

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector v such that x - 2 v (v.x) has only its first entry, and that entry."""
    size = np.linalg.norm(x)
    if size == 0 or not x[1:].any():
        return np.zeros(len(x)), float(x[0])
    first = -size if x[0] > 0 else size
    v = x.copy()
    v[0] -= first
    return v / np.linalg.norm(v), float(first)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and orthogonal ``right``, with the same singular values as ``matrix`` = left . B . right^T."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)
    diagonal, above = np.zeros(n), np.zeros(max(0, n - 1))
    for k in range(n):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v, above[k] = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return diagonal, above, right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One differential quotient-difference step with a shift, and the least d on its way; None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i in range(len(e)):
        if d < 0:
            return None
        total = d + e[i]
        ratio = q[i + 1] / total if total > 0 else 1.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if total > 0 else q[i + 1] - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds: only sums, products and quotients of what isn't negative."""
    found, waiting = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        least = 0.0
        while len(q) > 1:
            small = [i for i in range(len(e)) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1])) or e[i] <= EPS**2 * max(q)]
            if small:
                cut = small[-1] + 1
                waiting.append((q[:cut], e[: cut - 1], moved))
                q, e, least = q[cut:], e[cut:], 0.0
                continue
            if 1.5 * q[0] < q[-1]:  # the least values are found at the end, so that is where small entries belong
                q, e = q[::-1], e[::-1]
            # The least d bounds the least eigenvalue from above; a shift beyond that value fails and is tried smaller.
            shift = 0.98 * least
            while (step := _transform(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
            q, e, least = step
            moved += shift
        found += [x + moved for x in q]
    return np.sort(np.maximum(found, 0))[::-1]


def _twisted(middle: np.ndarray, beside: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivots of a shifted symmetric tridiagonal matrix from the top and from the bottom, and those where both meet."""
    n, tiny = len(middle), EPS * EPS * (np.abs(middle).max() + abs(value) + 1e-300)
    down, up = middle - value, middle - value
    for i in range(1, n):
        down[i - 1] = down[i - 1] or tiny
        down[i] -= beside[i - 1] ** 2 / down[i - 1]
    for i in range(n - 2, -1, -1):
        up[i + 1] = up[i + 1] or tiny
        up[i] -= beside[i] ** 2 / up[i + 1]
    return down, up, down + up - (middle - value)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix as columns, for the given squares of singular values, in falling order.

    A factorisation that starts at both ends and meets where its pivot is smallest gives a
    vector without iteration. For values so close that this vector isn't new, the next smallest pivot is taken.
    """
    middle, beside = diagonal**2 + np.append(0, above**2), diagonal[:-1] * above
    n, vectors = len(middle), np.zeros((len(middle), len(squares)))
    for k, value in enumerate(squares):
        down, up, meet = _twisted(middle, beside, value)
        best = (0.0, np.zeros(n))
        for r in np.argsort(np.abs(meet), kind="stable"):
            z = np.zeros(n)
            z[r] = 1
            for i in range(r - 1, -1, -1):
                z[i] = -beside[i] * z[i + 1] / down[i]
            for i in range(r, n - 1):
                z[i + 1] = -beside[i] * z[i] / up[i + 1]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors[:, :k] @ (vectors[:, :k].T @ z)
            left = np.linalg.norm(z)
            if left > best[0]:
                best = left, z / left
            if left > 0.1:
                break
        vectors[:, k] = best[1]
    return vectors
