"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The signs of D in an LDLᵀ factorisation of the shifted matrix count the eigenvalues
above the shift.  Counts close in on one eigenvalue at a time, Rayleigh quotient
iteration then converges on it cubically, and two more counts prove its number.
"""

from __future__ import annotations

import numpy as np

#: Bunch and Parlett's bound for a pivot of one row.
ONE_ROW = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are above ``shift``: by Sylvester's law, the positive ones of D."""
    a, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        beside = np.abs(a - np.diag(np.diag(a)))
        r, s = divmod(int(beside.argmax()), len(a))
        if diagonal.max() >= ONE_ROW * beside[r, s]:
            pivot = [int(diagonal.argmax())]
            if diagonal.max() == 0:
                break
            positive += int(a[pivot[0], pivot[0]] > 0)
        else:
            pivot = [r, s]
            positive += 1  # such a block has one eigenvalue of either sign
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        across = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - across @ np.linalg.solve(a[np.ix_(pivot, pivot)], across.T)
        a = (a + a.T) / 2
    return positive


def rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray, float]:
    """Eigenvalue near ``shift``, its unit vector at right angles to ``found``, and the residual."""
    n = len(matrix)

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
        return v / np.linalg.norm(v)

    v, value, residual = unit(np.random.default_rng(n).standard_normal(n)), shift, np.inf
    for turn in range(12):
        try:
            v = unit(np.linalg.solve(matrix - value * np.eye(n), v))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            v = unit(np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(n), v))
        if turn:  # the first turn stays at the shift, so that the vector turns towards its neighbour
            value = float(v @ matrix @ v)
            before, residual = residual, float(np.linalg.norm(matrix @ v - value * v))
            if residual <= 1e-15 * scale or residual >= before:
                break
    return value, v, residual


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns."""
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values, vectors = [], np.zeros((len(matrix), 0))
    for k in range(1, min(count, len(matrix)) + 1 if scale else 1):
        low, high = -1.01 * scale, 1.01 * scale  # count_above(low) >= k > count_above(high)
        while True:
            for _ in range(4):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(matrix, middle) >= k else (low, middle)
            value, vector, residual = rayleigh(matrix, (low + high) / 2, vectors, scale)
            near = max(2 * residual, 1e-13 * scale)
            if count_above(matrix, value - near) >= k > count_above(matrix, value + near) or high - low < 1e-14 * scale:
                break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
