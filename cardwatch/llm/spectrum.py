"""Leading eigenvalues and eigenvectors of a symmetric matrix, by spectrum slicing.

An LDLᵀ factorisation of the shifted matrix has as many negative pivots as there
are eigenvalues below the shift. Such counts first isolate each leading eigenvalue
in an interval of its own; Rayleigh quotient iteration then converges inside it;
and counts on either side of the result certify which eigenvalue it is.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder).

    Factorising it takes one step per row, where the full matrix takes its size squared.
    """
    a = np.array(matrix, dtype=float)
    beside = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        column = a[k + 1:, k].copy()
        length = np.linalg.norm(column)
        beside[k] = -np.copysign(length, column[0])
        column[0] -= beside[k]
        size = np.linalg.norm(column)
        if size > 0:
            normal = column / size
            rest = a[k + 1:, k + 1:]
            image = rest @ normal
            image -= normal * (normal @ image)
            rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
    return np.diagonal(a).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are not below each shift: the pivots of LDLᵀ that aren't negative."""
    least = _EPS * _EPS * max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), 1e-290)
    pivot, found = np.ones(len(shifts)), np.zeros(len(shifts), dtype=int)
    for i, entry in enumerate(diagonal):
        pivot = entry - shifts - (beside[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot > 0
    return found


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to double precision, and negative ones, are left out.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    slack = 8 * len(matrix) * _EPS * size
    diagonal, beside = tridiagonal(matrix)
    above = lambda shifts: count_above(diagonal, beside, np.asarray(shifts, dtype=float))
    wanted = min(most, int(above([slack])[0])) if size else 0
    values, vectors = np.zeros(wanted), np.zeros((len(matrix), wanted))
    if not wanted:
        return values, vectors

    nth = np.arange(1, wanted + 1)
    low, high = np.zeros(wanted), np.full(wanted, size + slack)
    while True:
        alone = (above(low) == nth) & (above(high) == nth - 1)
        if np.all(alone | (high - low <= slack)):
            break
        low, high = _halved(above, nth, low, high)

    certified = lambda found, numbers: (above(found - 4 * slack) >= numbers) & (above(found + 4 * slack) < numbers)
    random = np.random.default_rng(5)
    for k in range(wanted):
        own = slice(k, k + 1)
        while True:
            value, vector = _rayleigh(matrix, (low[k] + high[k]) / 2, vectors[:, :k], random, slack)
            # the iteration may have ended at a neighbour, even one at the edge of the interval
            if certified(np.array([value]), nth[own])[0] or high[k] - low[k] <= slack:
                break
            low[own], high[own] = _halved(above, nth[own], low[own], high[own])
        values[k], vectors[:, k] = value, vector
    if not np.all(certified(values, nth)):
        raise ArithmeticError("eigenvalues don't match their counts")
    return values, vectors


def _halved(above, nth: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The halves of the intervals that hold the ``nth`` eigenvalues."""
    middle = (low + high) / 2
    upper = above(middle) >= nth
    return np.where(upper, middle, low), np.where(upper, high, middle)


def _rayleigh(matrix: np.ndarray, start: float, known: np.ndarray, random, slack: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its vector, at right angles to the ``known`` ones."""
    def outside(vector):
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
        return vector / np.linalg.norm(vector)

    vector, value = outside(random.standard_normal(len(matrix))), start
    for step in range(60):
        try:
            solved = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            solved = np.linalg.solve(matrix - (value + slack) * np.eye(len(matrix)), vector)
        vector = outside(solved / np.linalg.norm(solved))
        image = matrix @ vector
        found = float(vector @ image)
        if np.linalg.norm(image - found * vector) <= slack:
            return found, vector
        if step:  # the first two steps keep the middle of the interval as their shift
            value = found
    return found, vector
