"""The largest eigenpairs of a symmetric matrix by contour integration (FEAST).

A circle in the complex plane encloses an interval of eigenvalues.  Integrating
the resolvent along it projects any vectors onto their eigenvectors, and a
Rayleigh-Ritz step extracts them.  By Sylvester's law of inertia the signs of a
factorisation count the eigenvalues above a point, which tells how many there
must be and that none was missed.
"""

from __future__ import annotations

import numpy as np

NODES = 16  # of the quadrature on the half circle; the other half is its mirror image
ROUNDS = 60
PIVOT = (1 + 17**0.5) / 8  # below this ratio of the largest diagonal to the largest other entry, eliminate two rows at once
CUTS = np.array([0.5, *(0.5 + side * step / 40 for step in range(1, 17) for side in (1, -1))])  # of an interval, middle first


def count_above(matrix: np.ndarray, point: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``point``.

    Eliminates row by row with symmetric pivoting; the pivots' signs are those of
    the shifted matrix's eigenvalues.
    """
    rest = matrix - point * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        others = np.abs(rest - np.diag(np.diag(rest)))
        i, j = np.unravel_index(others.argmax(), others.shape)
        if diagonal.max() == 0 == others[i, j]:
            break
        single = diagonal.max() >= PIVOT * others[i, j]
        pivots = [int(diagonal.argmax())] if single else [int(i), int(j)]
        block = rest[np.ix_(pivots, pivots)]
        positive += int(block[0, 0] > 0) if single else 1  # a pair of rows has one eigenvalue of either sign
        left = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(left, pivots)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(block, side.T)
    return positive


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues by falling size, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.  Each vector's
    largest entry is positive.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0)) * 1.01
    zero = top * len(matrix) * 1e-15
    wanted = min(count, count_above(matrix, zero)) if top else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = zero, top
    while count_above(matrix, cut := _free_cut(matrix, low, high)) != wanted and high - low > 1e-9 * top:
        low, high = (cut, high) if count_above(matrix, cut) > wanted else (low, cut)
    low = cut if count_above(matrix, cut) >= wanted else low
    basis = np.hstack([_within(matrix, *interval) for interval in _intervals(matrix, low, top)])
    values, vectors = _rayleigh_ritz(matrix, basis)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(wanted)])


def _free_cut(matrix: np.ndarray, low: float, high: float) -> float:
    """A point near the middle of an interval with no eigenvalue close by, if there is one."""
    margin = (high - low) / 100
    cuts = low + CUTS * (high - low)
    return next((c for c in cuts if count_above(matrix, c - margin) == count_above(matrix, c + margin)), cuts[0])


def _intervals(matrix: np.ndarray, low: float, high: float, most: int = 4) -> list[tuple[float, float]]:
    """The interval in parts that hold at most ``most`` eigenvalues, or several too close to part."""
    held = count_above(matrix, low) - count_above(matrix, high)
    if held <= most or high - low < 1e-6 * abs(high):
        return [(low, high)] if held else []
    cut = _free_cut(matrix, low, high)
    return _intervals(matrix, low, cut, most) + _intervals(matrix, cut, high, most)


def _within(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """Orthonormal eigenvectors of the eigenvalues in an interval; fails if fewer than inertia counts."""
    held = count_above(matrix, low) - count_above(matrix, high)
    size = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (angles + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * held + 4)))
    error, top = np.inf, np.abs(matrix).sum(1).max()
    for _ in range(ROUNDS):
        solves = np.linalg.solve((centre + radius * turn)[:, None, None] * np.eye(size) - matrix, basis)
        projected = np.einsum("k,kij->ij", weights * radius * turn / 2, solves).real
        values, vectors = _rayleigh_ritz(matrix, projected)
        inside = (values > low) & (values <= high)
        basis, found = vectors, vectors[:, inside]
        before, error = error, np.linalg.norm(matrix @ found - found * values[inside], 2) if inside.any() else np.inf
        if inside.sum() == held and error <= 1e-11 * top and error >= before / 4:  # as exact as it gets
            return found
    raise ArithmeticError(f"found {inside.sum()} of {held} eigenvalues between {low} and {high}")


def _rayleigh_ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenpairs of the matrix within the span of the basis, by rising eigenvalue."""
    orthonormal, _ = np.linalg.qr(basis)
    values, turned = np.linalg.eigh(orthonormal.T @ matrix @ orthonormal)
    return values, orthonormal @ turned
