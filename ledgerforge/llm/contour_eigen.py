"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

An interval of eigenvalues is picked out by the integral of the resolvent around it. Quadrature
turns the integral into a sum of shifted inverses, which keeps the directions inside the interval
and damps all others. Applying it to a few vectors and solving the small projected problem
(Rayleigh-Ritz) is repeated until the residuals vanish. The inertia of shifted matrices, counted on
a tridiagonal form, says how many eigenvalues each interval holds, so none is missed.
"""

from __future__ import annotations

import numpy as np

NODES = 12
INTERVAL_VALUES = 8
SPARE_VECTORS = 8
ROUNDS = 200


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    rest, diagonal, side = matrix.astype(np.float64), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        side.append(-np.copysign(np.linalg.norm(mirror), mirror[0]))
        mirror[0] -= side[-1]
        rest = rest[1:, 1:]
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            pull = 2 * (rest @ mirror)
            pull -= (mirror @ pull) * mirror
            rest = rest - np.outer(mirror, pull) - np.outer(pull, mirror)
    return np.array([*diagonal, *rest.ravel()]), np.array(side)


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: the positive pivots of its elimination."""
    diagonal, side = bands
    positive, pivot = 0, 1.0
    for entry, beside in zip((diagonal - shift).tolist(), [0.0, *(side * side).tolist()]):
        pivot = (entry - beside / pivot) or 1e-300
        positive += pivot > 0
    return positive


def _intervals(bands: tuple[np.ndarray, np.ndarray], low: float, high: float, above_low: int, above_high: int, least: float):
    """Cut an interval until each part holds few eigenvalues or only a tight cluster."""
    if above_low - above_high <= INTERVAL_VALUES or high - low <= least:
        return [(low, high, above_low - above_high)] if above_low > above_high else []
    middle = (low + high) / 2
    above = count_above(bands, middle)
    return (_intervals(bands, middle, high, above, above_high, least)
            + _intervals(bands, low, middle, above_low, above, least))


def _inside(matrix: np.ndarray, low: float, high: float, count: int, scale: float) -> np.ndarray:
    """Eigenvectors (columns) of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    project = np.zeros((size, size))
    for angle in np.pi * (np.arange(NODES) + 0.5) / NODES:
        turn = np.exp(1j * angle)
        project += (turn * np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix)).real * radius / NODES
    vectors = np.random.default_rng(5).standard_normal((size, min(size, 2 * count + SPARE_VECTORS)))
    last = np.inf
    for _ in range(ROUNDS):
        basis = np.linalg.qr(project @ vectors)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        chosen = np.argsort(np.abs(values - centre), kind="stable")[:count]
        residual = np.abs(matrix @ vectors[:, chosen] - vectors[:, chosen] * values[chosen]).max()
        if residual <= 1e-14 * scale or residual <= 1e-11 * scale and residual > last / 2:
            return vectors[:, chosen]
        last = residual
    raise ArithmeticError(f"eigenvectors between {low} and {high} did not converge")


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors.

    Eigenvalues that are zero up to rounding are left out, so fewer may return. Eigenvectors are
    columns, signed so that their largest entry is positive.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if scale == 0:
        return np.zeros(0), np.zeros((size, 0))
    bands = tridiagonal(matrix)
    low, high = 1e-13 * size * scale, 1.01 * scale
    above = count_above(bands, low)
    count = min(count, above)
    top, least = high, 1e-9 * scale
    while above > count and top - low > least:
        middle = (low + top) / 2
        reached = count_above(bands, middle)
        if reached >= count:
            low, above = middle, reached
        else:
            top = middle
    parts = [_inside(matrix, *part, scale) for part in _intervals(bands, low, high, above, 0, 1e-6 * scale)]
    basis = np.linalg.qr(np.column_stack(parts))[0] if parts else np.zeros((size, 0))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    vectors = basis @ turned[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs
