"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

Eigenvalue counts by inertia choose intervals that end in gaps of the spectrum.  In each, a
quadrature of shifted complex solves around the interval projects random vectors onto its
eigenvectors, Rayleigh-Ritz extracts them, and the counts prove that none is missing.
"""

from __future__ import annotations

import numpy as np

QUADRATURE = 8
MOST_STEPS = 100
#: error of one product of numbers up to one
ROUNDING = 1e-16
#: eigenvalues below this share of the largest possible one count as zero
NEGLIGIBLE = 1e-12
#: eigenvalues in one interval, unless more lie too close together to be parted
PER_INTERVAL = 8


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues."""
    a, side = matrix.copy(), np.zeros(max(0, len(matrix) - 1))
    for k in range(len(a) - 1):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        side[k] = length
        mirror[0] += length if mirror[0] >= 0 else -length
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            rest = a[k + 1 :, k + 1 :]
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return np.diag(a), side


def counts_above(matrix: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are larger than each shift, by the signs of the pivots."""
    diagonal, side = _tridiagonal(matrix)
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for value, link in zip(diagonal[1:], side, strict=True):
        pivot = np.where(abs(pivot) < tiny, -tiny, pivot)
        pivot = value - shifts - link * link / pivot
        count += pivot > 0
    return count


def _intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down, with their number of eigenvalues, that hold ``wanted`` or more."""
    top = abs(matrix).sum(axis=1).max() * 1.01
    edges = np.geomspace(top, top * NEGLIGIBLE, 8192)
    counts = counts_above(matrix, edges)
    # between eigenvalues the count stays the same; the middle of the longest such stretch parts them best
    starts = np.flatnonzero(np.diff(counts, prepend=-1))
    lengths = np.diff(starts, append=len(counts))
    found, high, above = [], edges[lengths[0] - 1] * 1.1, 0
    while above < min(wanted, counts[-1]):
        within = np.flatnonzero((counts[starts] > above) & (counts[starts] <= above + PER_INTERVAL))
        if not len(within):
            within = np.flatnonzero(counts[starts] > above)[:1]
        last = within[-1] if counts[starts[within[-1]]] == counts[-1] else within[np.argmax(lengths[within])]
        low = (edges[starts[last]] + edges[starts[last] + lengths[last] - 1]) / 2
        count = int(counts[starts[last]])
        found.append((float(low), float(high), count - above))
        high, above = low, count
    return found


def _within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE)
    around = np.exp(0.5j * np.pi * (1 - nodes))
    size, one = len(matrix), np.eye(len(matrix))
    guess = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    before = np.inf
    for _ in range(MOST_STEPS):
        projected = np.zeros_like(guess)
        for turn, weight in zip(around, weights, strict=True):
            solved = np.linalg.solve((centre + radius * turn) * one - matrix, guess)
            projected += weight / 2 * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        guess = basis @ mixed
        inside = (values > low) & (values < high)
        found = guess[:, inside]
        error = np.linalg.norm(matrix @ found - found * values[inside])
        if inside.sum() == count and (error < size * ROUNDING or before / 2 <= error < 100 * size * ROUNDING):
            return found
        before = error
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside.sum()} vectors were found")


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer.
    """
    scale = abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = (matrix + matrix.T) / (2 * scale)
    vectors = np.hstack([_within(matrix, *interval) for interval in _intervals(matrix, wanted)])
    basis = np.linalg.qr(vectors)[0]
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted] * scale, (basis @ mixed)[:, ::-1][:, :wanted]
