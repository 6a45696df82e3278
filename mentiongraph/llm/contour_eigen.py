"""The leading eigenvectors of a symmetric matrix by integrals along contours (the FEAST method).

Around an interval of eigenvalues, the integral of ``(z - matrix)^-1`` projects any vector onto their
eigenvectors. A few solves with complex shifts approximate it for a random block of vectors, and the matrix
restricted to the result gives the eigenvectors (Rayleigh-Ritz). The signs in an elimination of the shifted
matrix (its inertia) tell how many eigenvalues an interval holds, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Shifts on the upper half of a contour.
SHIFTS = 8
ROUNDS = 40
#: Eigenvalues below this share of the trace count as zero.
LEAST = 1e-11


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above any value."""

    def __init__(self, matrix: np.ndarray) -> None:
        # reflections make the matrix tridiagonal once, then each count takes one pass over its diagonals
        a = matrix.copy()
        for k in range(len(a) - 2):
            mirror = a[k + 1 :, k].copy()
            mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
            if not (length := np.linalg.norm(mirror)):
                continue
            mirror /= length
            a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
        self.diagonal, self.beside = a.diagonal().tolist(), (a.diagonal(1) ** 2).tolist()
        self.tiny = np.finfo(float).tiny / np.finfo(float).eps

    def above(self, value: float) -> int:
        pivot, count = 1.0, 0
        for entry, beside in zip(self.diagonal, [0.0, *self.beside], strict=True):
            pivot = entry - value - beside / pivot
            pivot = pivot if abs(pivot) > self.tiny else -self.tiny
            count += pivot > 0
        return count


def _project(matrix: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """``block`` projected onto the eigenvectors between ``low`` and ``high``, nearly."""
    radius, out = (high - low) / 2, np.zeros_like(block)
    for turn in np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS):
        shifted = ((low + high) / 2 + radius * turn) * np.eye(len(matrix)) - matrix
        out += (radius * turn * np.linalg.solve(shifted, block.astype(complex))).real
    return out / SHIFTS


def _within(matrix: np.ndarray, inertia: Inertia, low: float, high: float, rng: np.random.Generator) -> np.ndarray:
    """Eigenvectors, as columns, of all eigenvalues between ``low`` and ``high``."""
    wanted = inertia.above(low) - inertia.above(high)
    if not wanted:
        return np.empty((len(matrix), 0))
    # those close outside fade slowly, so the block has room for them
    margin = (high - low) / 4
    room = inertia.above(low - margin) - inertia.above(high + margin) + 4
    precise = 1e-14 * len(matrix) * np.abs(matrix).max()
    while True:
        block = rng.normal(size=(len(matrix), min(room, len(matrix))))
        for _ in range(ROUNDS):
            basis = np.linalg.qr(_project(matrix, block, low, high))[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ turned
            inside = (values > low) & (values <= high)
            found = block[:, inside]
            if inside.sum() == wanted and np.abs(matrix @ found - found * values[inside]).max() <= precise:
                return found
        if room >= len(matrix):
            raise ArithmeticError(f"found {inside.sum()} of {wanted} eigenvalues between {low} and {high}")
        room *= 2


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out, so there can be fewer. ``matrix`` is symmetric
    and has no negative eigenvalues but for rounding.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    inertia, rng = Inertia(matrix), np.random.default_rng(12)
    wanted = min(most, inertia.above(LEAST * trace))

    def border(value: float) -> float:
        """A value near ``value`` that is not itself close to an eigenvalue."""
        while inertia.above(value * (1 - 1e-7)) != inertia.above(value * (1 + 1e-7)):
            value *= 1 - 1e-6
        return value

    found, high = [], border(trace * 1.01)
    while sum(f.shape[1] for f in found) < wanted:
        # an interval that reaches down by a factor of four at most, and not far below the last one wanted
        low, top = high / 4, high
        while inertia.above(low) > 2 * wanted and top - low > 1e-3 * top:
            middle = (low + top) / 2
            low, top = (low, middle) if inertia.above(middle) < wanted else (middle, top)
        low = border(low)
        found.append(_within(matrix, inertia, low, high, rng))
        high = low
    basis = np.linalg.qr(np.hstack(found))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ turned)[:, ::-1][:, :wanted]
