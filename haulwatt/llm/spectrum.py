"""Leading eigenpairs of a covariance matrix, by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem, ch. 3-4).

By Sylvester's law of inertia, the number of eigenvalues above a shift equals the number of positive entries of D in
the L D L^T factorization of the shifted matrix. Bisection on that count isolates an eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify its index.
"""

from __future__ import annotations

import math

import numpy as np

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error.
NEGLIGIBLE_SHARE = 1e-11

_EPSILON = float(np.finfo(float).eps)
_MIN_PIVOT = 1e-290
_MAX_STEPS = 200


def _tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tridiagonalize by Householder reflections, and return the diagonal and the magnitudes of the subdiagonal."""
    work = matrix.copy()
    subdiagonal = np.zeros(len(matrix))
    for row in range(1, len(work)):
        reflector = work[row:, row - 1]
        submatrix = work[row:, row:]
        subdiagonal[row] = np.linalg.norm(reflector)
        if subdiagonal[row] > _EPSILON**2:
            reflector[0] += math.copysign(subdiagonal[row], reflector[0])
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            update = 2 * (product - (reflector @ product) * reflector)
            submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
                [update, reflector]
            )
    return work.diagonal(), subdiagonal


class Spectrum:
    """The eigenvalues of a positive semi-definite matrix of trace 1, indexed from 1 in descending order."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self.resolution = 8 * _EPSILON * len(matrix)
        # Reflections preserve the inertia at every shift, and the tridiagonal form factorizes stably without pivoting.
        diagonal, subdiagonal = _tridiagonalize(matrix)
        self._rows = list(zip(diagonal.tolist(), (subdiagonal**2).tolist()))

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift``, as the positive pivots in L D L^T of ``matrix - shift * I``."""
        count, pivot = 0, 1.0
        for diagonal, subdiagonal_squared in self._rows:
            pivot = diagonal - shift - subdiagonal_squared / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            count += pivot > 0
        return count

    def certifies(self, index: int, value: float) -> bool:
        """Check whether the eigenvalue at ``index`` lies within ``resolution`` of ``value``."""
        return (
            self.count_above(value + self.resolution)
            < index
            <= self.count_above(value - self.resolution)
        )

    def isolate(self, index: int) -> tuple[float, float]:
        """Return an interval containing only the eigenvalue at ``index`` and any equal to it within ``resolution``."""
        low, high = -self.resolution, 1 + self.resolution
        while (
            high - low > self.resolution
            and self.count_above(low) - self.count_above(high) > 1
        ):
            low, high = self._halved(index, low, high)
        return low, high

    def _halved(self, index: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high) if self.count_above(midpoint) >= index else (low, midpoint)
        )

    def eigenpair(self, prev_vectors: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the next eigenpair, given the preceding unit eigenvectors as the rows of ``prev_vectors``.

        The new eigenvector is orthogonal to them. A Rayleigh quotient outside the interval is converging to another
        eigenvalue, so the midpoint is used as the shift instead. The interval is bisected at every step, which
        guarantees convergence.
        """

        def deflate(vector: np.ndarray) -> np.ndarray:
            return vector - prev_vectors.T @ (prev_vectors @ vector)

        index = len(prev_vectors) + 1
        low, high = self.isolate(index)
        vector = deflate(
            np.random.default_rng(index).standard_normal(len(self._matrix))
        )
        value, was_close = math.nan, False
        for _ in range(_MAX_STEPS):
            vector = deflate(
                deflate(
                    self._solve(
                        value if low <= value <= high else (low + high) / 2, vector
                    )
                )
            )
            vector /= np.linalg.norm(vector)
            product = self._matrix @ vector
            value = float(vector @ product)
            is_close = (
                np.linalg.norm(deflate(product - value * vector)) <= self.resolution
            )
            if was_close and is_close and self.certifies(index, value):
                return value, vector
            was_close = is_close
            low, high = self._halved(index, low, high)
        raise ArithmeticError(f"eigenvalue {index} could not be certified")

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Run one step of inverse iteration.

        The shift is perturbed by a few machine epsilons so that no copy of a repeated eigenvalue is favoured.
        """
        shift += 4 * _EPSILON
        try:
            return np.linalg.solve(self._matrix - shift * np.eye(len(vector)), vector)
        except np.linalg.LinAlgError:
            return self._solve(shift, vector)


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Negligible eigenvalues are omitted, so there can be fewer. Repeated eigenvalues get orthogonal vectors from their
    shared eigenspace. Each vector's largest-magnitude entry is positive.
    """
    values = []
    vectors = np.empty((0, len(covariance)))
    trace = float(np.trace(covariance))
    if trace > 0:
        spectrum = Spectrum(covariance / trace)
        for _ in range(min(count, spectrum.count_above(NEGLIGIBLE_SHARE))):
            value, vector = spectrum.eigenpair(vectors)
            values.append(value * trace)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.minimum.accumulate(np.array(values)), vectors
