"""Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).

A matrix-free solver for the leading eigenvectors of a covariance matrix, which is accessed only through products
with tall, skinny matrices. Each product costs one pass over the data. All matrices in this module have one row per
dimension and a few dozen columns.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Residual tolerances relative to the largest eigenvalue: the target, and a fallback for when rounding stalls progress.
TOLERANCE, ROUNDING_TOLERANCE = 1e-14, 1e-11
# Limit the filter's degree and amplification so that QR can still separate the filtered vectors.
MAX_DEGREE, MAX_GROWTH = 8, 1e9
LANCZOS_STEPS = 24


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors, and the maximum residual norm ``|Vq - eq|``."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def leading_eigenpairs(
    matmul: LinearOperator,
    dimensions: int,
    num_components: int,
    max_passes: int,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the top ``num_components`` eigenpairs.

    Filters, orthonormalises and rotates a random basis until the residuals are within tolerance. The basis is
    oversampled by 50% so that repeated eigenvalues at the cutoff do not slow convergence. Each eigenvector's
    largest-magnitude entry is positive. Raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    rng = np.random.default_rng(seed)
    basis = np.linalg.qr(
        rng.standard_normal((dimensions, num_components + max(num_components // 2, 4)))
    ).Q
    covariance = _LanczosProbeOperator(matmul, rng.standard_normal(dimensions))
    prev_residual = np.inf
    while covariance.passes < max_passes:
        eigenvalues, basis, product, residuals = _rayleigh_ritz(
            basis, covariance(basis)
        )
        residual = residuals[:num_components].max()
        if (
            residual <= TOLERANCE * eigenvalues[0]
            or prev_residual <= residual <= ROUNDING_TOLERANCE * eigenvalues[0]
        ):
            signs = np.sign(
                basis[np.abs(basis).argmax(axis=0), np.arange(len(eigenvalues))]
            )
            return Eigenpairs(
                eigenvalues[:num_components],
                (basis * signs)[:, :num_components],
                float(residual),
                covariance.passes,
            )
        num_locked = int(np.argmax(residuals > TOLERANCE * eigenvalues[0]))
        filtered = _chebyshev_filter(
            covariance, basis, product, eigenvalues, num_locked
        )
        basis = np.linalg.qr(np.hstack([basis[:, :num_locked], filtered])).Q
        prev_residual = residual
    raise RuntimeError(
        f"The components are not certified after {max_passes} passes; raise max_passes."
    )


class _LanczosProbeOperator:
    """Operator wrapper that counts passes and adds a Lanczos vector to each to estimate the smallest eigenvalue."""

    def __init__(self, matmul: LinearOperator, start: np.ndarray):
        self.passes = 0
        self._multiply = matmul
        self._direction = start
        self._probes = self._images = np.empty((len(start), 0))

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        self.passes += 1
        if self.passes > min(LANCZOS_STEPS, len(matrix)):
            return self._multiply(matrix)
        probe = np.linalg.qr(np.column_stack([self._probes, self._direction])).Q[:, -1]
        product = self._multiply(np.column_stack([matrix, probe]))
        self._direction = product[:, -1]
        self._probes = np.column_stack([self._probes, probe])
        self._images = np.column_stack([self._images, self._direction])
        return product[:, :-1]

    def least_eigenvalue(self, upper_bound: float) -> float:
        """Estimate a lower bound on the smallest eigenvalue.

        The estimate only tunes the filter, so a poor one costs extra passes but does not affect accuracy.
        """
        eigenvalues, _, _, residuals = _rayleigh_ritz(self._probes, self._images)
        return max(0.0, min(eigenvalues[-1], upper_bound) - residuals[-1])


def _rayleigh_ritz(basis: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values (descending), vectors, operator products and residual norms for an orthonormal basis."""
    eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
    eigenvalues = eigenvalues[::-1]
    basis = basis @ rotation[:, ::-1]
    product = product @ rotation[:, ::-1]
    return (
        eigenvalues,
        basis,
        product,
        np.linalg.norm(product - basis * eigenvalues, axis=0),
    )


def _chebyshev_filter(
    covariance: _LanczosProbeOperator,
    basis: np.ndarray,
    product: np.ndarray,
    eigenvalues: np.ndarray,
    num_locked: int,
) -> np.ndarray:
    """Apply a Chebyshev polynomial that stays in [-1, 1] below the smallest Ritz value and grows fastest above it.

    The first ``num_locked`` vectors have converged and are projected out so that they do not dominate the others.
    """
    lower_bound = covariance.least_eigenvalue(eigenvalues[-1])
    locked_basis = basis[:, :num_locked]
    centre = (eigenvalues[-1] + lower_bound) / 2
    radius = max((eigenvalues[-1] - lower_bound) / 2, TOLERANCE * eigenvalues[0])
    growth_rate = np.arccosh(max((eigenvalues[num_locked] - centre) / radius, 2))
    degree = int(np.clip(np.log(MAX_GROWTH) / growth_rate, 1, MAX_DEGREE))

    def shift_and_deflate(vectors: np.ndarray, cov_vectors: np.ndarray) -> np.ndarray:
        shifted = (cov_vectors - centre * vectors) / radius
        return shifted - locked_basis @ (locked_basis.T @ shifted)

    previous = basis[:, num_locked:]
    current = shift_and_deflate(basis[:, num_locked:], product[:, num_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, covariance(current)) - previous,
        )
    return current
