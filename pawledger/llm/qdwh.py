"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of ``matrix - shift * I`` shares the matrix's eigenvectors, with eigenvalue 1 above the
shift and -1 below it. It therefore yields the projector onto the upper part of the spectrum. The range of that
projector and its complement are invariant subspaces, which are split recursively until each holds a single eigenvalue.
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Six iterations suffice for any matrix that is not singular to working precision.
MAX_HALLEY_STEPS = 12
MAX_SHIFTS = 30


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a symmetric matrix's orthogonal polar factor by QR-based dynamically weighted Halley (QDWH) iteration."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    for _ in range(MAX_HALLEY_STEPS):
        a, b, c = _halley_weights(lower_bound)
        basis, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        updated = (
            b / c * factor + (a - b / c) / math.sqrt(c) * basis[:size] @ basis[size:].T
        )
        previous = factor
        factor = (updated + updated.T) / 2
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
        if 1 - lower_bound <= 10 * EPSILON and np.linalg.norm(
            factor - previous
        ) <= math.cbrt(EPSILON):
            break
    return factor


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns, each with its largest-magnitude entry positive."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    scaled = matrix / scale
    rng = np.random.default_rng(0)
    tolerance = 10 * math.sqrt(size) * EPSILON * np.linalg.norm(scaled)
    values = []
    vectors = []
    subspaces = [(scaled, np.eye(size))]
    while subspaces:
        block, basis = subspaces.pop()
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            values.append(block.diagonal())
            vectors.append(basis)
            continue
        for sub_basis in _split_invariant_subspaces(block, tolerance, rng):
            projected = sub_basis.T @ block @ sub_basis
            subspaces.append(((projected + projected.T) / 2, basis @ sub_basis))
    values = np.concatenate(values)
    vectors = np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    return values[order] * scale, (vectors * signs)[:, order]


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Compute the weights that map singular values in ``[lower_bound, 1]`` as close to 1 as possible."""
    gamma = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = math.sqrt(1 + gamma)
    a = (
        root
        + math.sqrt(8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root))
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_invariant_subspaces(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift near the middle of the spectrum.

    If the shift coincides with an eigenvalue or lies outside the spectrum, retry with a random shift near the mean.
    """
    size = len(block)
    identity = np.eye(len(block))
    mean = block.diagonal().mean()
    shift = np.median(block.diagonal())
    spread = np.linalg.norm(block - mean * identity) / size
    for _ in range(MAX_SHIFTS):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            initial_basis, _ = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            )
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ initial_basis, mode="complete")[0], [rank]
            )
            if np.linalg.norm(lower_basis.T @ block @ upper_basis) <= tolerance:
                return upper_basis, lower_basis
        shift = mean + spread * rng.uniform(-1, 1)
    raise np.linalg.LinAlgError("No shift splits the spectrum.")
