"""Binary quantization of unit vectors, with unbiased inner-product estimates and error bounds.

A code holds the sign bits of a randomly rotated vector; its correction factor is the cosine
similarity between the two. Inverting the rotation and dividing by that factor gives an unbiased
estimate of the vector, with an error predicted by the factor (Gao and Long, "RaBitQ", 2024). Each
vector gets two codes from independent rotations, so the inner product of one vector's first
estimate and another's second is also unbiased and needs neither full vector.

Additional rotations hash each vector to one cell per table using cross-polytope LSH, based on its
nearest half-axes (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). Similar
vectors are likely to collide in some table, and only colliding vectors are compared. For the same
cell count, this misses fewer similar pairs than sign-bit LSH, so fewer tables need to be shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MOST_BITS_PER_FRAME = 7
_TRIAL_BATCHES = 40
_TRIAL_PAIRS = 1000
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class Quantizer:
    """Computes binary codes and LSH cells for unit vectors.

    ``rotations`` holds two matrices of shape (dimension, code bits). ``frames`` holds each hash
    table's projection matrices, whose columns are orthonormal axes.
    """

    rotations: np.ndarray
    frames: list[list[np.ndarray]]

    @staticmethod
    def random(
        dimension: int, code_bits: int, n_tables: int, cell_bits: int, seed: int
    ) -> Quantizer:
        """Create a random quantizer with at least one bit per dimension, zero-padding to fit."""
        rng = np.random.default_rng(seed)
        n_bits = 8 * math.ceil(max(code_bits, dimension) / 8)
        rotations = np.array([_random_axes(rng, n_bits, dimension).T for _ in range(2)])
        sizes = _frame_sizes(dimension, cell_bits)
        frames = [
            [_random_axes(rng, dimension, n) for n in sizes] for _ in range(n_tables)
        ]
        return Quantizer(rotations, frames)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two bit-packed codes and their correction factors."""
        rotated = (unit_vectors.astype(np.float32) @ self.rotations).transpose(1, 0, 2)
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(rotated.shape[2])
        return np.packbits(rotated > 0, axis=2).reshape(len(unit_vectors), -1), factors

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in every hash table."""
        vectors = vectors.astype(np.float32)
        cells = np.zeros((len(self.frames), len(vectors)), np.int64)
        for cell_ids, frames in zip(cells, self.frames):
            for axes in frames:
                cell_ids[:] = cell_ids * 2 * axes.shape[1] + _nearest_half_axis(
                    vectors @ axes
                )
        return cells.T

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both estimates of each vector and their per-direction error variances."""
        n_bits = self.rotations.shape[2]
        sign_bits = (
            np.unpackbits(codes).reshape(len(factors), 2, n_bits).transpose(1, 0, 2)
        )
        unrotated = (sign_bits.astype(np.float32) - 0.5) @ self.rotations.transpose(
            0, 2, 1
        )
        vectors = unrotated * (2 / math.sqrt(n_bits) / factors.T)[:, :, None]
        return vectors, np.maximum(1 / factors.T**2 - 1, 0) / (n_bits - 1)

    def error(
        self, variance_a: np.ndarray, variance_b: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard error of inner-product estimates at the given true cosine."""
        cross_term = variance_a * variance_b * (self.rotations.shape[1] - 1)
        return np.sqrt((variance_a + variance_b) * (1 - cosine**2) + cross_term)


def required_table_count(
    dimension: int, cell_bits: int, cosine: float, recall: float
) -> int:
    """Return how many tables a pair at ``cosine`` needs to collide with probability ``recall``."""
    sizes = _frame_sizes(dimension, cell_bits)
    p_collision = math.prod(
        _collision_probability_bound(dimension, size, cosine) for size in sizes
    )
    return (
        1
        if p_collision == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-p_collision))
    )


def _frame_sizes(dimension: int, cell_bits: int) -> list[int]:
    """Return the axis count per frame, so that half-axes combine into 2 ** ``cell_bits`` cells."""
    max_bits = min(_MOST_BITS_PER_FRAME, dimension.bit_length())
    return [
        1 << min(max_bits, remaining) - 1
        for remaining in range(cell_bits, 0, -max_bits)
    ]


def _random_axes(rng: np.random.Generator, dimension: int, n_axes: int) -> np.ndarray:
    q, r = np.linalg.qr(rng.standard_normal((dimension, n_axes)))
    return (q * np.sign(np.diagonal(r))).astype(np.float32)


def _nearest_half_axis(projections: np.ndarray) -> np.ndarray:
    axis = np.abs(projections).argmax(axis=1)
    return 2 * axis + (projections[np.arange(len(projections)), axis] > 0)


def _collision_probability_bound(dimension: int, n_axes: int, cosine: float) -> float:
    """Return a lower confidence bound on the per-frame collision probability at ``cosine``.

    There is no closed form. A fixed pair in a random frame is equivalent to a random pair in a
    fixed frame, so a Monte Carlo simulation can estimate the probability without input data.
    """
    if dimension == 1:
        return 1.0
    rng, collisions = np.random.default_rng(0), []
    for _ in range(_TRIAL_BATCHES):
        u, orthogonal = rng.standard_normal((2, _TRIAL_PAIRS, dimension))
        u /= np.linalg.norm(u, axis=1, keepdims=True)
        orthogonal -= u * (orthogonal * u).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        v = cosine * u + math.sqrt(1 - cosine**2) * orthogonal
        collisions.append(
            _nearest_half_axis(u[:, :n_axes]) == _nearest_half_axis(v[:, :n_axes])
        )
    return np.mean(collisions) - _STANDARD_ERRORS * np.std(collisions) / math.sqrt(
        np.size(collisions)
    )
