"""Hilbert curve keys over multiple randomly shifted projections of a vector space."""

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 15, 4
_MAX_SHIFT = 0.25
# With this slope, the logistic function approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. The first axis of `cells` holds coordinates.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the curve's rotations and
    reflections from the coarsest level down, interleave the bits and decode the Gray code.
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_bit_set))
            axes[0] ^= swap_mask | (low_mask * is_bit_set)
            axis ^= swap_mask
    keys = np.zeros(cells.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


@dataclass(frozen=True)
class ShiftedCurves:
    """Projection direction, mean, standard deviation and random shift for each axis and curve."""

    directions: np.ndarray
    means: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "ShiftedCurves":
        """Draw a random orthogonal projection per curve and fit its scaling to unit vectors."""
        rng = np.random.default_rng(seed)
        bases = np.linalg.qr(rng.normal(size=(n_curves, sample.shape[1], _AXES)))[0]
        directions = bases.transpose(2, 0, 1).copy()
        projected = directions @ sample.T
        means = projected.mean(axis=2, keepdims=True)
        stds = projected.std(axis=2, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, means.shape)
        return cls(directions, means, np.where(stds > 0, stds, 1.0), shifts)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per unit vector and one column per curve."""
        z_scores = (self.directions @ unit_vectors.T - self.means) / self.spreads
        uniform = (1 + np.tanh(_LOGISTIC_SLOPE * z_scores / 2)) / 2
        cells = (uniform + self.shifts) / (1 + _MAX_SHIFT) * 2**_BITS
        return hilbert_keys(cells.astype(np.uint8), _BITS).T
