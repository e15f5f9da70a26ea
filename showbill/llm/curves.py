"""Hilbert curve indexing of randomly projected and shifted vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of axes and bits per axis, chosen so that a key fits in a signed long.
AXES, BITS = 15, 4


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve parameters: a projection, the mean and standard deviation of the projected data, and a grid shift."""

    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        rng = np.random.default_rng(seed)
        dims = min(AXES, sample.shape[1])
        projections = np.linalg.qr(
            rng.standard_normal((num_curves, sample.shape[1], dims))
        ).Q
        projected = sample @ projections
        return cls(
            projections,
            projected.mean(axis=1),
            projected.std(axis=1) + 1e-12,
            rng.random((num_curves, dims)),
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each point on each curve, with one row per curve."""
        z_scores = (points @ self.projections - self.centres[:, None]) / self.spreads[
            :, None
        ]
        # Projections are roughly normal, so this approximate normal CDF makes them roughly uniform on [0, 1].
        uniform = (1 + np.tanh(0.85 * z_scores)) / 2
        cells = ((uniform + self.shifts[:, None]) * 2 ** (BITS - 1)).astype(np.uint8)
        return np.stack([hilbert_keys(curve_cells, BITS) for curve_cells in cells])


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row's grid cell (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.astype(np.int32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask

    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys
