"""Hilbert curves through random projections of vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60
_MAX_AXES = 15
_MAX_AXIS_BITS = 20
# Fraction of the cube's side. Shifts vary the cell boundaries, so nearby points are rarely split on every curve.
_MAX_SHIFT = 0.125
# Slope at which the logistic function best approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each key bit is the prefix XOR of the input bits.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class ShiftedCurves:
    """Hilbert curves, each with its own orthogonal ``projections`` (scaled to unit variance) and grid ``shifts``."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> "ShiftedCurves":
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        n_axes = min(dimension, _MAX_AXES)
        centre = sample.mean(axis=0)
        directions = np.linalg.qr(rng.normal(size=(n_curves, dimension, n_axes))).Q
        stddevs = ((sample - centre) @ directions).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, n_axes))
        return cls(centre, directions / np.where(stddevs > 0, stddevs, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of ``vectors``, one row per curve.

        A sigmoid maps coordinates into the unit cube, so vectors outside the sample's range also get valid keys.
        """
        bits = min(_KEY_BITS // self.shifts.shape[1], _MAX_AXIS_BITS)
        centred, keys = vectors - self.centre, []
        for projection, shift in zip(self.projections, self.shifts):
            unit_coords = (
                1 + np.tanh(centred @ projection * (_LOGISTIC_SLOPE / 2))
            ) / 2
            keys.append(
                hilbert_keys(
                    (unit_coords + shift) / (1 + _MAX_SHIFT) * (1 << bits), bits
                )
            )
        return np.array(keys)
