"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np

AXES = 15
BITS_PER_AXIS = 4
MAX_SHIFT = 0.5


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid point, given one row of coordinates per axis."""
    axes = coordinates.astype(np.int16, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.int16((1 << level) - 1)
        # Undo the reflection or axis swap applied to the curve in each quadrant.
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~reflect_mask
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the index.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def compute_curve_keys(
    unit_vectors: np.ndarray, curve_id: int, seed: int
) -> np.ndarray:
    """Return Hilbert indices of unit vectors after a per-curve random projection and shift."""
    rng = np.random.default_rng([seed, curve_id])
    shift = rng.uniform(0, MAX_SHIFT, AXES)
    projected = unit_vectors @ rng.standard_normal((unit_vectors.shape[1], AXES))
    # Projections are roughly standard normal; an approximate CDF makes them uniform on (0, 1).
    uniform_coords = (1 + np.tanh(0.85 * projected)) / 2
    grid_coords = (uniform_coords + shift) / (1 + MAX_SHIFT) * 2**BITS_PER_AXIS
    return hilbert_index(grid_coords.T, BITS_PER_AXIS)
