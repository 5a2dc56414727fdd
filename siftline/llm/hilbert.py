"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell, given as a row of coordinates of `bits` bits each.

    Cells with consecutive keys share a face. A cell's coordinates must fit in 63 bits in total.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            reflect = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - reflect))
            axis ^= swap_mask
            axes[0] ^= swap_mask | (low_mask * reflect)

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code. XOR with the previous key bit to decode it.
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys
