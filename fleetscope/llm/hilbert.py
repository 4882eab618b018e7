"""Hilbert curve indices, computed with the transposition method of Skilling (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``.

    Coordinates must be in ``[0, 2**bits)`` and use at most 63 bits in total. Cells with
    consecutive keys are neighbours in the grid.
    """
    axes = cells.T.astype(np.int64)
    # From coarse to fine, undo the reflection and rotation of each sub-cube within its parent.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
