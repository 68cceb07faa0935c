"""Places of points on a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (integers below ``2 ** bits``).

    The usual way from coordinates to the curve: undo the turns of the sub-cubes from the coarsest bit
    to the finest, take the Gray code, and interleave the bits. At most 63 bits in all.
    """
    x = cells.T.astype(np.int64).copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for d in range(dimensions):
            inverted = (x[d] >> level & 1).astype(bool)
            swap = np.where(inverted, 0, (x[0] ^ x[d]) & lower)
            x[0] = np.where(inverted, x[0] ^ lower, x[0] ^ swap)
            x[d] ^= swap
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dimensions):
            keys = keys << 1 | (x[d] >> level & 1)
    return keys
