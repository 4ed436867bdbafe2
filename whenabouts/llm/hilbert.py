"""Hilbert curve indexing. Points that are close along the curve are also close in space."""

from __future__ import annotations

import numpy as np

KEY_BITS = 63


def hilbert_keys(points: np.ndarray, max_abs: int) -> np.ndarray:
    """Return the Hilbert key of each integer point (one per row) in the cube from ``-max_abs`` to ``max_abs``.

    Keys have 63 bits, so they only distinguish the leading bits of the first 63 coordinates.
    """
    points = points[:, :KEY_BITS]
    coord_bits = max_abs.bit_length() + 1
    bits = min(coord_bits, KEY_BITS // points.shape[1])
    return hilbert_indices(
        (points + 2 ** (coord_bits - 1)) >> (coord_bits - bits), bits
    )


def hilbert_indices(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell in a grid with side length ``2 ** bits`` (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            # If this level's bit is set, invert the first axis's low bits. Otherwise swap them with this axis's.
            invert_mask = -(axis >> level & 1) & low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
