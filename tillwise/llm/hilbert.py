"""Positions of points on a Hilbert curve through a space of any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``points`` (components below 2 ** ``bits``) on the curve, as bytes
    that sort in curve order. Neighbours on the curve are neighbours in space."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            # Turn or mirror the cell that holds the point, as seen from the level below.
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(upper, lower, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    digits = np.stack([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    packed = np.packbits(digits.reshape(-1, axes.shape[1]).astype(np.uint8), axis=0)
    return [column.tobytes() for column in packed.T]
