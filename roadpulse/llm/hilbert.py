"""Randomly projected and shifted Hilbert curves that tend to map nearby vectors to nearby keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62
_QUANTILES = np.linspace(0, 1, 65)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, with ``bits`` bits per coordinate.

    From the coarsest level down, the lower bits are inverted or swapped to match the orientation of the cell's
    sub-cube (Skilling, 2004). This leaves the Gray-coded index, with its bits interleaved across the axes.
    """
    axes = cells.astype(np.int64)
    keys = np.zeros(axes.shape[1], np.int64)
    parity = 0
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - bit)
            axes[0] ^= swap_mask | low_mask * bit
            axis ^= swap_mask
            parity = parity ^ bit
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """Projects vectors onto orthogonal ``directions``, normalises each axis by ``quantiles``, and adds ``shifts``.

    Neighbours separated by a cell boundary on one curve are likely to share a cell on another.
    """

    directions: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_axes: int, rng: np.random.Generator
    ) -> HilbertCurve:
        directions = np.linalg.qr(
            rng.normal(
                size=(sample.shape[1], min(num_axes, sample.shape[1], _KEY_BITS))
            )
        )[0].T
        return cls(
            directions,
            np.quantile(directions @ sample.T, _QUANTILES, axis=1).T,
            rng.random(len(directions)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(_KEY_BITS // len(self.directions), 31)
        ranks = [
            np.interp(row, knots, _QUANTILES)
            for row, knots in zip(self.directions @ vectors.T, self.quantiles)
        ]
        return hilbert_keys(
            (np.array(ranks) + self.shifts[:, None]) * 2 ** (bits - 1), bits
        )
