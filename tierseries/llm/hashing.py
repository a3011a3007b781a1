"""Fast 64-bit hashes of byte ranges, for feature hashing and candidate generation.

Collisions are possible, so equal hashes do not guarantee equal content.
"""

import numpy as np

# Odd multipliers with well-distributed bits.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that maps similar inputs to dissimilar outputs."""
    mixed = values.astype(np.uint64, copy=False) * _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed


class RangeHasher:
    """Polynomial rolling hash of any byte range in constant time, after one pass over the data."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, powers[:-1], out=self._sums[1:])
        self._sums.cumsum(out=self._sums)
        powers *= np.uint64(pow(_BASE, -len(powers), 2**64))
        self._inverse_powers = powers[::-1]

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
