"""64-bit hashes of any stretch of a byte array, from one pass over it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


class Stretches:
    """Hashes of stretches of ``data``, bytes or 64-bit hashes; equal ones have equal hashes wherever
    they stand."""

    def __init__(self, data: np.ndarray):
        size = 1 << (len(data) + 1).bit_length()  # few sizes, so that the powers are reused
        self.sums = np.append(np.uint64(0), np.cumsum((BYTES[data] if data.dtype == np.uint8 else data) * powers(int(STEP), size)[:len(data)]))
        self.undo = powers(int(BACK), size)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.undo[starts])

    def runs(self, length: int) -> np.ndarray:
        """The hashes of all stretches of one length, in order."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.undo[:n])
