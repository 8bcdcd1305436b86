"""Runs of four bytes of a text, hashed to a fixed number of buckets."""

from __future__ import annotations

import numpy as np

BITS = 16
BUCKETS = 1 << BITS
WIDTH = 4


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the run that starts at each byte of ``data``, but for the last three."""
    if len(data) < WIDTH:
        return np.zeros(0, np.uint32)
    runs = data[:-3].astype(np.uint32)
    for i in (1, 2, 3):
        runs |= data[i:len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    return runs * np.uint32(2654435761) >> np.uint32(32 - BITS)


def spans(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts that lie end to end at ``ends``: where their runs begin and stop. Runs that
    reach into the next text are left out; a text under four bytes has none."""
    return ends[:-1], np.maximum(ends[:-1], ends[1:] - WIDTH + 1)


def means(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text the mean of its runs' values, 0 if it has none."""
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    begin, stop = (x.clip(0, len(values)) for x in spans(ends))
    return (total[stop] - total[begin]) / np.maximum(stop - begin, 1)
