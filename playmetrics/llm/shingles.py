"""Sets of hashed five-word shingles.

Words are separated by ASCII white space and compared with A-Z in lower case. A text of fewer
than five words has one shingle, all its words; one without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmetrics.llm.batches import utf8_bytes
from playmetrics.llm.rolling import STEP, Stretches, mix

SIZE = 5


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the n + 1 offsets of the texts in them."""
    data, ends = utf8_bytes(pc.ascii_lower(pc.fill_null(texts, "")))
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    before = np.append(False, inside[:-1])[:len(inside)]
    before[ends[:-1][ends[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False)[:len(inside)]
    after[ends[1:][ends[1:] > 0] - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    return Stretches(data).hashes(starts, stops), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    words, ends = word_hashes(texts)
    n = max(len(words) - SIZE + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(SIZE):
        hashes = hashes * STEP + words[i:n + i]
    hashes, found = mix(hashes), []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        if b - a >= SIZE:
            found.append(np.unique(hashes[a:b - SIZE + 1]))
        else:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = np.uint64((int(whole) * int(STEP) + int(word)) % (1 << 64))
            found.append(mix(np.array([whole], np.uint64)[:min(1, b - a)]))
    return found
