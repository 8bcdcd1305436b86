"""Encode texts with a vocabulary file of the ``tokenizers`` library, a distinct piece at a time.

Two neighbouring bytes that no token of the vocabulary holds side by side can never end up in
one token, so a text may be cut between them. The pieces are encoded on their own and their
ids joined. Words repeat, so each distinct piece of a block is encoded once, and frequent ones
once in a worker's life.

A cut must leave the tokenizer's first split into words as it is. That split starts anew
before white space, and between an ASCII letter or digit and an ASCII punctuation mark,
whatever stands around them; other pairs are left together.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmetrics.llm.batches import utf8_bytes

SPACE = b" \t\n\v\f\r"


def byte_of_char() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes: a visible Latin-1
    character stands for its own byte, the other bytes follow in order from U+0100."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each token by its id."""
    of_char = byte_of_char()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        known = all(c in of_char for c in token)
        tokens[i] = bytes(map(of_char.get, token)) if known else token.encode()
    return tokens


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (first + 256 * second), whether a text may be cut between them."""
    apart = np.ones((256, 256), bool)
    for token in tokens:
        codes = np.frombuffer(token, np.uint8)
        apart[codes[:-1], codes[1:]] = False
    neutral = np.zeros((256, 256), bool)
    neutral[:, list(SPACE)] = True
    alnum = [b for b in range(128) if chr(b).isalnum()]
    marks = [b for b in range(33, 127) if b not in alnum]
    neutral[np.ix_(alnum, marks)] = True
    return (apart & neutral).T.ravel()


class PieceEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, remembered: int = 100_000):
        """``remembered``: how many distinct pieces a worker keeps the ids of."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = token_bytes(self.tokenizer)
        self.cuts = certain_cuts(self.tokens)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the n + 1 offsets of the texts in them."""
        data, ends = utf8_bytes(texts)
        starts = np.zeros(len(data) + 1, bool)
        for first in (0, 1):
            pairs = data[first:first + (len(data) - first) // 2 * 2].view("<u2")
            starts[first + 1:first + 2 * len(pairs):2] = self.cuts[pairs]
        starts[ends] = True
        edges = np.flatnonzero(starts)
        pieces = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)),
                                             pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        lengths = pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        flat = np.frombuffer(ids.buffers()[2] or b"", np.int32)[:offsets[-1]]
        return flat, offsets[np.searchsorted(edges, ends)]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The packed 32-bit ids of each piece."""
        result = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(result) if ids is None]
        coded = self.tokenizer.encode_batch_fast([pieces[i] for i in new], add_special_tokens=False)
        for i, e in zip(new, coded):
            result[i] = array("i", e.ids).tobytes()
        if len(self.known) < self.remembered:
            self.known |= {pieces[i]: result[i] for i in new}
        return result


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each vocabulary in a worker's life."""
    return PieceEncoder(path)
