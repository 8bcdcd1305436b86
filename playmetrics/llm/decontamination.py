"""Find passages of benchmark items in training texts, and take them out.

The items form one generalised suffix automaton over words. A text is streamed through it word
by word; the automaton's state is the longest run of words up to here that some item holds. A
run of ``WINDOW`` words of an item, or a whole shorter item, is a hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.batches import blocks, limit_rows

WINDOW = 10
#: Words of benchmark text in one automaton. A larger benchmark is searched in several passes.
BLOCK_WORDS = 150_000
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: A-Z in lower case, and a space for every ASCII character that is no letter or digit.
LOWER = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


class Automaton:
    """A suffix automaton of several items and the items of each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next, self.link, self.length = [{}], [-1], [0]
        self.found: dict[tuple[int, int], set[str]] = {}
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.vocabulary = {word for _, words in items for word in words}
        sizes = {min(window, len(words)) for _, words in items}
        self.sizes = sorted(sizes, reverse=True)
        for name, words in items:
            size = min(window, len(words))
            for i, state, matched in self.walk(words):
                if matched >= size:
                    self.found.setdefault((self._suffix(state, size), size), set()).add(name)

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after the state ``last`` and return the state of the longer run."""
        nxt, link, length = self.next, self.link, self.length
        if word in nxt[last]:
            old = nxt[last][word]
            return old if length[old] == length[last] + 1 else self._split(last, word, old)
        new = self._state({}, 0, length[last] + 1)
        while last >= 0 and word not in nxt[last]:
            nxt[last][word] = new
            last = link[last]
        if last >= 0:
            old = nxt[last][word]
            link[new] = old if length[old] == length[last] + 1 else self._split(last, word, old)
        return new

    def _split(self, last: int, word: bytes, old: int) -> int:
        """Give the runs of ``old`` that are no longer than after ``last`` a state of their own."""
        copy = self._state(dict(self.next[old]), self.link[old], self.length[last] + 1)
        self.link[old] = copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, nxt: dict, link: int, length: int) -> int:
        self.next.append(nxt)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a longer run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, words: list[bytes]):
        """For each word its index, the state after it and the length of the match up to it."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield i, state, matched

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a hit, and the items hit."""
        hit, items = np.zeros(len(words), bool), set()
        if not self.sizes:
            return hit, items
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False)).tolist()
        for begin, stop in zip(edges[::2], edges[1::2]):
            if stop - begin < self.sizes[-1]:
                continue  # shorter than any window
            for i, state, matched in self.walk(words[begin:stop]):
                for size in self.sizes:
                    if matched >= size and (names := self.found.get((self._suffix(state, size), size))):
                        hit[begin + i + 1 - size:begin + i + 1] = True
                        items |= names
        return hit, items


def find(df: DataFrame, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
         text_col: str = "text", keep: list[str] | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``row`` (a struct of the input's columns), ``text``, ``n_words``, ``spans`` (first and last
    word, counted from 0, of each unbroken run of hit words) and ``items`` (ids as strings, sorted).

    Null texts and items without words match nothing; an item without an id is called "".
    The driver holds one block of the benchmark at a time. With several blocks the results are
    written to the checkpoint folder after each, so that one block is in memory at a time.
    """
    items = benchmark.select(F.coalesce(benchmark[item_col].cast("string"), F.lit("")).alias("item"), benchmark[item_text_col].alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + size // (4 * block_words)
    found = limit_rows(df).select(F.struct(*[df[c] for c in (df.columns if keep is None else keep)]).alias("row"), df[text_col].cast("string").alias("text"),
                      F.lit(0).cast("long").alias("n_words"), F.array().cast("array<array<long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for k in range(n_blocks):
        if k:
            found = found.checkpoint()
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).collect()
        shared = df.sparkSession.sparkContext.broadcast(Automaton((r["item"], words_of(r["text"])) for r in part))
        found = found.mapInArrow(lambda batches, shared=shared: search_batches(batches, shared.value), found.schema)
    return found


def search_batches(batches, automaton: Automaton):
    for block in blocks(batches):
        counts, spans, items = [], [], []
        for text, old_spans, old_items in zip(*(block[c].to_pylist() for c in ("text", "spans", "items"))):
            words = words_of(text)
            hit, names = automaton.search(words)
            for first, last in old_spans:
                hit[first:last + 1] = True
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)) if hit.any() else np.zeros(0, int)
            counts.append(len(words))
            spans.append([[a, b - 1] for a, b in edges.reshape(-1, 2).tolist()])
            items.append(sorted(names.union(old_items)))
        yield pa.RecordBatch.from_arrays([block["row"], block["text"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                                          pa.array(items, pa.list_(pa.string()))], names=["row", "text", "n_words", "spans", "items"])


def hit_words():
    """The number of words in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0] + 1)


def remove(found: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Take the hit words, and what stands between them, out of the texts that ``find`` returned,
    and drop texts with more than ``max_share`` of their words hit. Returns ``row`` and ``text``."""
    kept = found.filter(hit_words() <= max_share * F.col("n_words")).select("row", "text", "spans")

    def run(batches):
        for batch in batches:
            texts = [without(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])

    return kept.select("row", "text", "spans").mapInArrow(run, kept.drop("spans").schema)


def without(text: str, spans: list[list[int]]) -> str:
    """A text without the given runs of words."""
    raw = text.encode()
    places, parts, at = [m.span() for m in WORD.finditer(raw)], [], 0
    for first, last in spans:
        parts.append(raw[at:places[first][0]])
        at = places[last][1]
    return b"".join([*parts, raw[at:]]).decode()
