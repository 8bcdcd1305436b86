"""Tell the language of a text from high-dimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector:
the product of the first letter's vector rotated twice, the second's rotated once and the
third's. A text is the sum of its runs, a language the sum of the texts it was learned from,
and a text gets the language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playmetrics.llm.batches import blocks, map_texts

DIMENSIONS = 512
SYMBOLS = 4093  # letters share vectors beyond so many code points, which no single alphabet reaches
GAP = SYMBOLS  # stands for any run of other characters
UNKNOWN = "und"
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its symbol if it is a letter, else the gap."""
    return np.array([i % SYMBOLS if chr(i).isalpha() else GAP for i in range(0x110000)], np.int64)


@lru_cache(maxsize=1)
def vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' vectors for the first, second and third place of a run."""
    signs = np.random.default_rng(7).integers(0, 2, (SYMBOLS + 1, DIMENSIONS), np.int8) * 2 - 1
    return np.roll(signs, 2, 1), np.roll(signs, 1, 1), signs


def bundle(texts: pa.Array, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The summed vectors of the texts of each group."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    symbols, owner = letters()[points], np.repeat(np.arange(len(texts)), lengths)
    begins = np.append(True, owner[1:] != owner[:-1])[:len(symbols)]
    kept = (symbols != GAP) | begins | (np.append(GAP, symbols[:-1])[:len(symbols)] != GAP)
    symbols, owner = symbols[kept], owner[kept]
    whole = owner[2:] == owner[:-2]
    runs = (symbols[:-2] << 24 | symbols[1:-1] << 12 | symbols[2:])[whole]
    used, at = np.unique(symbols, return_inverse=True)
    if len(used) ** 3 <= 1 << 22:  # few letters: number the runs without sorting them
        dense = ((at[:-2] * len(used) + at[1:-1]) * len(used) + at[2:])[whole]
        seen = np.flatnonzero(np.bincount(dense, minlength=1))
        place = np.zeros(len(used) ** 3 + 1, np.int64)
        place[seen] = np.arange(len(seen))
        index = place[dense]
        runs = np.zeros(len(seen), np.int64)
        for power in (2, 1, 0):
            runs = runs << 12 | used[seen // len(used) ** power % len(used)] if len(seen) else runs
    else:
        runs, index = np.unique(runs, return_inverse=True)
    total, owner = np.zeros((n_groups, DIMENSIONS), np.float32), groups[owner[2:][whole]]
    first, second, third = vectors()
    for low in range(0, len(runs), 8192):
        part = runs[low:low + 8192]
        mine = (index >= low) & (index < low + len(part))
        counts = np.bincount(owner[mine] * len(part) + index[mine] - low, minlength=n_groups * len(part))
        bound = first[part >> 24] * second[part >> 12 & 4095] * third[part & 4095]
        total += counts.reshape(n_groups, len(part)).astype(np.float32) @ bound.astype(np.float32)
    return total


@dataclass(frozen=True)
class Profiles:
    """Languages and the unit vectors of their profiles."""

    languages: list[str]
    units: np.ndarray


def learn(df: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Profiles:
    """Sum the vectors of all rows of each language; rows without a language are left out.

    A task sends one vector for each language, so what is gathered depends on the number of
    languages alone.
    """
    rows = df.select(df[lang_col].cast("string").alias("lang"), df[text_col].cast("string").alias("text"))

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for block in blocks(batches, max_bytes=BLOCK):
            coded = block["lang"].dictionary_encode()
            found = bundle(block["text"], coded.indices.to_numpy(zero_copy_only=False), len(coded.dictionary))
            for lang, vector in zip(coded.dictionary.to_pylist(), found):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.int64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "vector": pa.array(list(sums.values()), pa.list_(pa.int64()))})

    parts = rows.filter("lang IS NOT NULL").mapInArrow(run, "lang string, vector array<long>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    by_lang: dict[str, np.ndarray] = {}
    for lang, pos, total in sums.collect():
        by_lang.setdefault(lang, np.zeros(DIMENSIONS))[pos] = total
    languages = sorted(lang for lang, v in by_lang.items() if v.any())
    return Profiles(languages, np.array([by_lang[x] / np.linalg.norm(by_lang[x]) for x in languages]).reshape(-1, DIMENSIONS))


def predict(df: DataFrame, profiles: Profiles, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the input's columns), ``lang_pred`` and ``score``, the cosine or 0.

    A text that is null or has no letter gets ``und`` and 0, as do all texts if no language was
    learned. Equal cosines go to the first language in alphabetical order.
    """
    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def compare(texts):
        if not len(profiles.languages):
            return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts))]
        names, scores = [], []
        for block in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])], max_bytes=BLOCK):
            part = block["text"]
            own = bundle(part, np.arange(len(part)), len(part)).astype(np.float64)
            cosines = own @ profiles.units.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
            lettered = pc.fill_null(pc.match_substring_regex(part, r"\pL"), False).to_pylist()
            best = cosines.argmax(1)
            names += [profiles.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores += [float(c) if ok else 0.0 for c, ok in zip(cosines.max(1).clip(0, 1), lettered)]
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(df, lambda: compare, fields, text_col, keep)
