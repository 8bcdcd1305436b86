"""Rearrange texts so that a model learns to fill in their middle.

A text is cut twice between units, lines or characters. Its parts are put out behind sentinels,
the middle last, either as prefix, suffix, middle or as suffix, prefix, middle.

The cuts are found eight bytes at a time. The UTF-8 bytes of many texts are read as 64-bit words;
arithmetic marks the top bit of every byte that ends a line (or begins a character), and the marks
are counted word by word. The word with the wanted mark is then found by binary search over the
running counts, and the byte in it by comparing the counts within the word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playmetrics.llm.batches import blocks, limit_rows, utf8_bytes

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
ONES, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
NEWLINES = np.uint64(ord("\n")) * ONES


def line_ends(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a line feed."""
    other = words ^ NEWLINES
    return ~((other & ~TOPS) + ~TOPS | other) & TOPS


def character_starts(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that does not continue a character."""
    return ~(words & ~(words << np.uint64(1))) & TOPS


class Marks:
    """Marked bytes: how many stand before a place, and where the n-th one is."""

    def __init__(self, marked: np.ndarray):
        self.marked = marked
        self.before = np.append(0, np.cumsum(np.bitwise_count(marked), dtype=np.int64))

    def rank(self, places: np.ndarray) -> np.ndarray:
        """The number of marks before each place."""
        inside = (np.uint64(1) << (places % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[places // 8] + np.bitwise_count(self.marked[places // 8] & inside)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each mark, given by its number from 0."""
        word = np.searchsorted(self.before, numbers, "right") - 1
        left = (numbers - self.before[word]).astype(np.uint64)  # marks of the word to pass over
        seen = (self.marked[word] >> np.uint64(7)) * ONES  # in each byte, the marks up to it
        return word * 8 + np.bitwise_count((left * ONES | TOPS) - seen & TOPS)


def cut_places(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str):
    """The number of units of each text, and the places of the two cuts (rows of ``draws``, each taken
    modulo that number plus one), as well as the marks of all characters."""
    words = np.append(data, np.zeros(16 - len(data) % 8, np.uint8)).view(np.uint64)
    characters = Marks(character_starts(words))
    marks = characters if unit == "character" else Marks(line_ends(words))
    first, last = marks.rank(ends[:-1]), marks.rank(ends[1:])
    n = last - first
    if unit == "line":  # the last line may lack its line feed
        n = n + ((ends[1:] > ends[:-1]) & (np.append(data, 0)[ends[1:] - 1] != ord("\n")))
    places = []
    for k in np.sort(draws % (n + 1), axis=0):
        number = first + k - (unit == "line")  # a line ends with its mark, a character begins with it
        inside = (k > 0) & (number < last)
        place = marks.select(np.where(inside, number, 0)) + (unit == "line")
        places.append(np.where(k == 0, ends[:-1], np.where(inside, place, ends[1:])))
    return n, places, characters


def transform(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
              unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7,
              sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, of these ``suffix_first`` percent with the suffix first.

    Returns ``row`` (a struct of the input's columns, or of those in ``keep``), ``n_units``, ``form``
    (``psm``, ``spm`` or ``plain``), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    All choices follow from ``seed`` and the id, so that rows with one id are cut alike; a null id
    counts as an empty one. A null text is empty. Empty texts, and those that hold a sentinel, stay
    plain: everything else can be rebuilt with ``restored``.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit!r}")
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(df[id_col].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    held = F.lit(False)
    for sentinel in sentinels:
        held = held | F.contains(text, F.lit(sentinel))
    form = F.when((text == "") | held | (draws[2] % 100 >= rate), "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    kept = F.struct(*[df[c] for c in (df.columns if keep is None else keep)]).alias("row")
    rows = limit_rows(df).select(kept, text.alias("text"), form.alias("form"), draws[0].alias("one"), draws[1].alias("two"))

    def run(batches):
        before_prefix, before_suffix, before_middle = (s.encode() for s in sentinels)
        for block in blocks(batches):
            data, ends = utf8_bytes(block["text"])
            n, (low, high), characters = cut_places(data, ends, np.stack([block["one"].to_numpy(), block["two"].to_numpy()]), unit)
            forms, whole, outputs = block["form"].to_pylist(), data.tobytes(), []
            for form, a, b, c, d in zip(forms, ends[:-1].tolist(), low.tolist(), high.tolist(), ends[1:].tolist()):
                prefix, suffix = before_prefix + whole[a:b], before_suffix + whole[c:d]
                outputs.append(whole[a:d] if form == "plain" else b"".join(
                    [*((suffix, prefix) if form == "spm" else (prefix, suffix)), before_middle, whole[b:c]]))
            plain = np.array([f == "plain" for f in forms], bool)
            at = [characters.rank(x) for x in (ends[:-1], low, high)]
            sizes = [pa.array(at[i + 1] - at[i], pa.int64(), mask=plain) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([block["row"], pa.array(n, pa.int64()), block["form"], *sizes, pa.array(outputs, pa.binary()).cast(pa.string())],
                                             names=["row", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(run, StructType([StructField("row", rows.schema["row"].dataType), StructField("n_units", LongType()), StructField("form", StringType()),
                                            StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType())]))


def restored(form: Column, output: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``transform`` made an output of."""
    parts = F.split(output, "|".join(map(re.escape, sentinels)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
