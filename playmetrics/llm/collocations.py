"""Phrases whose words stand together far more often than apart.

Every word of a text opens one window: itself and the words that lead on from it, up to the longest
phrase, padded where a clause ends. Only these longest windows are counted. The count of a shorter phrase
is the sum over all windows that begin with it, which is what Spark's ROLLUP over the window's columns
gives, down to single words and the number of all words.

Most windows are too rare to matter. A first pass therefore counts words and phrases by hash, in four billion
fine cells of which only those in use are stored and shuffled. What it hands on is a small table of
the frequent ones, which rare phrases do not fill however large the corpus is. A phrase whose cell stays
under the threshold is rare for certain, and so is all that contains it: the second pass pads windows
from there on, so that they merge with others. No frequent phrase loses an occurrence, whatever falls into
its cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.batches import blocks, limit_rows, utf8_bytes
from playmetrics.llm.components import saved
from playmetrics.llm.rolling import STEP, Stretches, mix

#: Cells of the table that tells which phrases may be frequent. Each has 16 fine cells, and 2^16 fine cells are a page.
CELL_BITS = 28
#: Texts are cut into windows in blocks of this many bytes, and cells are counted so many at a time.
WINDOW_BYTES, CELL_ROWS = 2 << 20, 1 << 23
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
GAPS = BREAKS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def windows(groups: pa.Array, texts: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts; for each place of a word the numbers of the words of its window
    (a row for each, -1 where the clause has ended); the hashes of the window's first 1, 2, ... words and their
    group; and the text of each place."""
    data, ends = utf8_bytes(pc.ascii_lower(pc.fill_null(texts, "")))
    inside = ~GAPS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    owner = np.searchsorted(ends, starts, "right") - 1
    clause = np.cumsum(BREAKS[data])[starts] + owner  # grows with every clause and every text
    offsets = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int32)  # among the bytes of words
    letters = data[inside]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    numbers, distinct = words.indices.to_numpy(), words.dictionary

    spelled, stops = utf8_bytes(distinct)
    hashes = np.append(Stretches(spelled).hashes(stops[:-1], stops[1:]), np.uint64(0))
    named, stops = utf8_bytes(groups)
    prefix = Stretches(named).hashes(stops[:-1], stops[1:])[owner]
    columns, prefixes = np.full((longest, len(starts)), -1, np.int32), np.zeros((longest, len(starts)), np.uint64)
    for k in range(min(longest, len(starts))):
        columns[k, :len(starts) - k] = np.where(clause[k:] == clause[:len(starts) - k], numbers[k:], -1)
    for k in range(longest):
        prefixes[k] = prefix = mix(prefix * STEP + hashes[columns[k]])
    return distinct, columns, prefixes, owner


def cell(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def packed(places: np.ndarray, full: int) -> pa.RecordBatch:
    """How often each fine cell occurs in ``places``, up to ``full``: a row for each page, with the cells as 16-bit
    numbers within it and a byte for each of their counts."""
    places.sort()
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    times, places = np.minimum(np.diff(np.append(first, len(places))), full).astype(np.uint8), places[first]
    pages = places >> np.uint32(16)
    starts = np.flatnonzero(np.append(True, pages[1:] != pages[:-1]))
    bounds = np.append(starts, len(places)).astype(np.int32)
    columns = [pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)])
               for values in (places.astype(np.uint16), times)]
    return pa.RecordBatch.from_arrays([pa.array(pages[starts].astype(np.int32)), *columns], names=["page", "cells", "times"])


def frequent_cells(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """For each cell of the table, as bits, whether one of its fine cells has ``least`` phrases or more."""
    full = min(least, 255)  # counts go no further: a cell is then frequent, or taken for it

    def count(batches):
        waiting, size = [], 0
        for block in blocks(batches, max_bytes=WINDOW_BYTES):
            _, columns, prefixes, _ = windows(block["group"], block["text"], longest)
            waiting.append((prefixes[columns >= 0] >> np.uint64(32)).astype(np.uint32))
            size += len(waiting[-1])
            if size > CELL_ROWS:
                yield from slices(packed(np.concatenate(waiting), full))
                waiting, size = [], 0
        if size:
            yield from slices(packed(np.concatenate(waiting), full))

    def slices(batch):
        return (batch.slice(i, 4096) for i in range(0, len(batch), 4096))

    def total(batches):
        last, sums = None, np.zeros(1 << 16, np.uint32)
        for batch in batches:  # a page at a time, in order: only its sums are held
            done = []
            (cells, ends), (times, _) = (binary(batch[name]) for name in ("cells", "times"))
            cells, ends = cells.view(np.uint16), (ends // 2).tolist()
            for page, start, stop in zip(batch["page"].to_pylist(), ends, ends[1:]):
                if page != last:
                    if last is not None:
                        done.append((last, bits(sums)))
                    last = page
                    sums[:] = 0
                sums[cells[start:stop]] += times[start:stop]
            yield rows(done)
        if last is not None:
            yield rows([(last, bits(sums))])

    def binary(column):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]

    def bits(sums):
        flags = np.zeros(1 << CELL_BITS - 16, bool)
        flags[np.flatnonzero(sums >= full) >> 32 - CELL_BITS] = True
        return np.packbits(flags).tobytes()

    def rows(done):
        return pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.int32()), pa.array([b for _, b in done], pa.binary())], names=["page", "bits"])

    pages = texts.mapInArrow(count, "page int, cells binary, times binary").repartition("page").sortWithinPartitions("page")
    table = np.zeros((1 << 16, 1 << CELL_BITS - 19), np.uint8)
    for batch in pages.mapInArrow(total, "page int, bits binary").toArrow().to_batches():  # 32 MB in all, at every size of the corpus
        for page, flags in zip(batch["page"].to_pylist(), batch["bits"]):
            table[page] = np.frombuffer(flags.as_buffer(), np.uint8)
    return table.ravel()


def phrase_counts(df: DataFrame, group_col: str = "lang", text_col: str = "text", longest: int = 4, least: int = 30) -> DataFrame:
    """``group``, ``words`` (an array) and ``f`` for every phrase of up to ``longest`` words that stands ``least``
    times or more in the texts of a group, and for the number of all words of the group (no words)."""
    texts = limit_rows(df).select(F.coalesce(df[group_col].cast("string"), F.lit("und")).alias("group"), df[text_col].cast("string").alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(frequent_cells(texts, longest, least))
    names = [f"w{k}" for k in range(1, longest + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for block in blocks(batches, max_bytes=WINDOW_BYTES):
            distinct, columns, prefixes, owner = windows(block["group"], block["text"], longest)
            cells = cell(prefixes)
            kept = np.logical_and.accumulate((columns >= 0) & (frequent[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1), axis=0).sum(0)
            for _ in range(longest - 1):  # no longer than the next word's window allows
                kept[:-1] = np.minimum(kept[:-1], kept[1:] + 1)
            columns[kept <= np.arange(longest)[:, None]] = -1
            found = block["group"].dictionary_encode()
            table = pa.table([found.indices.take(pa.array(owner)), *columns], names=["group", *names])
            table = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            if len(table):
                spelled = pa.concat_arrays([distinct, pa.array([""])])  # the padding: no word is empty
                strings = [spelled.take(pc.if_else(pc.less(c, 0), len(distinct), c).combine_chunks()) for c in table.select(names).columns]
                yield pa.RecordBatch.from_arrays([found.dictionary.take(table["group"].combine_chunks()), *strings,
                                                  table["count_all"].combine_chunks()], names=["group", *names, "n"])

    counted = texts.mapInArrow(count, ", ".join(["`group` string", *[f"{w} string" for w in names], "n long"]))
    counted = counted.groupBy("group", *names).agg(F.sum("n").alias("n"))  # ROLLUP copies every row that it is given
    sums = counted.rollup("group", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    words = F.array_compact(F.array(*names))
    whole = F.col("left_out") == (1 << longest) - 1
    # A padded window counts for the shorter phrase alone, whose sum holds it already.
    return sums.filter(F.col("left_out") < 1 << longest).filter(whole | (F.col("f") >= least) & ~F.array_contains(words, "")).select("group", words.alias("words"), "f")


def collocations(df: DataFrame, group_col: str = "lang", text_col: str = "text", longest: int = 4, least: int = 30,
                 share: int = 80, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each group, such as a language: ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``.

    Words are compared with A-Z in lower case and separated by blanks; a phrase does not cross punctuation
    or the end of a line. A phrase that stands ``a`` times scores 2,000,000 * a / (l + r), rounded down, where
    ``l`` and ``r`` count its two parts at the cut that scores least, the first of them if several do. A phrase that is
    part of a longer one in ``share`` percent of its places or more is left out. ``n`` is the number of
    words of the group. Texts without a group form the group ``und``; null texts have no words.
    """
    counts = saved(phrase_counts(df, group_col, text_col, longest, least))
    phrases = counts.filter(F.size("words") > 1)
    part = counts.select("group", F.col("words").alias("part"), F.col("f").alias("of_part"))
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("words", 1, k).alias("head"), F.slice("words", k + 1, F.size("words")).alias("tail")))
    cut = phrases.select("group", "words", F.col("f").alias("a"), F.inline(cuts))
    cut = cut.join(part.withColumnRenamed("of_part", "l"), (cut["group"] == part["group"]) & (F.col("head") == F.col("part"))).select(cut["*"], "l")
    cut = cut.join(part.withColumnRenamed("of_part", "r"), (cut["group"] == part["group"]) & (F.col("tail") == F.col("part"))).select(cut["*"], "r")
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    scored = cut.withColumn("score", score).groupBy("group", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    inside = phrases.filter(size > 2).select("group", "f", F.explode(inner).alias("words")).groupBy("group", "words").agg(F.max("f").alias("longer"))
    kept = scored.join(inside, ["group", "words"], "left").filter(F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20,0)) < {share} * CAST(a AS DECIMAL(20,0))"))

    rows = kept.select("group", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)  # Spark keeps the best of each task before the shuffle
    totals = counts.filter(F.size("words") == 0).select("group", F.col("f").alias("n"))
    return best.join(totals, "group").select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
