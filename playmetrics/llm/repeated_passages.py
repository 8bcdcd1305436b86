"""Remove passages of at least so many bytes, or words, that stand anywhere else in the corpus.

Repeated strings are found by backward extension. A string of 400 bytes is read as four symbols
of 100 bytes, one of words as symbols of a quarter of its words. All places with the same last symbol form an interval of the sorted suffixes; the
column of symbols before them, which is the Burrows-Wheeler transform, splits it into the
intervals of strings one symbol longer. So common prefixes of 100, 200, 300 and 400 bytes are
found in turn, an interval with a single place is dropped at once, and what is left at the full
length is repeated.

To spread the work, every string of the full length is assigned to one of its own stretches of a
quarter of that length, its anchor: that with the least hash. Equal strings choose the same stretch, so they meet
in one task, while most stretches occur once and are dropped before any text is moved. A run of
strings with the same stretch is one piece of text; equal pieces are counted and searched once.

A short notice in very many texts would bring the surroundings of all its places into one task. The
pieces of such an anchor are split by where it stands in the string. All strings of a part have more
than the anchor in common, and are assigned to that longer stretch instead. What is around the notice
differs, so most parts then occur once and are dropped. Parts that still meet in too large a number
are split again, at last into single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playmetrics.llm.batches import blocks, limit_rows, utf8_bytes
from playmetrics.llm.components import saved
from playmetrics.llm.rolling import Stretches

#: Pieces are searched together until they hold this many bytes.
SEARCH_BYTES = 2 << 20
#: An anchor with more distinct pieces is split.
CROWD = 2_000
#: Into so many parts at a time.
PARTS = 8
PIECES = "array<struct<anchor: long, piece: long, start: int, n_starts: int>>"
PLACE = np.uint64((1 << 31) - 1)


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word, and the byte after it. ASCII white space separates words; a
    Chinese or Japanese character is a word of its own."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    alone = (data >= 0xE3) & (data <= 0xE9)  # the first of three bytes, from U+3000 to U+9FFF
    edge = alone.copy()
    edge[3:] |= alone[:-3]
    edge[1:] |= ~inside[:-1]
    edge[ends[:-1][ends[:-1] < len(data)]] = True
    first = inside & edge
    last = inside & np.append(~inside[1:] | first[1:], True)[:len(data)]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def units(texts: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or the hashes of their words, and the n + 1 offsets of the texts."""
    data, ends = utf8_bytes(texts)
    if not words:
        return data, ends
    starts, stops = word_bounds(data, ends)
    return Stretches(data).hashes(starts, stops), np.searchsorted(starts, ends)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max)).reshape(-1, width)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def pieces_of(texts: pa.Array, length: int, words: bool, crowded: Sequence[np.ndarray] = ()) -> pa.Array:
    """For each text its runs of starts of strings that have their anchor in common. ``crowded`` has
    the anchors to split, then those of the parts to split again, and so on; with it, only the parts
    that the last of them fall into are returned."""
    data, ends = units(texts, words)
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("piece", pa.int64()), ("start", pa.int32()), ("n_starts", pa.int32())]))
    if len(data) < length:
        return pa.array([[]] * len(texts), kind)
    found = Stretches(data)
    grams = found.runs(length // 4)
    least = sliding_least(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), length - length // 4 + 1)
    whole = np.zeros(len(least) + 1, np.int8)  # strings that do not reach into the next text
    begin, stop = ends[:-1], np.maximum(ends[:-1], ends[1:] - length + 1)
    long = begin < stop
    whole[begin[long]] = 1
    edges = np.append(True, least[1:] != least[:-1])
    edges[begin[long]] = True
    edges = np.append(edges, True)
    edges[stop[long]] = True
    starts = np.flatnonzero(edges)
    starts, nexts = starts[:-1], starts[1:]
    owner = np.searchsorted(begin[long], starts, "right") - 1
    inside = (owner >= 0) & (starts < stop[long][owner])
    starts, nexts, owner = starts[inside], nexts[inside], np.flatnonzero(long)[owner[inside]]
    places = (least[starts] & PLACE).astype(np.int64)
    anchors, width = grams[places].view(np.int64), length - length // 4 + 1
    for keys in crowded:
        width = -(-width // PARTS)
        rows = np.flatnonzero(np.isin(anchors, keys))
        first, last = (places[rows] - nexts[rows] + 1) // width, (places[rows] - starts[rows]) // width
        n_parts = last - first + 1
        rows, last = np.repeat(rows, n_parts), np.repeat(last, n_parts)
        part = last - (np.arange(len(rows)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts))  # in the order of starts
        places, owner = places[rows], owner[rows]
        near, far = part * width, np.minimum(part * width + width - 1, length - length // 4)  # from a start to the anchor
        starts, nexts = np.maximum(starts[rows], places - far), np.minimum(nexts[rows], places - near + 1)
        anchors = found.hashes(places - near, places - far + length).view(np.int64)
    columns = [anchors, found.hashes(starts, nexts + length - 1).view(np.int64),
               starts - ends[owner], nexts - starts]
    rows = pa.StructArray.from_arrays([pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, kind.value_type)], fields=list(kind.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), rows)


def repeated_starts(data: np.ndarray, ends: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` units from each unit of the pieces are found at least twice, where
    the pieces lie end to end at ``ends`` and stand ``times`` times in the corpus."""
    symbol = length // 4
    symbols = Stretches(data).runs(symbol)
    counts = np.diff(ends) - length + 1
    starts = np.repeat(ends[:-1] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    weights, interval = np.repeat(times, counts), np.zeros(len(starts), np.int64)
    for offset in (*range(length - symbol, 0, -symbol), 0):
        before = symbols[starts + offset]
        order = np.argsort(before, kind="stable")  # keeps the order of the intervals that it splits
        starts, weights, interval, before = starts[order], weights[order], interval[order], before[order]
        first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (interval[1:] != interval[:-1]))[:len(starts)])
        if not len(first):
            break
        sizes = np.diff(np.append(first, len(starts)))
        kept = np.repeat(np.add.reduceat(weights, first) > 1, sizes)
        starts, weights, interval = starts[kept], weights[kept], np.repeat(np.arange(len(first)), sizes)[kept]
    found = np.zeros(len(data), bool)
    found[starts] = True
    return found


def search(batches, length: int, words: bool):
    """Rows of (anchor, piece, times, data), ordered by anchor, to the repeated runs of starts in
    each piece. Pieces with one anchor are searched together."""
    kept, size, last = [], 0, None

    def flush():
        table = pa.Table.from_batches(kept).combine_chunks().to_batches()[0]
        keys = np.stack([table["anchor"].to_numpy(), table["piece"].to_numpy()], 1)
        _, rows = np.unique(keys, axis=0, return_index=True)  # the same row given twice
        table = table.take(pa.array(rows))
        data, ends = utf8_bytes(table["data"])
        if words:
            data, ends = data.view(np.uint64), ends // 8
        found = repeated_starts(data, ends, table["times"].to_numpy(), length)
        edges = np.flatnonzero(np.diff(found, prepend=False, append=False)).reshape(-1, 2)  # no piece ends in a start
        owner = np.searchsorted(ends, edges[:, 0], "right") - 1
        return pa.RecordBatch.from_arrays([table["anchor"].take(pa.array(owner)), table["piece"].take(pa.array(owner)),
                                           pa.array(edges[:, 0] - ends[owner]), pa.array(edges[:, 1] - 1 - ends[owner])],
                                          names=["anchor", "piece", "first", "last"])

    for batch in batches:
        anchors, start = batch["anchor"].to_numpy(), 0
        for stop in [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]:
            if size > SEARCH_BYTES and anchors[start] != last:
                yield flush()
                kept, size = [], 0
            kept.append(batch.slice(start, stop - start))
            size += kept[-1]["data"].nbytes
            last, start = anchors[start], stop
    if kept:
        yield flush()


def cut_pieces(batches, length: int, words: bool):
    """Rows of (row, least, pieces) to (anchor, piece, times, data). A text that stands in several
    rows is cut in that with the least id."""
    for batch in batches:
        batch = batch.filter(pa.array([i == least for i, least in zip(batch["row"].field("id").to_pylist(), batch["least"].to_pylist())], pa.bool_()))
        for block in with_texts(batch):
            lists = block["pieces"]
            texts = units(block["text"], words)
            rows, owner = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            start = texts[1][owner] + rows.field("start").to_numpy()
            stop = start + rows.field("n_starts").to_numpy() + length - 1
            data, size = memoryview(np.ascontiguousarray(texts[0]).view(np.uint8)), texts[0].itemsize
            yield pa.RecordBatch.from_arrays([rows.field("anchor"), rows.field("piece"), rows.field("times"),
                                              pa.array([data[a:b] for a, b in zip((start * size).tolist(), (stop * size).tolist())], pa.binary())],
                                             names=["anchor", "piece", "times", "data"])


def with_texts(batch: pa.RecordBatch):
    """Bounded blocks of a batch, with the text of ``row`` as a column."""
    return blocks([batch.append_column("text", batch["row"].field("text"))])


def shared_pieces(rows: DataFrame, length: int, words: bool) -> DataFrame:
    """The pieces of all distinct texts whose anchor occurs again: ``anchor``, ``text_key``, ``times``,
    ``least``, ``piece``, ``start`` and ``n_starts``. No anchor has over ``CROWD`` distinct pieces."""
    found, crowded = None, []
    while True:
        def describe(batches, crowded=tuple(crowded)):
            for block in blocks(batches):
                yield pa.RecordBatch.from_arrays([block["id"], block["text_key"], pieces_of(block["text"], length, words, crowded)], names=["id", "text_key", "pieces"])

        described = rows.select("row.id", "text_key", "row.text").mapInArrow(describe, f"id long, text_key long, pieces {PIECES}")
        texts = saved(described.filter(F.size("pieces") > 0).groupBy("text_key").agg(
            F.count("*").alias("times"), F.min("id").alias("least"), F.first("pieces").alias("pieces")))
        every = texts.select("text_key", "times", "least", F.inline("pieces"))
        shared = saved(every.groupBy("anchor").agg(F.sum("times").alias("met"), F.count("*").alias("n")).filter("met > 1"))
        many = every.join(F.broadcast(shared.filter(F.col("n") > CROWD).select("anchor")), "anchor")
        split = many.select("anchor", "piece").distinct().groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor").toPandas()["anchor"].to_numpy(np.int64)
        if len(split):  # dropped before the shuffle
            every = every.join(F.broadcast(rows.sparkSession.createDataFrame([(int(a),) for a in split], "anchor long")), "anchor", "left_anti")
        every = every.join(shared.select("anchor"), "anchor")
        found = every if found is None else found.unionByName(every)
        if not len(split):
            return found
        crowded.append(split)


def find(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None, length: int = 400,
         words: bool = False) -> DataFrame:
    """``row`` and ``spans``. ``row`` is a struct of ``id``, ``text`` (null: empty) and ``columns``, a
    struct of the input's other columns or of those in ``keep``. ``spans`` has the repeated bytes of
    the text as ascending [start, end) pairs that may overlap, or is null if there are none.
    With ``words``, ``length`` and ``spans`` count words, whatever white space is between them.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c != text_col]
    rows = limit_rows(df).select(F.struct(df[id_col].cast("long").alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"),
                              F.struct(*[df[c] for c in kept]).alias("columns")).alias("row"))
    rows = rows.withColumn("text_key", F.xxhash64("row.text"))

    every = shared_pieces(rows, length, words)
    distinct = every.groupBy("anchor", "piece").agg(F.sum("times").alias("times"), F.min(F.struct("text_key", "least", "start", "n_starts")).alias("at"))
    wanted = distinct.groupBy(F.col("at.text_key").alias("wanted_key"), F.col("at.least").alias("least")).agg(
        F.collect_list(F.struct("anchor", "piece", "times", F.col("at.start").alias("start"), F.col("at.n_starts").alias("n_starts"))).alias("pieces"))
    # Both joins with the texts take whole rows by the same key, so that Spark shuffles the texts once.
    held = rows.join(wanted, F.col("text_key") == F.col("wanted_key"))
    cut = held.select("row", "least", "pieces").mapInArrow(partial(cut_pieces, length=length, words=words), "anchor long, piece long, times long, data binary")
    found = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(search, length=length, words=words), "anchor long, piece long, first long, last long")

    spans = every.select("text_key", "anchor", "piece", "start").join(found, ["anchor", "piece"]).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end")))).alias("spans"))
    return rows.join(spans, "text_key", "left").select("row", "spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Ascending spans with those that touch made one."""
    result: list[tuple[int, int]] = []
    for span in spans or ():
        if result and span["start"] <= result[-1][1]:
            result[-1] = result[-1][0], max(result[-1][1], span["end"])
        else:
            result.append((span["start"], span["end"]))
    return result


def without(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the spans."""
    edges = [0, *(x for span in spans for x in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def in_bytes(raw: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of bytes."""
    starts, stops = word_bounds(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    return [(int(starts[a]), int(stops[b - 1])) for a, b in spans]


def remove(found: DataFrame, words: bool = False) -> DataFrame:
    """Take the spans out of the texts that ``find`` returned, with the same ``words``: ``row`` (a
    struct of the kept columns) and ``text``. Bytes of a character that is cut in two are left out."""
    def left(text, spans):
        raw, spans = text.encode(), merged(spans)
        return without(raw, in_bytes(raw, spans) if words else spans).decode(errors="ignore")

    def run(batches):
        for batch in batches:
            for block in with_texts(batch):
                texts = [left(t, s) if s else t for t, s in zip(block["text"].to_pylist(), block["spans"].to_pylist())]
                yield pa.RecordBatch.from_arrays([block["row"].field("columns"), pa.array(texts, pa.string())], names=["row", "text"])

    return found.mapInArrow(run, StructType([StructField("row", found.schema["row"].dataType["columns"].dataType), StructField("text", StringType())]))


def digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """For each row that ``find`` returned its id, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the SHA-256 of the bytes that are left."""
    def run(batches):
        for batch in batches:
            for block in with_texts(batch):
                made = []
                for text, spans in zip(block["text"].to_pylist(), block["spans"].to_pylist()):
                    raw, spans = text.encode(), merged(spans)
                    made.append((len(raw), sum(b - a for a, b in spans), len(spans), hashlib.sha256(without(raw, spans)).hexdigest()))
                columns = zip(*made) if made else [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([block["row"].field("id"), *map(pa.array, columns, kinds)], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.mapInArrow(run, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
