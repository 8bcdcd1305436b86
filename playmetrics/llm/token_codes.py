"""Token ids in files that give any token without decoding its neighbours.

An id is split into 8-bit chunks, lowest first. Level k holds the k-th chunk of every id that
has one, a bitmap that says which of them go on to level k + 1, and a directory with the
number of set bits before each 512-bit stretch of the bitmap. The place of an id's next chunk
is the number of set bits before its own, so a token takes one short count for each level.

The files are Parquet, so that Spark writes and reads them in any store and commits the output
of each task as a whole. Each row is a segment: the codes of a run of documents in ascending
order, their ids and lengths, and where the run begins among the tokens of its part. A second
small table holds where each part begins.
"""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from playmetrics.llm.batches import blocks, limit_rows
from playmetrics.llm.pieces import piece_encoder

STRETCH = 64  # bytes of bitmap for each entry of the rank directory


def pack(ids: np.ndarray) -> bytes:
    """The codes of an array of non-negative ids."""
    levels, rest = [], np.asarray(ids, np.int64)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % STRETCH))
        ones = np.bitwise_count(bitmap).reshape(-1, STRETCH).sum(1, dtype=np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()))
        rest = rest[more] >> 8
    return b"".join([struct.pack("<I", len(levels)), *(struct.pack("<I", n) for n, *_ in levels),
                     *(part for _, *parts in levels for part in parts)])


class Codes:
    """Read access to packed ids."""

    def __init__(self, packed: bytes):
        n_levels, = struct.unpack_from("<I", packed)
        sizes = struct.unpack_from(f"<{n_levels}I", packed, 4)
        at, self.levels = 4 + 4 * n_levels, []
        for n in sizes:
            stretches = -(-n // (8 * STRETCH))
            chunks = np.frombuffer(packed, np.uint8, n, at)
            bitmap = np.frombuffer(packed, np.uint8, stretches * STRETCH, at + n)
            ranks = np.frombuffer(packed[at + n + len(bitmap):][:4 * stretches], "<u4")
            self.levels.append((chunks, bitmap, ranks))
            at += n + len(bitmap) + 4 * stretches
        self.size = sizes[0] if sizes else 0

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """One id, from one chunk and one count for each of its levels."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for k, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            stretch = byte // STRETCH
            before = int(np.bitwise_count(bitmap[stretch * STRETCH:byte]).sum())
            i = int(ranks[stretch]) + before + (int(bitmap[byte]) & (1 << bit) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, as 32-bit integers."""
        ids, at = np.zeros(self.size, np.uint32), np.arange(self.size)
        for k, (chunks, bitmap, _) in enumerate(self.levels):
            ids[at] |= chunks.astype(np.uint32) << 8 * k
            at = at[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)]
        return ids


def write_tokens(df: DataFrame, path: str, vocabulary: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write them in ascending order of id.

    Null ids come first; rows with equal ids are ordered by a hash of their text, then by the
    text. ``path`` must not exist.
    """
    spark = df.sparkSession
    ordered = limit_rows(df).select(df[id_col].cast("long").alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    ordered = ordered.withColumn("tie", F.xxhash64("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(n, "id", "tie").sortWithinPartitions("id", "tie", "text")
    schema = StructType([StructField("part", IntegerType()), StructField("offset", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", ArrayType(LongType())),
                         StructField("lengths", ArrayType(LongType())), StructField("codes", BinaryType())])

    def run(batches):
        encoder, part, written = piece_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for block in blocks(batches):
            tokens, offsets = encoder.encode(block["text"])
            tokens = np.insert(tokens, offsets[1:], end_id)
            row = {"part": part, "offset": written, "n_tokens": len(tokens), "ids": block["id"].to_pylist(),
                   "lengths": np.diff(offsets) + 1, "codes": pack(tokens)}
            written += len(tokens)
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
                ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())]))

    ordered.select("id", "text").mapInArrow(run, schema).write.parquet(f"{path}/segments")
    totals = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens")).collect()  # one row a part
    parts, sizes = zip(*sorted(map(tuple, totals))) if totals else ((), ())
    starts = list(zip(parts, accumulate(sizes, initial=0)))
    spark.createDataFrame(starts, "part int, part_start long").coalesce(1).write.parquet(f"{path}/parts")


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The written segments, each with ``start``: the number of tokens before it."""
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one small row a part
    joined = spark.read.parquet(f"{path}/segments").join(parts, "part")
    return joined.withColumn("start", F.col("part_start") + F.col("offset"))


def token_at(spark: SparkSession, path: str, positions: list[int]) -> dict[int, int]:
    """The tokens at a few positions, counted from the start of the files. Only the segments
    that hold them are read; a position beyond the end is left out."""
    at = F.array(*map(F.lit, positions)).cast("array<long>")
    inside = F.filter(at, lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))
    rows = segments(spark, path).withColumn("wanted", inside).filter(F.size("wanted") > 0)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes(row["codes"])
                yield pa.RecordBatch.from_pydict({
                    "position": pa.array(row["wanted"], pa.int64()),
                    "token": pa.array([codes[p - row["start"]] for p in row["wanted"]], pa.int64())})

    found = rows.select("start", "wanted", "codes").mapInArrow(run, "position long, token long")
    return {r["position"]: r["token"] for r in found.collect()}


def document_digests(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read the files back: for each document its id, ``start``, ``n_tokens`` and ``ids_crc32``,
    the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.asarray(row["lengths"])
                ends = np.cumsum(lengths)
                data, at = memoryview(Codes(row["codes"]).all().astype("<u4").tobytes()), (4 * ends).tolist()
                yield pa.RecordBatch.from_pydict({
                    id_col: pa.array(row["ids"], pa.int64()), "start": pa.array(row["start"] + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *at], at)], pa.int64())})

    return segments(spark, path).select("start", "ids", "lengths", "codes").mapInArrow(
        run, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")
