"""Texts of a DataFrame as Arrow arrays and NumPy bytes, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: A block of texts ends at this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def limit_rows(df: DataFrame, rows: int = 1_000) -> DataFrame:
    """Let Spark send at most so many rows at a time to Python workers in this session: texts are
    long, and Spark's default of 10,000 rows is meant for numbers."""
    key, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    conf.set(key, min(rows, int(conf.get(key))) if int(conf.get(key)) > 0 else rows)
    return df


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds a bounded amount of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 offsets of the texts in them."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.Array], Sequence]], fields: StructType,
              text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add what a function makes of each row's text.

    ``make`` runs once in each task and returns a function from an array of texts to one
    array for each of ``fields``. The result has the columns ``row``, a struct of the input's
    columns (or of those in ``keep``), and ``fields``; the struct keeps names from clashing.
    """
    kept = df.columns if keep is None else keep
    inside = text_col in kept and df.schema[text_col].dataType == StringType()  # no need to send it twice
    columns = [F.struct(*[df[c] for c in kept]).alias("row"), df[text_col].cast("string").alias("text")]
    packed = limit_rows(df).select(columns[:1] if inside else columns)
    names = ["row", *fields.fieldNames()]

    def run(batches):
        function = make()
        if inside:
            batches = (b.append_column("text", b["row"].field(text_col)) for b in batches)
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block["row"], *function(block["text"])], names=names)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return packed.mapInArrow(run, StructType([StructField("row", packed.schema["row"].dataType), *fields]))
