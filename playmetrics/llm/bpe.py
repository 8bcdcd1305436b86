"""Encode whole texts to token ids with a byte-level vocabulary, and decode ids to text.

Texts are cut where two bytes meet that no token joins, see ``pieces``; the result is the same
as from encoding each text in one go.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from playmetrics.llm.batches import map_texts, utf8_bytes
from playmetrics.llm.pieces import piece_encoder


def joined(table: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
    """For each text, the entries of ``table`` at its ids, end to end."""
    parts = table.take(pa.array(ids))
    ends = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64))
    data, at = memoryview(parts.buffers()[2] or b"").cast("B"), ends[offsets].tolist()
    return [data[a:b] for a, b in zip(at, at[1:])]


def encode(df: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the input's columns), ``token_ids`` and ``lossless``: whether the ids
    decode to the text again. A null or empty text has no ids."""
    def make():
        encoder = piece_encoder(vocabulary)
        table = pa.array(encoder.tokens, pa.binary())

        def ids_of(texts):
            ids, offsets = encoder.encode(texts)
            data, ends = utf8_bytes(texts)
            given, ends = memoryview(np.ascontiguousarray(data)), ends.tolist()
            lossless = [text == given[a:b] for text, a, b in zip(joined(table, ids, offsets), ends, ends[1:])]
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)), pa.array(lossless, pa.bool_())]
        return ids_of

    return map_texts(df, make, StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("lossless", BooleanType())]), text_col)


def decode(df: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """The input with the column ``decoded``: the text of its ids, with U+FFFD for bytes that
    are no UTF-8. Null ids decode to an empty text; the name ``decoded`` must be free."""
    schema = StructType([*df.schema, StructField("decoded", StringType())])

    def run(batches):
        table = pa.array(piece_encoder(vocabulary).tokens, pa.binary())
        for batch in batches:
            lists = pc.fill_null(batch[ids_col], [])
            offsets = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
            texts = joined(table, lists.flatten().to_numpy(zero_copy_only=False), offsets)
            yield batch.append_column("decoded", pa.array([str(t, "utf-8", "replace") for t in texts], pa.string()))

    return df.mapInArrow(run, schema)


def round_trip_digests(df: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return for each row its id, ``n_tokens``, ``ids_sha256``
    (SHA-256 of the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded text).
    The ids themselves stay in the tasks."""
    fields = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                         StructField("decoded_sha256", StringType())])

    def make():
        encoder = piece_encoder(vocabulary)
        spelled = pa.array([b"%d," % i for i in range(len(encoder.tokens))], pa.binary())
        table = pa.array(encoder.tokens, pa.binary())

        def digests(texts):
            ids, offsets = encoder.encode(texts)
            decoded = (str(t, "utf-8", "replace").encode() for t in joined(table, ids, offsets))
            return [pa.array(np.diff(offsets)),
                    pa.array([hashlib.sha256(t[:-1]).hexdigest() for t in joined(spelled, ids, offsets)], pa.string()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in decoded], pa.string())]
        return digests

    rows = map_texts(df, make, fields, text_col, keep=[id_col])
    return rows.select(rows["row"][id_col].alias(id_col), *fields.fieldNames())
