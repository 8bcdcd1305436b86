"""Readers for the raw CSV exports themselves (the Parquet tables are the same data, parsed).

Lines are read with Spark's text source, so large files are split across tasks. Each line
gets a ``line_id`` that preserves file order: the byte offset of its split plus its position
within the split. A line holds at least one byte, so the ids are unique and ascending within
a file however Spark packs the splits into partitions. Fields are then parsed with the same
quote-aware splitter as the catalogue reader; short lines are padded with nulls and lines
with more fields than the header are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.schemas import NULL_TOKENS
from playmetrics.sources.catalog import clean_field, split_fields

# Shift that keeps the line ids of different files apart (offsets below 2**48 bytes).
_FILE_SHIFT = 1 << 48


def decoded(value: Column, encoding: str) -> Column:
    """A line of Spark's text source, which keeps a file's bytes as they are, as text."""
    return value if encoding.upper() in ("UTF-8", "UTF8") else F.decode(value.cast("binary"), encoding)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per text line of the file(s) at ``path``: ``file_path, line_id, line``."""
    raw = spark.read.text(path).select(
        decoded(F.col("value"), encoding).alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Rows of one split are consecutive within its partition; the first row's id anchors them.
    firsts = raw.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"))
    return raw.join(firsts, ["file_path", "_block"]).select(
        "file_path", (F.col("_block") + F.col("_row") - F.col("_first")).alias("line_id"), "line"
    )


def read_catalog_files(spark: SparkSession, files: Mapping[str, str], encoding: str = "UTF-8") -> DataFrame:
    """Headerless catalogue files (catalogue name -> path) as ``line_id, file, line``."""
    out = None
    for i, (name, path) in enumerate(sorted(files.items())):
        lines = read_lines(spark, path, encoding).select(
            (F.lit(i * _FILE_SHIFT) + F.col("line_id")).alias("line_id"), F.lit(name).alias("file"), "line"
        )
        out = lines if out is None else out.unionByName(lines)
    return out


def _typed(text: Column, data_type: T.DataType) -> Column:
    """Text as the declared type; integers also accept an integral decimal such as '7370.0'."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        dec = text.try_cast("decimal(38,9)")
        whole = F.when(dec == F.floor(dec), dec.try_cast(data_type))
        return F.coalesce(text.try_cast(data_type), whole)
    return text.try_cast(data_type)


def _header(spark: SparkSession, path: str, encoding: str, null_tokens: Sequence[str]) -> list[str]:
    # The header is the first line of a file's first split; reading stops there.
    row = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0).select(decoded(F.col("value"), encoding).alias("line")).select(
        F.transform(split_fields("line"), lambda f: clean_field(f, null_tokens)).alias("h")
    ).first()
    if row is None:
        raise ValueError("empty CSV file: no header line")
    return list(row["h"])


def read_csv_headered(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    order_column: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    encoding: str = "UTF-8",
) -> DataFrame:
    """A headered CSV file bound to ``schema`` by column name.

    Values are unquoted, null words become null, backslash escapes are expanded and each
    column is cast to its declared type (null when the text is not a value of that type).
    Without a schema every header column is read as text, for inspecting unknown files.
    With ``order_column`` the line's position in the file is kept under that name.
    """
    lines = read_lines(spark, path, encoding)
    header = _header(spark, path, encoding, null_tokens)
    if schema is None:
        fields = [T.StructField(name, T.StringType()) for name in header if name is not None]
        if order_column is not None:
            fields.insert(0, T.StructField(order_column, T.LongType()))
        schema = T.StructType(fields)
    width = len(header)
    body = lines.where((F.col("line_id") > 0) & (F.col("line") != "")).withColumn("_raw", split_fields("line"))
    body = body.where(F.size("_raw") <= width)
    cols = []
    for field in schema.fields:
        if order_column is not None and field.name == order_column:
            cols.append(F.col("line_id").cast(field.dataType).alias(field.name))
            continue
        if field.name not in header:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = clean_field(F.get(F.col("_raw"), F.lit(header.index(field.name))), null_tokens)
        cols.append(_typed(text, field.dataType).alias(field.name))
    return body.select(*cols)
