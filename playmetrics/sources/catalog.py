"""Tolerant reader for the headerless catalogue files.

Each catalogue file (developers, publishers, genres, languages, tags, packages) arrives as raw
text lines. The reader splits quoted CSV, maps null words to null, expands backslash escapes,
skips lines with more fields than the file's width and pads shorter ones with nulls.

Everything runs as JVM-side column expressions on the lines, so the work is split across the
cluster like any scan; the only shuffle is the tiny per-file width aggregate, which is
broadcast (one row per file).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.text import decode_escapes, has_escape, null_if_token
from playmetrics.schemas import FIXED_WIDTHS, NULL_TOKENS

# One CSV field after its separating comma: either a double-quoted field (a doubled quote
# inside stands for one quote) that ends at a comma or the end of the line, or any run of
# non-comma characters. The line is matched with a comma in front, so every match consumes
# its separator and an empty first field cannot shift the others. The repeats are possessive: they
# never step back, so a field may be of any length.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def split_fields(line: Column | str) -> Column:
    """The raw field texts of a CSV line, quotes still in place (one empty field for '')."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line, commas inside quotes not counted."""
    return F.size(split_fields(line)).cast("long")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn each doubled quote into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def clean_field(field: Column, null_tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """A raw field as a value: unquoted, null words to null, escapes expanded."""
    return decode_escapes(null_if_token(unquote(field), tuple(null_tokens)))


def _non_blank(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line") != "")


def catalog_widths(lines: DataFrame, fixed: dict[str, int] | None = None) -> DataFrame:
    """Width of each catalogue file: the declared width, else the field count of its first
    non-blank line (lowest ``line_id``). One row per file: ``file, width``."""
    fixed = FIXED_WIDTHS if fixed is None else fixed
    first = (
        _non_blank(lines)
        .groupBy("file")
        .agg(F.min_by(field_count("line"), F.col("line_id")).alias("first_width"))
    )
    if fixed:
        declared = F.create_map(*[x for k, v in fixed.items() for x in (F.lit(k), F.lit(v))])
        width = F.coalesce(declared[F.col("file")].cast("long"), F.col("first_width"))
    else:
        width = F.col("first_width")
    return first.select("file", width.alias("width"))


def _with_widths(lines: DataFrame, widths: DataFrame | None) -> DataFrame:
    widths = catalog_widths(lines) if widths is None else widths
    # One row per catalogue file, so broadcasting it is always small.
    return lines.join(F.broadcast(widths), "file")


def _parse_with_widths(raw: DataFrame, null_tokens: Sequence[str], strict: bool) -> DataFrame:
    """Parse non-blank lines that carry a ``width`` column."""
    raw = raw.withColumn("_raw", split_fields("line"))
    n = F.size("_raw")
    if strict:
        raw = raw.withColumn(
            "_raw",
            F.when(n > F.col("width"), F.raise_error(F.concat(
                F.lit("over-long catalogue line "), F.col("line_id").cast("string"),
                F.lit(" in file "), F.col("file"))))
            .otherwise(F.col("_raw")),
        )
    kept = raw.filter(n <= F.col("width"))
    fields = F.transform(
        F.sequence(F.lit(0), F.col("width").cast("int") - 1),
        lambda i: clean_field(F.get(F.col("_raw"), i), null_tokens),
    )
    return kept.select("line_id", "file", fields.alias("fields"))


def parse_catalog(
    lines: DataFrame,
    widths: DataFrame | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    strict: bool = False,
) -> DataFrame:
    """Parse catalogue lines into ``line_id, file, fields`` with exactly ``width`` values.

    Blank lines are ignored; lines with more fields than the width are skipped (or, when
    ``strict``, the first one stops the query); shorter lines are padded with nulls.
    """
    return _parse_with_widths(_with_widths(_non_blank(lines), widths), null_tokens, strict)


def parse_file(
    lines: DataFrame,
    file: str,
    width: int | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    strict: bool = False,
) -> DataFrame:
    """Parse the lines of one catalogue file, as ``parse_catalog`` does.

    A declared width (the argument, else the file's fixed width) is used as a constant, so
    the file is parsed in a single pass; otherwise the width of its first line is found first.
    """
    own = _non_blank(lines.filter(F.col("file") == file))
    declared = width if width is not None else FIXED_WIDTHS.get(file)
    if declared is not None:
        return _parse_with_widths(own.withColumn("width", F.lit(declared).cast("long")), null_tokens, strict)
    return _parse_with_widths(_with_widths(own, catalog_widths(own, fixed={})), null_tokens, strict)


def catalog_fields_unbounded(
    lines: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse catalogue lines with no width limit: ``line_id, file, fields`` (all fields)."""
    fields = F.transform(split_fields("line"), lambda f: clean_field(f, null_tokens))
    return _non_blank(lines).select("line_id", "file", fields.alias("fields"))


def catalog_file(
    parsed: DataFrame, file: str, names: Sequence[str], integer_fields: Sequence[int] = (0,)
) -> DataFrame:
    """Select one file's parsed fields as named columns.

    Fields at ``integer_fields`` positions become 64-bit integers (null when the text is not
    one); the others stay strings.
    """
    return named_fields(parsed.filter(F.col("file") == file), names, integer_fields).drop("line_id")


def named_fields(parsed: DataFrame, names: Sequence[str], integer_fields: Sequence[int] = (0,)) -> DataFrame:
    """``line_id`` and the fields of parsed lines as named columns, typed as in ``catalog_file``."""
    cols = [F.col("line_id")]
    for i, name in enumerate(names):
        value = F.get(F.col("fields"), F.lit(i))
        if i in integer_fields:
            value = value.try_cast("long")
        cols.append(value.alias(name))
    return parsed.select(*cols)


def bad_catalog_lines(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Non-blank lines with more fields than their file's width:
    ``line_id, file, line, field_count, width``."""
    counted = _with_widths(_non_blank(lines), widths).withColumn("field_count", field_count("line"))
    return counted.filter(F.col("field_count") > F.col("width")).select(
        "line_id", "file", "line", "field_count", F.col("width").cast("long").alias("width")
    )


def escaped_lines(lines: DataFrame) -> DataFrame:
    """Lines holding at least one escape, with the escapes expanded:
    ``line_id, file, line, decoded``."""
    return lines.filter(has_escape("line")).select(
        "line_id", "file", "line", decode_escapes("line").alias("decoded")
    )


def catalog_profile(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Per catalogue file: lines, blank lines, over-long lines, kept lines, distinct apps among
    kept lines, the largest field count and the width."""
    widths = catalog_widths(lines) if widths is None else widths
    counted = lines.withColumn(
        "_n", F.when(F.col("line") != "", field_count("line"))
    ).withColumn(
        "_app", clean_field(F.get(split_fields("line"), F.lit(0))).try_cast("long")
    ).join(F.broadcast(widths), "file", "left")
    blank = F.col("line") == ""
    over = ~blank & (F.col("_n") > F.col("width"))
    kept = ~blank & (F.col("_n") <= F.col("width"))
    return counted.groupBy("file", "width").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(over).alias("over_long"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept, F.col("_app"))).alias("distinct_apps"),
        F.max("_n").alias("max_fields"),
    ).select("file", "lines", "blank_lines", "over_long", "kept", "distinct_apps", "max_fields",
             F.col("width").cast("long").alias("width"))
