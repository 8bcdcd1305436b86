"""Row filters, deduplication and null handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row only when every listed column is null."""
    return df.dropna(how="all", subset=list(cols))


def drop_any_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop a row with a null in any listed column (every column by default)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with constants, per column."""
    return df.fillna(dict(values))


def exclude_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Remove rows whose column holds one of the values (null rows are kept)."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the first row of each key in ``order``; null keys form one group.

    ``order`` must be unique (a line number). The first line of each key is found with a
    partial aggregate (``min``), which combines map-side and so copes with a key that holds a
    large share of the rows, then selected by a semi-join on the unique order column.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias(order)).select(order)
    return df.join(firsts, order, "left_semi")


def count_char(c: Column | str, char: str) -> Column:
    """How many times a single character occurs in the text (null for null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))


def filter_by_char_count(df: DataFrame, col: str, char: str, n: int) -> DataFrame:
    """Keep rows whose text holds the character exactly ``n`` times; null text fails."""
    return df.filter(count_char(col, char) == n)


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null in any listed column (every column by default)."""
    cols = list(cols) if cols else df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)
