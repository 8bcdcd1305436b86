"""Grouped counts and means, and the small relational helpers the pipelines share.

Group keys that are null are left out of counts and means (a row without an app has no
series), while uniqueness checks (see ``quality``) treat null keys as one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def count_non_null(df: DataFrame, keys: Sequence[str], col: str, name: str = "count") -> DataFrame:
    """Non-null values of ``col`` per group of non-null keys, repeats included."""
    return df.where(_not_null(keys)).groupBy(*keys).agg(F.count(F.col(col)).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "count", ordered: bool = False) -> DataFrame:
    """Rows per distinct non-null value of ``col``; most frequent first when ``ordered``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.desc(name), F.asc(col)) if ordered else counts


def daily_mean(df: DataFrame, keys: Sequence[str], day: Column, value: str,
               day_name: str = "date", name: str = "mean") -> DataFrame:
    """Mean of ``value`` per key and calendar day, ignoring null values; groups whose values
    are all null get a null mean. Rows with a null key or day are left out. Missing days are
    not filled. A partial aggregate: each task pre-aggregates before the shuffle."""
    keyed = df.select(*keys, day.alias(day_name), value).where(_not_null([*keys, day_name]))
    return keyed.groupBy(*keys, day_name).agg(
        F.avg(value).alias(name), F.count(value).alias("readings"))


def with_group_count(df: DataFrame, keys: Sequence[str], col: str | None = None,
                     name: str = "group_count", how: str = "left") -> DataFrame:
    """Every row with its group's count of rows (or of non-null ``col`` values).

    Rows with a null key get a null count. The counts are a partial aggregate joined back on
    the keys, so a group holding a large share of the rows is never gathered in one task (a
    window over the group would be).
    """
    aliases = [f"_gk{i}" for i in range(len(keys))]
    counted = F.count(F.col(col)) if col else F.count(F.lit(1))
    counts = df.where(_not_null(keys)).groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).agg(
        counted.alias(name))
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(a) for k, a in zip(keys, aliases)])
    return df.join(counts, cond, how).drop(*aliases)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last (for presentation and export only)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (for example ``app_id`` to ``appid``, ``Time`` to ``date``)."""
    return df.withColumnsRenamed(dict(mapping))
