"""Reshaping: wide slots to long rows, category grouping and one-hot indicators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt_slots(df: DataFrame, ids: Sequence[str], slots: Sequence[str], value_name: str) -> DataFrame:
    """One row per id and slot, the slot name discarded; null values are kept."""
    return df.unpivot(list(ids), list(slots), "_slot", value_name).drop("_slot")


def group_categories(c: Column | str, groups: Mapping[str, Sequence[str]]) -> Column:
    """Map labels onto groups by exact match; other labels pass through unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for group, labels in groups.items():
        cond = c.isin(list(labels))
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return c if out is None else out.otherwise(c)


def one_hot(df: DataFrame, col: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Replace a column with one 0/1 long indicator per category (``<prefix>_<category>``).

    Rows are not merged: each input row keeps one output row, with all zeros when its value is
    none of the categories. Spaces in category names become underscores.
    """
    prefix = col if prefix is None else prefix
    indicators = [
        F.col(col).eqNullSafe(F.lit(cat)).cast("long").alias(f"{prefix}_{cat.replace(' ', '_')}")
        for cat in categories
    ]
    others = [c for c in df.columns if c != col]
    return df.select(*others, *indicators)
