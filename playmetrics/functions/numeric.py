"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number with ties to even (2.5 -> 2, 3.5 -> 4), keeping a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 0).cast("double")


def to_integer(c: Column | str, strict: bool = False, what: str = "value") -> Column:
    """Truncate a number to a long. A null gives null, or stops the query when ``strict``."""
    c = F.col(c) if isinstance(c, str) else c
    as_long = c.cast("double").cast("long")
    if strict:
        return F.when(c.isNull(), F.raise_error(F.lit(f"{what} is missing"))).otherwise(as_long)
    return as_long


def percent_to_fraction(c: Column | str) -> Column:
    """A percentage as a fraction: 75 -> 0.75."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") / F.lit(100.0)
