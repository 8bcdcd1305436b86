"""Joins of the star schema, including an as-of join, which Spark has no operator for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_required(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join that enforces the foreign key: facts of unknown keys disappear."""
    return fact.join(dim, key, "inner")


def join_optional(fact: DataFrame, dim: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left equi-join; unmatched facts get nulls, repeated dimension keys multiply facts."""
    return fact.join(dim, keys if isinstance(keys, str) else list(keys), "left")


def join_distinct(fact: DataFrame, bridge: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left join to the distinct ``(key, *cols)`` rows of a bridge table, so that the bridge's
    repeats do not multiply the facts."""
    return fact.join(bridge.select(key, *cols).distinct(), key, "left")


def as_of_dates(
    left: DataFrame, right: DataFrame, key: str, left_date: str, right_date: str, out: str = "asof_date"
) -> DataFrame:
    """For each distinct (key, left date), the latest right date on or before it (null when
    there is none): ``key, left_date, out``.

    Both sides are reduced to distinct (key, date) pairs and merged into one date-ordered
    stream per key; a running ``last(ignorenulls)`` carries the latest right date forward.
    Per key, the stream holds at most one row per calendar day of each side, so no partition
    grows with the number of facts, and no range or cross join is needed.
    """
    facts = left.select(F.col(key), F.col(left_date).alias("_d")).distinct() \
        .withColumn("_side", F.lit(1)).withColumn("_rd", F.lit(None).cast("date"))
    marks = right.select(F.col(key), F.col(right_date).alias("_d")).where(F.col("_d").isNotNull()).distinct() \
        .withColumn("_side", F.lit(0)).withColumn("_rd", F.col("_d"))
    w = Window.partitionBy(key).orderBy("_d", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = facts.unionByName(marks).withColumn("_asof", F.last("_rd", ignorenulls=True).over(w))
    return carried.filter(F.col("_side") == 1).select(
        key, F.col("_d").alias(left_date), F.col("_asof").alias(out)
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_date: str, right_date: str, out: str = "asof_date"
) -> DataFrame:
    """Pair each left row with every right row of its key dated on the latest right date on or
    before the left row's date; left rows with no such date get nulls."""
    mapping = as_of_dates(left, right, key, left_date, right_date, out)
    with_date = left.join(mapping, [key, left_date], "left")
    return with_date.join(
        right.withColumnRenamed(right_date, out), [key, out], "left"
    )
