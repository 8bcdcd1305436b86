"""Time-series operators over per-key daily series.

Windows here are partitioned by the series key and ordered by date. They are meant for
daily series, where one key holds at most one row per calendar day (plus repeats), so a
partition's size is bounded by the length of the time span rather than by the data volume.
Raw high-frequency feeds are reduced with aggregates before they reach these operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, key: str, date_col: str, *extra: Column) -> DataFrame:
    """Maximal runs of consecutive calendar dates per key:
    ``key, start_date, end_date, days`` plus any ``extra`` aggregates over the run's rows.
    Expects at most one row per key and date (reduce repeats first)."""
    rows = df.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
    w = Window.partitionBy(key).orderBy(date_col)
    islands = rows.withColumn("_grp", F.date_sub(F.col(date_col), F.row_number().over(w).cast("int")))
    return islands.groupBy(key, "_grp").agg(
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        *extra,
    ).drop("_grp")


def date_gaps(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Maximal runs of missing dates strictly between a key's first and last date:
    ``key, gap_start, gap_end, missing_days``."""
    dates = df.select(key, date_col).where(F.col(key).isNotNull() & F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(date_col)
    nxt = dates.withColumn("_next", F.lead(date_col).over(w))
    gaps = nxt.filter(F.datediff("_next", date_col) > 1)
    return gaps.select(
        key,
        F.date_add(date_col, 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", date_col) - 1).cast("long").alias("missing_days"),
    )


def trailing_window_mean(df: DataFrame, key: str, date_col: str, value: str, days: int) -> DataFrame:
    """Per distinct (key, date): rows and mean of ``value`` over the ``days`` calendar days
    ending on that date (missing days are simply absent, repeated rows count)."""
    per_day = df.groupBy(key, date_col).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    w = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-(days - 1), 0)
    )
    n = F.sum("_n").over(w)
    s = F.sum("_s").over(w)
    return per_day.select(key, date_col, n.alias("rows_in_window"), (s / n).alias("rolling_mean"))


def previous_values(df: DataFrame, key: str, date_col: str, values: list[str]) -> DataFrame:
    """Per (key, date) row: the key's previous date and the values there (``prev_<value>``),
    null on the key's first date. Expects one row per key and date."""
    w = Window.partitionBy(key).orderBy(date_col)
    return df.select(
        key, date_col, *values,
        F.lag(date_col).over(w).alias("prev_date"),
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
    )
