"""Fact tables: daily player counts from both feeds, and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.dates import iso_week, iso_year, reading_date, week_start
from playmetrics.functions.numeric import round_half_even
from playmetrics.operators.aggregates import daily_mean, rename_columns, union_by_name
from playmetrics.operators.cleaning import drop_any_null


def hourly_daily_means(hourly: DataFrame) -> DataFrame:
    """Raw readings rolled up to one unrounded mean per (appid, calendar date):
    ``appid, date, mean, readings``. Null counts are ignored; readings without an app or a
    parseable time, and days with no count at all, are dropped.

    The roll-up is a partial aggregate: each task pre-sums its readings per app and day before
    the shuffle, so a heavily sampled app costs no more shuffle than any other.
    """
    keyed = rename_columns(hourly, {"app_id": "appid"})
    daily = daily_mean(keyed, ["appid"], reading_date("Time"), "Playercount")
    return daily.where(F.col("mean").isNotNull())


def hourly_part(hourly: DataFrame) -> DataFrame:
    """The hourly feed's contribution to the fact: rounded daily means (ties to even)."""
    return hourly_daily_means(hourly).select(
        "appid", "date", round_half_even("mean").alias("Playercount")
    )


def daily_part(daily: DataFrame) -> DataFrame:
    """The daily feed's contribution: rows with an app, a day and a count; repeats stay."""
    rows = daily.select(F.col("app_id").alias("appid"), reading_date("Time").alias("date"), "Playercount")
    return drop_any_null(rows)


def with_iso_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ISO ``year``, ``week`` and the ``week_start_date`` Monday."""
    return df.withColumns({
        "year": iso_year(date_col),
        "week": iso_week(date_col),
        "week_start_date": week_start(date_col),
    })


def player_count_fact(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Both feeds stacked, duplicates kept, with ISO calendar fields:
    ``appid, date, Playercount, year, week, week_start_date``."""
    return with_iso_calendar(union_by_name(hourly_part(hourly), daily_part(daily)))


def player_count_fact_by_feed(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """The fact rows tagged with the feed they came from (``feed``: 'hourly' or 'daily')."""
    return hourly_part(hourly).withColumn("feed", F.lit("hourly")).unionByName(
        daily_part(daily).withColumn("feed", F.lit("daily"))
    )


def price_fact(prices: DataFrame) -> DataFrame:
    """Price history with ``appid`` and a parsed ``date``; the derivable final price is dropped
    and every row is kept: ``appid, Initialprice, date, Discount``."""
    return prices.select(
        F.col("app_id").alias("appid"),
        F.col("Initialprice"),
        reading_date("Date").alias("date"),
        F.col("Discount"),
    )
