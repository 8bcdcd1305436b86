"""Price history reports: changes, promotions and their effect on players.

Per-app windows run on daily price rows reduced to one row per app and day, so a partition
holds at most one row per day of the fixed price period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.joins import as_of_join
from playmetrics.operators.timeseries import consecutive_runs, previous_values


def _price_days(prices: DataFrame) -> DataFrame:
    """Price fact rows reduced per (appid, date): lowest list price, highest discount."""
    return prices.where(F.col("appid").isNotNull() & F.col("date").isNotNull()).groupBy(
        "appid", "date"
    ).agg(F.min("Initialprice").alias("initialprice"), F.max("Discount").alias("discount"))


def price_changes(prices: DataFrame) -> DataFrame:
    """Dates whose (list price, discount) differs from the app's previous price date."""
    prev = previous_values(_price_days(prices), "appid", "date", ["initialprice", "discount"])
    same = F.col("initialprice").eqNullSafe(F.col("prev_initialprice")) & F.col("discount").eqNullSafe(
        F.col("prev_discount")
    )
    return prev.filter(F.col("prev_date").isNotNull() & ~same).select(
        "appid", "date", "prev_date", "prev_initialprice", "initialprice", "prev_discount", "discount"
    )


def promotion_periods(prices: DataFrame) -> DataFrame:
    """Maximal runs of consecutive discounted dates per app, with the largest discount."""
    disc = prices.where(
        F.col("appid").isNotNull() & F.col("date").isNotNull() & (F.col("Discount") > 0)
    ).groupBy("appid", "date").agg(F.max("Discount").alias("_disc"))
    return consecutive_runs(disc, "appid", "date", F.max("_disc").alias("max_discount"))


def promotion_uplift(promotions: DataFrame, facts: DataFrame, before_days: int = 7) -> DataFrame:
    """Mean players during each promotion against the ``before_days`` days before it.

    Each promotion is expanded into its calendar days (its own days plus the days before),
    which turns the date-range condition into an equi-join on (appid, date). Promotions of an
    app are disjoint runs within the fixed price period, so the expansion is bounded.
    """
    days = promotions.select(
        "appid", "start_date", "end_date",
        F.explode(F.sequence(F.date_sub("start_date", before_days), F.col("end_date"))).alias("date"),
    ).withColumn("_during", F.col("date") >= F.col("start_date"))
    joined = days.join(facts.select("appid", "date", "Playercount"), ["appid", "date"])
    means = joined.groupBy("appid", "start_date").agg(
        F.avg(F.when(F.col("_during"), F.col("Playercount"))).alias("during_mean"),
        F.avg(F.when(~F.col("_during"), F.col("Playercount"))).alias("before_mean"),
    )
    out = promotions.select("appid", "start_date", "end_date").join(means, ["appid", "start_date"], "left")
    uplift = F.when(F.col("before_mean") != 0, F.col("during_mean") / F.col("before_mean") - 1)
    return out.select("appid", "start_date", "end_date", "during_mean", "before_mean", uplift.alias("uplift"))


def discount_effect(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per app: mean players on discounted days against full-price days (same-day join)."""
    joined = facts.select("appid", "date", "Playercount").join(
        prices.select("appid", "date", "Discount"), ["appid", "date"]
    )
    disc = F.col("Discount") > 0
    full = F.col("Discount") == 0
    out = joined.groupBy("appid").agg(
        F.count_if(disc).alias("discount_rows"),
        F.count_if(full).alias("full_price_rows"),
        F.avg(F.when(disc, F.col("Playercount"))).alias("mean_players_discount"),
        F.avg(F.when(full, F.col("Playercount"))).alias("mean_players_full"),
    )
    uplift = F.when(
        F.col("mean_players_full") != 0, F.col("mean_players_discount") / F.col("mean_players_full") - 1
    )
    return out.withColumn("uplift", uplift)


def price_asof_player_counts(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each fact paired with the price rows of its app on the latest price date on or before
    the fact's date (the last known price carried forward)."""
    joined = as_of_join(
        facts.select("appid", "date", "Playercount"),
        prices.select("appid", "date", "Initialprice", "Discount"),
        "appid", "date", "date", out="price_date",
    )
    return joined.select(
        "appid", "date", "Playercount", "price_date", "Initialprice", "Discount",
        F.datediff("date", "price_date").cast("long").alias("days_since_price"),
    )


def price_coverage(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per fact app: distinct fact dates, those with a same-day price, the price period and
    the covered share."""
    fact_days = facts.select("appid", "date").distinct()
    price_days = prices.select("appid", "date").where(F.col("date").isNotNull()).distinct()
    priced = fact_days.join(price_days.withColumn("_p", F.lit(1)), ["appid", "date"], "left")
    per_app = priced.groupBy("appid").agg(
        F.count(F.lit(1)).alias("fact_dates"), F.count("_p").alias("priced_dates")
    )
    span = prices.where(F.col("appid").isNotNull()).groupBy("appid").agg(
        F.min("date").alias("first_price_date"), F.max("date").alias("last_price_date")
    )
    return per_app.join(span, "appid", "left").select(
        "appid", "fact_dates", "priced_dates", "first_price_date", "last_price_date",
        (F.col("priced_dates").cast("double") / F.col("fact_dates")).alias("coverage"),
    )


# List-price bands (currency units): lower bounds, each band up to the next bound.
PRICE_BANDS = ((0.0, "free"), (0.01, "under 5"), (5.0, "5 to 10"), (10.0, "10 to 20"),
               (20.0, "20 to 40"), (40.0, "40 and over"))


def price_band(price: str) -> Column:
    """The band of a list price (null for a null price)."""
    p = F.col(price)
    out = None
    for lower, label in reversed(PRICE_BANDS):
        cond = p >= lower
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def price_tier_players(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per list-price band and ISO year: apps, fact rows joined to a same-day price (each
    matching pair one row) and their mean players."""
    joined = facts.select("appid", "date", "year", "Playercount").join(
        prices.select("appid", "date", "Initialprice").where(F.col("Initialprice").isNotNull()),
        ["appid", "date"],
    )
    return joined.groupBy(price_band("Initialprice").alias("price_band"), "year").agg(
        F.count_distinct("appid").alias("apps"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg("Playercount").alias("mean_players"),
    )
