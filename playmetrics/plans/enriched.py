"""The enriched daily player-count view: facts of known apps with their attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.numeric import percent_to_fraction
from playmetrics.operators.joins import join_distinct, join_optional, join_required

FACT_COLUMNS = ("appid", "date", "Playercount", "year", "week", "week_start_date")


def player_counts_enriched(
    facts: DataFrame,
    apps: DataFrame,
    developers: DataFrame,
    languages: DataFrame,
    publishers: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Facts inner-joined to the app dimension, then left-joined to developers, the distinct
    per-app language counts, publishers and the same-day price.

    Every combination of matching rows is kept, so repeated dimension or price keys multiply
    facts (a fan-out the quality reports expose). The dimension sides are per-app tables that
    Spark broadcasts when their measured size allows; the price side grows with the facts and
    is joined by shuffle on (appid, date).
    """
    app = apps.select(
        "appid",
        F.col("type").alias("app_type"),
        F.col("name").alias("app_name"),
        F.col("releasedate").alias("release_date"),
        F.col("freetoplay").alias("is_free_to_play"),
    )
    dev = developers.select("appid", F.col("developerfirm").alias("developer_firm"))
    lang = languages.select("appid", F.col("language_count").alias("count_of_language_available"))
    pub = publishers.select("appid", "publisher")
    price = prices.select(
        "appid", "date",
        F.col("Initialprice").alias("original_price"),
        percent_to_fraction("Discount").alias("discount_percentage"),
    )
    # Of the two sides of this join Spark could also choose to broadcast the facts.
    out = join_required(facts.select(*FACT_COLUMNS), F.broadcast(app), "appid")
    out = join_optional(out, dev, "appid")
    out = join_distinct(out, lang, "appid", ["count_of_language_available"])
    out = join_optional(out, pub, "appid")
    # Prices repeat from day to day, so their files are far smaller than their rows: going by the
    # files, Spark would gather the whole history in the driver and send it to every executor.
    out = join_optional(out, price.hint("merge"), ["appid", "date"])
    return out.select(
        *FACT_COLUMNS, "app_type", "app_name", "release_date", "is_free_to_play",
        "developer_firm", "count_of_language_available", "publisher", "original_price",
        "discount_percentage",
    )


def activity_before_release(enriched: DataFrame) -> DataFrame:
    """Enriched rows dated strictly before the app's release date."""
    return enriched.filter(F.col("release_date") > F.col("date"))


WEEKLY_DASHBOARD_KEYS = (
    "appid", "year", "week", "week_start_date", "app_type", "app_name", "release_date",
    "is_free_to_play", "developer_firm", "publisher", "count_of_language_available",
)


def weekly_enriched_dashboard(enriched: DataFrame) -> DataFrame:
    """The enriched view rolled up to app and ISO week with its attributes: view rows, mean
    and peak players, rows with a same-day price and their mean discount. Repeated dimension
    rows of an app stay visible as separate attribute combinations."""
    return enriched.groupBy(*WEEKLY_DASHBOARD_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("Playercount").alias("mean_players"),
        F.max("Playercount").alias("max_players"),
        F.count("discount_percentage").alias("priced_rows"),
        F.avg("discount_percentage").alias("mean_discount"),
    )
