"""Reports relating app attributes (languages, free-to-play, developers, publishers,
release year) to player activity.

Each report first reduces the facts to one row per app (rows, sum, mean), a partial
aggregate, and then joins that small per-app table to the attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.aggregates import count_non_null
from playmetrics.plans.reports.genres import app_group_flags
from playmetrics.schemas import GENRE_INDICATORS

MANY_LANGUAGES = 5


def app_fact_stats(facts: DataFrame) -> DataFrame:
    """Per fact app: ``fact_rows``, ``_sum`` of players and ``app_mean``."""
    return facts.groupBy("appid").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("Playercount").alias("_sum"),
        F.avg("Playercount").alias("app_mean"),
    )


def language_counts(languages: DataFrame) -> DataFrame:
    """Per app: its number of language-bridge rows (languages are never null there)."""
    return count_non_null(languages, ["appid"], "language", "language_count")


def language_count_vs_players(facts: DataFrame, languages: DataFrame) -> DataFrame:
    """Per language count: fact apps, the plain mean of their mean players, and whether the
    count exceeds five."""
    per_app = app_fact_stats(facts).join(language_counts(languages), "appid", "left").withColumn(
        "language_count", F.coalesce(F.col("language_count"), F.lit(0)).cast("long")
    )
    return per_app.groupBy("language_count").agg(
        F.count(F.lit(1)).alias("apps"), F.avg("app_mean").alias("mean_app_players")
    ).withColumn("many_languages", (F.col("language_count") > MANY_LANGUAGES).cast("long"))


def free_to_play_comparison(facts: DataFrame, apps: DataFrame) -> DataFrame:
    """Per (free-to-play flag, ISO year): apps, joined fact rows and mean players."""
    joined = facts.select("appid", "year", "Playercount").join(
        apps.select("appid", F.col("freetoplay").alias("is_free_to_play")), "appid"
    )
    return joined.groupBy("is_free_to_play", "year").agg(
        F.count_distinct("appid").alias("apps"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg("Playercount").alias("mean_players"),
    )


def _portfolio(pairs: DataFrame, key: str, facts: DataFrame) -> DataFrame:
    distinct_pairs = pairs.select("appid", key).distinct()
    joined = distinct_pairs.join(app_fact_stats(facts), "appid", "left")
    return joined.groupBy(key).agg(
        F.count_distinct("appid").alias("apps"),
        F.count_distinct(F.when(F.col("fact_rows").isNotNull(), F.col("appid"))).alias("apps_with_facts"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        (F.sum("_sum") / F.sum("fact_rows")).alias("mean_players"),
    )


def developer_portfolio(developers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per developer firm: apps, apps with facts, their fact rows and mean players."""
    return _portfolio(developers, "developerfirm", facts)


def publisher_portfolio(publishers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per publisher ('unknown' included): apps, apps with facts, fact rows, mean players."""
    return _portfolio(publishers, "publisher", facts)


def release_year_cohorts(apps: DataFrame, facts: DataFrame) -> DataFrame:
    """Per release year: apps, apps with facts, their fact rows and mean players."""
    cohorts = apps.select("appid", F.year("releasedate").cast("long").alias("release_year")).distinct()
    joined = cohorts.join(app_fact_stats(facts), "appid", "left")
    return joined.groupBy("release_year").agg(
        F.count_distinct("appid").alias("apps"),
        F.count_distinct(F.when(F.col("fact_rows").isNotNull(), F.col("appid"))).alias("apps_with_facts"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        (F.sum("_sum") / F.sum("fact_rows")).alias("mean_players"),
    )


def app_feature_table(apps: DataFrame, languages: DataFrame, indicators: DataFrame,
                      facts: DataFrame, prices: DataFrame) -> DataFrame:
    """One feature row per app of the dimension: release year, free-to-play, languages,
    genre-group flags, activity and discounts."""
    base = apps.where(F.col("appid").isNotNull()).groupBy("appid").agg(
        F.min(F.year("releasedate")).cast("long").alias("release_year"),
        F.max("freetoplay").alias("is_free_to_play"),
    )
    price_stats = prices.groupBy("appid").agg(
        F.count(F.lit(1)).alias("price_days"),
        F.avg(F.col("Discount") / F.lit(100.0)).alias("mean_discount"),
    )
    out = (
        base.join(language_counts(languages), "appid", "left")
        .join(app_group_flags(indicators), "appid", "left")
        .join(app_fact_stats(facts), "appid", "left")
        .join(price_stats, "appid", "left")
    )
    lc = F.coalesce(F.col("language_count"), F.lit(0)).cast("long")
    return out.select(
        "appid", "release_year", "is_free_to_play",
        lc.alias("language_count"),
        (lc > MANY_LANGUAGES).cast("long").alias("many_languages"),
        *[F.coalesce(F.col(f"genre_{g}"), F.lit(0)).cast("long").alias(f"genre_{g}") for g in GENRE_INDICATORS],
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.col("app_mean").alias("mean_players"),
        F.coalesce(F.col("price_days"), F.lit(0)).cast("long").alias("price_days"),
        "mean_discount",
    )


LAUNCH_DAYS = 30


def launch_success(apps: DataFrame, facts: DataFrame, launch_days: int = LAUNCH_DAYS) -> DataFrame:
    """Per (appid, release date) of the dimension: activity in the first ``launch_days`` days
    from release (rows, active days, mean and peak players) against the mean after that
    window, and their ratio (``retention``, null when either mean is missing or the launch
    mean is 0).

    The launch window is expanded into its calendar days and equi-joined to the facts on
    (appid, date), so no range join is needed; the expansion is ``launch_days`` rows per app.
    """
    released = apps.select("appid", "releasedate").where(
        F.col("appid").isNotNull() & F.col("releasedate").isNotNull()).distinct()
    window_days = released.select(
        "appid", "releasedate",
        F.explode(F.sequence(F.col("releasedate"), F.date_add("releasedate", launch_days - 1))).alias("date"),
    )
    f = facts.select("appid", "date", "Playercount")
    launch = window_days.join(f, ["appid", "date"]).groupBy("appid", "releasedate").agg(
        F.count(F.lit(1)).alias("launch_rows"),
        F.count_distinct("date").alias("launch_active_days"),
        F.avg("Playercount").alias("launch_mean_players"),
        F.max("Playercount").alias("launch_peak_players"),
    )
    after = released.join(f, "appid").where(
        F.col("date") >= F.date_add("releasedate", launch_days)
    ).groupBy("appid", "releasedate").agg(F.avg("Playercount").alias("later_mean_players"))
    out = released.join(launch, ["appid", "releasedate"], "left").join(after, ["appid", "releasedate"], "left")
    retention = F.when(F.col("launch_mean_players") != 0,
                       F.col("later_mean_players") / F.col("launch_mean_players"))
    return out.select(
        "appid", F.col("releasedate").alias("release_date"),
        F.coalesce(F.col("launch_rows"), F.lit(0)).cast("long").alias("launch_rows"),
        F.coalesce(F.col("launch_active_days"), F.lit(0)).cast("long").alias("launch_active_days"),
        "launch_mean_players", "launch_peak_players", "later_mean_players", retention.alias("retention"),
    )
