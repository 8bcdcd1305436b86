"""Data-quality checks on the raw feeds, the fact table and the enriched view.

Checks never alter data: they return offending rows or per-key summaries. Per-app counts are
computed as partial aggregates before anything is joined, so the one app that is sampled many
times an hour does not concentrate work in a single task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions.dates import day_deadline_micros, reading_date, reading_epoch_micros, reading_time
from playmetrics.operators import quality
from playmetrics.operators.aggregates import sort_rows
from playmetrics.plans.facts import hourly_part
from playmetrics.schemas import EXPECTED_SERIES_DAYS, LATENESS_HOURS


# ---------------------------------------------------------------------------------------------
# Raw feeds
# ---------------------------------------------------------------------------------------------
def incomplete_series_daily(daily: DataFrame, expected: int = EXPECTED_SERIES_DAYS) -> DataFrame:
    """Raw daily rows of apps without exactly ``expected`` rows (before nulls are removed)."""
    return quality.incomplete_series(daily, "app_id", expected)


def incomplete_series_hourly(hourly: DataFrame, expected: int = EXPECTED_SERIES_DAYS) -> DataFrame:
    """Rolled-up hourly days of apps without exactly ``expected`` daily values."""
    return quality.incomplete_series(hourly_part(hourly), "appid", expected)


def duplicate_readings(feed: DataFrame) -> DataFrame:
    """Every raw reading whose (app_id, Time) text occurs more than once, with ``copies``."""
    return quality.non_unique_rows(feed, ["app_id", "Time"])


def all_null_days_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly app-days whose readings all lack a count: ``app_id, date, readings``."""
    days = hourly.select("app_id", reading_date("Time").alias("date"), "Playercount").where(
        F.col("app_id").isNotNull() & F.col("date").isNotNull()
    )
    per_day = days.groupBy("app_id", "date").agg(
        F.count(F.lit(1)).alias("readings"), F.count("Playercount").alias("_counted")
    )
    return per_day.filter(F.col("_counted") == 0).drop("_counted")


def null_only_series(daily: DataFrame) -> DataFrame:
    """Daily-feed apps whose every count is null: ``app_id, row_count``."""
    per_app = daily.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("Playercount").alias("_counted")
    )
    return per_app.filter(F.col("_counted") == 0).drop("_counted")


def late_readings(hourly: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Readings received more than ``lateness_hours`` after the end of their day (Time read as
    UTC), with ``delay_hours`` between the reading and its receipt."""
    t = reading_time("Time")
    received = F.unix_micros("received_at")
    late = received > day_deadline_micros(t, lateness_hours)
    delay = (received - reading_epoch_micros(t)) / F.lit(3_600_000_000.0)
    return hourly.where(late).select(
        "app_id", "Time", "Playercount", "received_at", delay.alias("delay_hours")
    )


def final_price_consistency(prices: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Raw price rows whose final price is missing or differs from list price and discount by
    more than ``tolerance``, with the ``expected_final`` price."""
    expected = F.col("Initialprice") * (F.lit(100) - F.col("Discount")) / F.lit(100)
    out = prices.withColumn("expected_final", expected.cast("double"))
    return out.filter(
        F.col("Finalprice").isNull() | (F.abs(F.col("Finalprice") - F.col("expected_final")) > tolerance)
    )


def price_days_per_app(prices: DataFrame) -> DataFrame:
    """Per app: price rows, distinct days, first and last day."""
    d = reading_date("Date")
    return prices.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_distinct("Date").alias("distinct_dates"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


# ---------------------------------------------------------------------------------------------
# Catalogue
# ---------------------------------------------------------------------------------------------
def duplicate_names(app_info: DataFrame) -> DataFrame:
    """Raw catalogue lines sharing their exact name with another line (null names are one
    name), sorted by name with nulls last."""
    rows = quality.non_unique_rows(app_info, ["name"], "_copies").drop("_copies")
    return sort_rows(rows, ["name", "line_no"])


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFKC form, trimmed, inner white space collapsed to one space, fully case-folded."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).split()).casefold()
    return names.map(one)


def name_collisions_normalised(app_info: DataFrame) -> DataFrame:
    """Catalogue lines whose normalised names collide across at least two distinct
    (appid, name) pairs: ``line_no, appid, name, normalised_name``."""
    named = app_info.where(F.col("name").isNotNull())
    # Normalise each distinct name once; the Python step sees names, not lines.
    names = named.select("name").distinct().withColumn("normalised_name", normalise_name("name"))
    keyed = named.select("line_no", "appid", "name").join(names, "name")
    groups = keyed.groupBy(F.col("normalised_name").alias("_norm")).agg(
        F.count_distinct(F.struct("appid", "name")).alias("_pairs")
    ).filter(F.col("_pairs") >= 2)
    return keyed.join(groups, F.col("normalised_name") == F.col("_norm")).select(
        "line_no", "appid", "name", "normalised_name"
    )


def dimension_key_duplicates(apps: DataFrame, developers: DataFrame, publishers: DataFrame,
                             languages: DataFrame) -> DataFrame:
    """Apps with more than one row in a dimension: ``dimension, appid, row_count``."""
    keyed = (
        apps.select(F.lit("app").alias("dimension"), "appid")
        .unionByName(developers.select(F.lit("developer").alias("dimension"), "appid"))
        .unionByName(publishers.select(F.lit("publisher").alias("dimension"), "appid"))
        .unionByName(
            languages.select("appid", "language_count").distinct()
            .select(F.lit("language_count").alias("dimension"), "appid")
        )
    ).where(F.col("appid").isNotNull())
    return keyed.groupBy("dimension", "appid").agg(F.count(F.lit(1)).alias("row_count")).filter(
        F.col("row_count") > 1
    )


# ---------------------------------------------------------------------------------------------
# Facts, dimensions and the view
# ---------------------------------------------------------------------------------------------
def orphan_facts(apps: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose app is null or missing from the app dimension, per source table and
    app: ``source, app_id, row_count``. Rows are counted per app first, so only one row per
    app and source meets the anti-join."""
    known = apps.select(F.col("appid").alias("app_id")).where(F.col("app_id").isNotNull()).distinct()
    parts = []
    for name, df in sources.items():
        counts = df.groupBy("app_id").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(known, "app_id", "left_anti").select(
            F.lit(name).alias("source"), "app_id", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_overlap(hourly_facts: DataFrame, daily_facts: DataFrame) -> DataFrame:
    """Apps in both parts of the fact table: ``appid, hourly_days, daily_days, shared_days``."""
    h = hourly_facts.select("appid", "date").distinct()
    d = daily_facts.select("appid", "date").distinct()
    hc = h.groupBy("appid").agg(F.count(F.lit(1)).alias("hourly_days"))
    dc = d.groupBy("appid").agg(F.count(F.lit(1)).alias("daily_days"))
    shared = h.join(d, ["appid", "date"]).groupBy("appid").agg(F.count(F.lit(1)).alias("shared_days"))
    return hc.join(dc, "appid").join(shared, "appid", "left").select(
        "appid", "hourly_days", "daily_days",
        F.coalesce(F.col("shared_days"), F.lit(0)).alias("shared_days"),
    )


def enriched_fanout(enriched: DataFrame) -> DataFrame:
    """View keys (appid, date) carrying more than one row: ``appid, date, row_count``."""
    return enriched.groupBy("appid", "date").agg(F.count(F.lit(1)).alias("row_count")).filter(
        F.col("row_count") > 1
    )


def dimension_coverage(facts: DataFrame, apps: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Share of fact apps (known to the app dimension) that each dimension describes:
    ``dimension, fact_apps, covered_apps, share``."""
    fact_apps = facts.select("appid").distinct().join(
        apps.select("appid").distinct(), "appid", "left_semi"
    )
    described = None
    probes = None
    for name, df in dims.items():
        d = df.select(F.lit(name).alias("dimension"), "appid").where(F.col("appid").isNotNull()).distinct()
        p = fact_apps.select(F.lit(name).alias("dimension"), "appid")
        described = d if described is None else described.unionByName(d)
        probes = p if probes is None else probes.unionByName(p)
    marked = probes.join(described.withColumn("_hit", F.lit(1)), ["dimension", "appid"], "left")
    out = marked.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("fact_apps"), F.count("_hit").alias("covered_apps")
    )
    return out.withColumn("share", F.col("covered_apps").cast("double") / F.col("fact_apps"))


def facts_before_release_summary(enriched: DataFrame, before: DataFrame) -> DataFrame:
    """Per (appid, release_date) with rows before release: ``before_rows``, the app's first
    date in the view and ``days_early``."""
    counts = before.groupBy("appid", "release_date").agg(F.count(F.lit(1)).alias("before_rows"))
    first = enriched.groupBy("appid").agg(F.min("date").alias("first_date"))
    return counts.join(first, "appid").select(
        "appid", "release_date", "before_rows", "first_date",
        F.datediff("release_date", "first_date").cast("long").alias("days_early"),
    )


def apps_without_facts(apps: DataFrame, facts: DataFrame) -> DataFrame:
    """App-dimension rows whose appid has no fact row."""
    return apps.join(facts.select("appid").distinct(), "appid", "left_anti")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, nulls and exact distinct non-null values."""
    out = None
    for name, df in tables.items():
        prof = quality.column_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out
