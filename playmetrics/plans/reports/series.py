"""Player-activity analytics over the daily fact table and the raw hourly feed.

Windows partitioned by app run on the daily fact table, where an app holds at most one row
per day of the fixed time span (plus repeats). Reports on the raw hourly feed use only
aggregates (partial, combined map-side) so that the heavily sampled app never sits whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import iso_weekday, reading_time
from playmetrics.operators.timeseries import date_gaps, previous_values, trailing_window_mean


def weekly_player_counts(facts: DataFrame) -> DataFrame:
    """Per (appid, ISO year, ISO week): Monday, days (rows), mean and max players."""
    return facts.groupBy("appid", "year", "week").agg(
        F.min("week_start_date").alias("week_start_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg("Playercount").alias("mean_players"),
        F.max("Playercount").alias("max_players"),
    )


def top_apps_per_week(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with the highest weekly mean in each ISO week (ties to the smaller appid).

    ``row_number() <= k`` lets Spark keep only the top rows of each week inside every task
    before the shuffle (a group limit), so a week's whole app list never moves.
    """
    weekly = facts.groupBy("year", "week", "appid").agg(F.avg("Playercount").alias("mean_players"))
    w = Window.partitionBy("year", "week").orderBy(F.desc("mean_players"), F.asc("appid"))
    ranked = weekly.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= k).select("year", "week", "rank", "appid", "mean_players")


def rolling_7day_players(facts: DataFrame, days: int = 7) -> DataFrame:
    """Per (appid, date): fact rows and mean over the trailing ``days`` calendar days."""
    return trailing_window_mean(facts, "appid", "date", "Playercount", days)


def day_over_day_change(facts: DataFrame) -> DataFrame:
    """Each app-day's mean against the app's previous reported day."""
    per_day = facts.groupBy("appid", "date").agg(F.avg("Playercount").alias("value"))
    prev = previous_values(per_day, "appid", "date", ["value"])
    change = F.col("value") - F.col("prev_value")
    pct = F.when(F.col("prev_value") != 0, change / F.col("prev_value"))
    return prev.select("appid", "date", "value", "prev_date", "prev_value",
                       change.alias("change"), pct.alias("pct_change"))


def series_gaps(facts: DataFrame) -> DataFrame:
    """Runs of missing days inside each app's series."""
    return date_gaps(facts, "appid", "date")


def weekday_profile(facts: DataFrame) -> DataFrame:
    """Per app and ISO weekday: mean players, the app's overall mean and their ratio."""
    by_day = facts.groupBy("appid", iso_weekday("date").alias("weekday")).agg(
        F.avg("Playercount").alias("weekday_mean")
    )
    overall = facts.groupBy("appid").agg(F.avg("Playercount").alias("app_mean"))
    ratio = F.when(F.col("app_mean") != 0, F.col("weekday_mean") / F.col("app_mean"))
    return by_day.join(overall, "appid").select(
        "appid", "weekday", "weekday_mean", "app_mean", ratio.alias("ratio")
    )


def monthly_seasonality(facts: DataFrame) -> DataFrame:
    """Per calendar month: apps with an index, their mean index (month mean over the app's
    overall mean, apps with a zero mean left out) and all fact rows of the month."""
    per_month = facts.groupBy("appid", F.month("date").cast("long").alias("month")).agg(
        F.avg("Playercount").alias("_month_mean"), F.count(F.lit(1)).alias("_rows")
    )
    overall = facts.groupBy("appid").agg(F.avg("Playercount").alias("_app_mean"))
    idx = F.when(F.col("_app_mean") != 0, F.col("_month_mean") / F.col("_app_mean"))
    joined = per_month.join(overall, "appid").withColumn("_index", idx)
    return joined.groupBy("month").agg(
        F.count("_index").alias("apps"),
        F.avg("_index").alias("mean_index"),
        F.sum("_rows").alias("fact_rows"),
    )


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Per app and hour of day (as written): readings and mean raw count."""
    hours = hourly.select(
        "app_id", F.hour(reading_time("Time")).cast("long").alias("hour"), "Playercount"
    ).where(F.col("app_id").isNotNull() & F.col("Playercount").isNotNull() & F.col("hour").isNotNull())
    return hours.groupBy("app_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("Playercount").alias("mean_players")
    )


def peak_players(hourly: DataFrame) -> DataFrame:
    """Per app: readings, the largest count and the earliest time it was reached.

    One aggregate: ``min_by`` over (negated count, time) picks the peak's first occurrence
    without joining the maximum back to the readings.
    """
    t = reading_time("Time")
    pc = F.col("Playercount")
    order = F.when(pc.isNotNull() & t.isNotNull(), F.struct(-pc, t))
    return hourly.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(pc).alias("max_players"),
        F.min_by(t, order).alias("peak_time"),
    )


def approx_player_quantiles(hourly: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per app: exact reading count and approximate p50, p90 and p99 of the raw counts.

    ``percentile_approx`` keeps a mergeable sketch per app, so the aggregate is partial and
    its rank error is at most ``1 / accuracy`` of the app's readings.
    """
    q = F.percentile_approx("Playercount", [0.5, 0.9, 0.99], accuracy)
    per_app = hourly.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("Playercount").alias("readings"), q.alias("_q")
    )
    return per_app.where(F.col("readings") > 0).select(
        "app_id", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_daily_player_median(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per date: distinct apps (exact) and the approximate median fact count."""
    return facts.groupBy("date").agg(
        F.count_distinct("appid").alias("apps"),
        F.percentile_approx("Playercount", 0.5, accuracy).alias("median_players"),
    )


def apps_reporting_per_day(facts_by_feed: DataFrame) -> DataFrame:
    """Per date: distinct apps reported by the hourly roll-up, by the daily feed, and by
    either."""
    return facts_by_feed.groupBy("date").agg(
        F.count_distinct(F.when(F.col("feed") == "hourly", F.col("appid"))).alias("hourly_apps"),
        F.count_distinct(F.when(F.col("feed") == "daily", F.col("appid"))).alias("daily_apps"),
        F.count_distinct("appid").alias("all_apps"),
    )


def app_series(hourly: DataFrame, app_id: int) -> DataFrame:
    """Every raw reading of one app, unchanged."""
    return hourly.filter(F.col("app_id") == app_id)


def app_lifetime_summary(facts: DataFrame) -> DataFrame:
    """Per fact app: first and last date, distinct active days, the span they cover and its
    coverage, fact rows, peak and mean daily players (an app page of the dashboard)."""
    per_app = facts.groupBy("appid").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("active_days"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.max("Playercount").alias("peak_players"),
        F.avg("Playercount").alias("mean_players"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("long")
    return per_app.select(
        "appid", "first_date", "last_date", "active_days", span.alias("span_days"),
        (F.col("active_days") / span).alias("coverage"), "fact_rows", "peak_players", "mean_players",
    )
