"""Sudden changes of an app's player count, and where it is going."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.dates import iso_weekday


def daily_values(facts: DataFrame) -> DataFrame:
    """One value per app and date, the mean of its fact rows: ``appid, date, players``."""
    return facts.groupBy("appid", "date").agg(F.avg("Playercount").alias("players"))


def player_count_anomalies(facts: DataFrame, days: int = 28, least_days: int = 14, factor: float = 2.0) -> DataFrame:
    """Dates on which an app has more than ``factor`` times its usual players, or fewer than that part of
    them. Usual is the median of its values in the ``days`` calendar days before; dates with fewer than
    ``least_days`` such values are not judged. An app has one value a day, so a window holds few rows."""
    before = Window.partitionBy("appid").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    seen = daily_values(facts).withColumn("_seen", F.array_sort(F.collect_list("players").over(before)))
    n = F.size("_seen")
    middle = (F.get("_seen", F.floor((n - 1) / 2).cast("int")) + F.get("_seen", F.floor(n / 2).cast("int"))) / 2
    judged = seen.where(n >= least_days).select("appid", "date", "players", middle.alias("usual_players"), n.cast("long").alias("days_compared"))
    return judged.where((F.col("players") > factor * F.col("usual_players")) | (F.col("players") * factor < F.col("usual_players")))


# Days that the level of a forecast may rest on; the back-test picks one of them for each app.
LEVEL_DAYS = (7, 14, 28, 56)


def _history(series: DataFrame, origin: Column, name: str) -> DataFrame:
    """What a forecast from ``origin`` knows of each app: its ``levels``, one for each of ``LEVEL_DAYS``, and
    ``weekdays``, each weekday's share of the level, from Monday."""
    age = F.date_diff(origin, "date")
    known = series.where((age >= 0) & (age < max(LEVEL_DAYS)))
    levels = [F.avg(F.when(age < d, F.col("players"))) for d in LEVEL_DAYS]
    weekdays = [F.avg(F.when(iso_weekday("date") == d, F.col("players"))) for d in range(1, 8)]
    rows = known.groupBy("appid").agg(F.avg("players").alias("_all"), *[c.alias(f"_l{i}") for i, c in enumerate(levels)],
                                      *[c.alias(f"_w{i}") for i, c in enumerate(weekdays)])
    # A level without values in its days rests on the next longer ones.
    full = F.array(*[F.coalesce(*[F.col(f"_l{j}") for j in range(i, len(LEVEL_DAYS))]) for i in range(len(LEVEL_DAYS))])
    shares = F.array(*[F.coalesce(F.when(F.col("_all") > 0, F.col(f"_w{i}") / F.col("_all")), F.lit(1.0)) for i in range(7)])
    return rows.select("appid", F.struct(full.alias("levels"), shares.alias("weekdays")).alias(name))


def _forecasts(known: str, day: Column) -> Column:
    """The forecast for a date from each level, none below 0."""
    share = F.element_at(F.col(known)["weekdays"], iso_weekday(day).cast("int"))
    return F.transform(F.col(known)["levels"], lambda level: F.greatest(F.lit(0.0), level * share))


def player_forecast(facts: DataFrame, cutoff: date | None = None, days: int = 28) -> DataFrame:
    """Players of each app on the ``days`` dates after ``cutoff``, from its values up to then:
    ``appid, date, actual, naive, forecast``, for apps with a value in the last ``days`` dates.

    A forecast is a recent level times the weekday's usual share of it. How many days the level rests on
    is chosen for each app by a back-test: the same forecast made ``days`` earlier, against what
    followed. ``naive`` repeats the last value of the same weekday. The default cutoff leaves the last
    ``days`` dates of the facts to compare with.
    """
    series = daily_values(facts)
    if cutoff is None:
        latest = facts.agg(F.max("date")).first()[0]
        cutoff = (latest or date(1970, 1, 1)) - timedelta(days=days)
    end, earlier = F.lit(cutoff), F.lit(cutoff - timedelta(days=days))
    past = series.where(F.col("date") <= end)

    tested = past.where(F.col("date") > earlier).join(_history(past, earlier, "_then"), "appid")
    errors = tested.select("appid", F.posexplode(_forecasts("_then", F.col("date"))).alias("choice", "value"), "players")
    errors = errors.groupBy("appid", "choice").agg(F.sum(F.abs(F.col("value") - F.col("players"))).alias("error"))
    chosen = errors.groupBy("appid").agg(F.min_by("choice", F.struct("error", "choice")).alias("choice"))

    active = past.where(F.col("date") > earlier).select("appid").distinct()
    known = active.join(_history(past, end, "_now"), "appid").join(chosen, "appid", "left")
    rows = known.withColumn("date", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days))))
    forecast = F.get(_forecasts("_now", F.col("date")), F.coalesce("choice", F.lit(LEVEL_DAYS.index(28))))
    naive = past.groupBy("appid", iso_weekday("date").alias("_weekday")).agg(F.max_by("players", "date").alias("naive"))
    rows = rows.select("appid", "date", forecast.alias("forecast"), iso_weekday("date").alias("_weekday"))
    after = series.where(F.col("date") > end).withColumnRenamed("players", "actual")
    return rows.join(naive, ["appid", "_weekday"], "left").join(after, ["appid", "date"], "left").select(
        "appid", "date", "actual", "naive", "forecast")
