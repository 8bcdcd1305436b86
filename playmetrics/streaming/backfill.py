"""Repair published daily means with the readings that came too late for the streaming roll-up.

The roll-up publishes each day once and leaves late readings out. The repair recomputes only the days
that late readings fall on, each from all its readings, and adds a corrected row for every day whose value
changes. Nothing is added up onto earlier results, so a repair that is stopped or run again counts no
reading twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.dates import reading_date
from playmetrics.functions.numeric import round_half_even
from playmetrics.plans.facts import hourly_daily_means
from playmetrics.plans.reports.checks import late_readings
from playmetrics.schemas import LATENESS_HOURS
from playmetrics.settings import new_run_id

_DAYS = "appid long, date date, Playercount double, readings long, version string"


class PublishedDays:
    """Daily means under ``root``, one row per app and day for readers. Rows are only ever added, each
    with a version; the latest version of a day counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, days: DataFrame) -> None:
        """Publish days (``appid, date, Playercount, readings``), in place of earlier rows of the same days."""
        days.select("appid", "date", "Playercount", "readings", F.lit(new_run_id()).alias("version")).write.mode(
            "append").parquet(self.root)

    def read(self) -> DataFrame:
        rows = self.spark.read.schema(_DAYS).parquet(self.root)
        latest = rows.groupBy("appid", "date").agg(F.max_by(F.struct("Playercount", "readings"), "version").alias("_latest"))
        return latest.select("appid", "date", "_latest.*")


def repair_late_days(readings: DataFrame, table: PublishedDays, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Correct ``table`` by the late readings among ``readings`` and return one row per day that has some:
    ``appid, date, published_players`` (null if the day was missing), ``corrected_players, late_count``."""
    late = late_readings(readings, lateness_hours).where("app_id IS NOT NULL AND Playercount IS NOT NULL").groupBy(
        F.col("app_id").alias("appid"), reading_date("Time").alias("date")).agg(F.count(F.lit(1)).alias("late_count"))
    # Only the readings of those days are averaged; the others are dropped before the shuffle if the
    # list of days is small enough to be sent to every task.
    concerned = readings.withColumn("_day", reading_date("Time")).join(
        late.select(F.col("appid").alias("app_id"), F.col("date").alias("_day")), ["app_id", "_day"], "left_semi")
    corrected = hourly_daily_means(concerned).select("appid", "date", round_half_even("mean").alias("corrected_players"), "readings")
    before = table.read().select("appid", "date", F.col("Playercount").alias("published_players"), F.col("readings").alias("_before"))
    report = late.join(corrected, ["appid", "date"]).join(before, ["appid", "date"], "left")

    # Written down before the table changes, as the report has to show the values before the repair.
    path = f"{table.root}-repairs/{new_run_id()}"
    report.write.parquet(path)
    report = table.spark.read.parquet(path)
    table.add(report.where("NOT (corrected_players <=> published_players AND readings <=> _before)").select(
        "appid", "date", F.col("corrected_players").alias("Playercount"), "readings"))
    return report.select("appid", "date", "published_players", "corrected_players", "late_count")
