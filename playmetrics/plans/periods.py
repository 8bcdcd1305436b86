"""Active apps and typical player counts of any period, from small daily summaries.

A day's summary holds its number of readings and two sketches: one counts distinct apps, one keeps the
distribution of player counts. Sketches of days can be merged, so that a year is answered from 365 rows
and not from its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.dates import reading_date
from playmetrics.settings import new_run_id

# Apps are counted within about 1 %, quantiles within about half a percent of the ranks.
APP_SKETCH_BITS, COUNT_SKETCH_SIZE = 14, 800
_SUMMARIES = "day date, readings long, apps binary, counts binary, version string"


class DailySummaries:
    """Summaries under ``root``, one for each day; a day that is added again replaces its earlier summary."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, readings: DataFrame) -> None:
        """Summarise whole days of readings (``app_id, Time, Playercount``). Earlier days are not read."""
        known = readings.select("app_id", reading_date("Time").alias("day"), "Playercount").dropna()
        days = known.groupBy("day").agg(
            F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("app_id", APP_SKETCH_BITS).alias("apps"),
            F.kll_sketch_agg_double("Playercount", COUNT_SKETCH_SIZE).alias("counts"))
        days.withColumn("version", F.lit(new_run_id())).write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        """The current summary of each day."""
        rows = self.spark.read.schema(_SUMMARIES).parquet(self.root)
        latest = rows.groupBy("day").agg(F.max("version").alias("version"))
        return rows.join(latest, ["day", "version"]).drop("version")

    def answer(self, periods: DataFrame) -> DataFrame:
        """For each of the ``periods`` (``first_day, last_day``) with readings: ``first_day, last_day, readings,
        active_apps, p50, p90``."""
        days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        merged = days.join(self.read(), "day").groupBy("first_day", "last_day").agg(
            F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("apps")).alias("active_apps"),
            F.kll_merge_agg_double("counts").alias("_counts"))
        return merged.select("first_day", "last_day", "readings", "active_apps", *[
            F.kll_sketch_get_quantile_double("_counts", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])

    def months_and_years(self) -> DataFrame:
        """The calendar months and years of the summarised days: ``first_day, last_day``."""
        days = self.spark.read.schema(_SUMMARIES).parquet(self.root).select("day").distinct()
        firsts = F.explode(F.array(*[F.struct(F.to_date(F.date_trunc(unit, "day")).alias("first_day"), F.lit(months).alias("months"))
                                     for unit, months in (("month", 1), ("year", 12))])).alias("p")
        periods = days.select(firsts).select("p.*").distinct()
        return periods.select("first_day", F.date_sub(F.add_months("first_day", F.col("months")), 1).alias("last_day"))
