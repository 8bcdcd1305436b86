"""The app dimension over time: every version of an app's attributes, with the days it was valid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.plans.dimensions import first_per_app, kept_app_lines
from playmetrics.sinks.tables import TableStore

ATTRIBUTES = ["type", "name", "releasedate", "freetoplay"]
HISTORY = "app_history"
_SCHEMA = "appid long, type string, name string, releasedate date, freetoplay long, valid_from date, valid_to date"


class AppHistory:
    """Versions of all apps in a store: ``appid``, the attributes, ``valid_from`` and ``valid_to`` (null while current)."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store

    def read(self) -> DataFrame:
        tables = self.store.latest() or {}
        return self.store.read(HISTORY, tables=tables) if HISTORY in tables else self.spark.createDataFrame([], _SCHEMA)

    def merge(self, delivered: date, app_info: DataFrame) -> None:
        """Merge a catalogue delivery. Apps that changed or are missing end their version, new and changed ones
        begin one. The new history replaces the old one in one step, so a merge that is stopped leaves no
        trace, and merging the latest delivery again changes nothing. An earlier delivery is refused."""
        history = self.read()
        latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if latest and delivered < latest:
            raise ValueError(f"the history already reaches {latest}")
        now = first_per_app(kept_app_lines(app_info), "line_no", ATTRIBUTES).select("appid", F.struct(*ATTRIBUTES).alias("_new"))
        both = history.where("valid_to IS NULL").select("appid", F.struct(*ATTRIBUTES).alias("_old"), "valid_from").join(now, "appid", "full")
        day, same = F.lit(delivered), F.col("_old").eqNullSafe(F.col("_new"))
        old = both.where("_old IS NOT NULL").select("appid", "_old.*", "valid_from", F.when(~same, day).alias("valid_to"))
        new = both.where(F.col("_new").isNotNull() & ~same).select("appid", "_new.*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        run = self.store.begin()
        # A version that the same delivery began and, merged again in another form, ends was never valid.
        run.write_table(HISTORY, history.where("valid_to IS NOT NULL").unionByName(old).unionByName(new).where("valid_to IS NULL OR valid_from < valid_to"))
        run.commit()

    def at(self, day: date) -> DataFrame:
        """The attributes of all apps as they were on a day."""
        return self.read().where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
