"""A keyed table of hourly readings, merged batch by batch: the latest received reading per
(app_id, reading_time) wins.

The table is partitioned by reading date. Each batch rewrites only the dates it touches: the
current rows of those dates and the batch's rows are reduced per key, written as a new
version folder, and a manifest record per touched date then points readers at it. Nothing is
overwritten or deleted, so a batch stopped half-way leaves the table as it was, and a batch
run again merges to the same rows, because the reduction is idempotent and order-free.

A batch may be of any size. One large batch costs much less than many small ones that touch the same
dates, because each of those writes the dates again.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.dates import reading_time
from playmetrics.settings import new_run_id
from playmetrics.sinks.tables import parquet_exists

KEYED_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("reading_time", T.TimestampNTZType()),
    T.StructField("Playercount", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])
#: A date with more rows is merged by several tasks, each of which writes a file.
TASK_ROWS = 1_000_000
_MANIFEST = T.StructType([
    T.StructField("reading_date", T.DateType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
])


def latest_per_key(rows: DataFrame, *parts: str) -> DataFrame:
    """One row per (app_id, reading_time): the latest ``received_at``; ties go to the larger
    count, a null count losing to any number. ``parts`` are columns that follow from the key; rows that are
    already dealt by them are not shuffled again."""
    rank = F.struct(
        F.col("received_at"),
        F.col("Playercount").isNotNull(),
        F.coalesce(F.col("Playercount"), F.lit(0.0)),
    )
    winner = F.max_by(F.struct("Playercount", "received_at"), rank)
    return rows.groupBy(*parts, "app_id", "reading_time").agg(winner.alias("_w")).select(
        *parts, "app_id", "reading_time", "_w.Playercount", "_w.received_at")


def _shares(rows_of: Counter) -> dict[str, Column]:
    """Which of its date's shares a key belongs to, as a column; none if no date needs several."""
    shares = {d: -(-n // TASK_ROWS) for d, n in rows_of.items() if n > TASK_ROWS}
    if not shares:
        return {}
    number = F.element_at(F.create_map(*map(F.lit, chain(*shares.items()))), F.col("reading_date"))
    return {"_share": F.pmod(F.hash("app_id", "reading_time"), F.coalesce(number, F.lit(1)))}


class KeyedReadings:
    """The keyed table under ``root``: ``versions/<version>/reading_date=<d>/`` folders and a
    ``_manifest`` of (reading_date, version, path) records. One writer merges at a time (a
    streaming query is one writer); readers may read at any time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        path = f"{self.root}/_manifest"
        if not parquet_exists(self.spark, path):
            return None
        return self.spark.read.schema(_MANIFEST).parquet(path)

    def current_paths(self, dates: list | None = None) -> list[str]:
        """The folder holding each date's current rows (one small record per date), for all
        dates or only the given ones."""
        m = self._manifest()
        if m is None:
            return []
        if dates is not None:
            m = m.where(F.col("reading_date").isin(dates))
        latest = m.groupBy("reading_date").agg(F.max_by("path", "version").alias("path"))
        return [r["path"] for r in latest.collect()]

    def read(self, dates: list | None = None) -> DataFrame:
        """The current table (or only the given reading dates)."""
        paths = self.current_paths(dates)
        if not paths:
            return self.spark.createDataFrame([], KEYED_SCHEMA)
        return self.spark.read.schema(KEYED_SCHEMA).parquet(*paths)

    def merge(self, readings: DataFrame, version: str | None = None) -> None:
        """Merge raw readings (``app_id, Time, Playercount, received_at``) by key."""
        version = version or new_run_id()
        incoming = readings.where(F.col("app_id").isNotNull()).select(
            "app_id", reading_time("Time").alias("reading_time"), "Playercount", "received_at"
        ).where(F.col("reading_time").isNotNull())
        date = F.to_date("reading_time").alias("reading_date")
        touched = Counter(dict(incoming.groupBy(date).count().collect()))
        if not touched:
            return
        current = self.read(list(touched))
        rows_of = touched + Counter(dict(current.groupBy(date).count().collect()))
        shares = _shares(rows_of)
        every = current.unionByName(incoming).select("*", date).withColumns(shares)
        # Whole dates, or shares of them, are dealt to the tasks, so that the rows are shuffled once for
        # both the reduction and the files.
        n_tasks = max(rows_of.total() // TASK_ROWS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        dealt = every.repartition(n_tasks, "reading_date", *shares)
        out = f"{self.root}/versions/{version}"
        (latest_per_key(dealt, "reading_date", *shares).drop("_share")
         .write.mode("errorifexists").partitionBy("reading_date").parquet(out))
        records = [(d, version, f"{out}/reading_date={d.isoformat()}") for d in touched]
        self.spark.createDataFrame(records, _MANIFEST).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifest")

    def merge_stream(self, readings: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Merge a stream of readings, one merge per micro-batch."""
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch, f"{new_run_id()}-b{batch_id}")

        writer = readings.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
