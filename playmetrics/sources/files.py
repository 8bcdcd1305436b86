"""Which version of its input files a job sees.

A stream over files reads each file name once. A file that is replaced under its old name would
therefore be missed; these helpers notice it by size and time of change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.settings import new_run_id
from playmetrics.sinks.tables import parquet_exists


def input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``file``, ``changed`` and ``length`` of every data file at the paths; no file is opened."""
    return spark.read.format("binaryFile").load(list(paths)).select(
        F.col("path").alias("file"), F.unix_micros("modificationTime").alias("changed"), "length")


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short key of the files at the paths: equal as long as no file is added or replaced."""
    one = F.xxhash64("file", "changed", "length").cast("decimal(38,0)")
    row = input_files(spark, *paths).agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{row[0]}-{int(row[1] or 0) % (1 << 64):016x}"


def resumable_checkpoint(spark: SparkSession, path: str, state_dir: str) -> str:
    """The checkpoint folder under ``state_dir`` with which a stream over the files at ``path`` goes on.

    It is that of the last run, so that only new files are read. If a file that the last run knew
    has been replaced, it is a new one and the stream begins again; what the stream feeds must bear
    rows that come twice. The files are written down before the stream starts.
    """
    log, now = f"{state_dir}/inputs", input_files(spark, path)
    known = last = None
    if parquet_exists(spark, log):
        every = spark.read.schema("file string, changed long, length long, run string").parquet(log)
        last = every.agg(F.max("run")).first()[0]
        known = every.where(F.col("run") == last)
    if last is not None:
        old = known.select("file", F.col("changed").alias("was_changed"), F.col("length").alias("was_length"))
        replaced = now.join(old, "file").where("changed != was_changed OR length != was_length")
        last = None if replaced.limit(1).count() else last
    if last is None:
        last, fresh = new_run_id(), now
    else:
        fresh = now.join(known.select("file"), "file", "left_anti")
    fresh.withColumn("run", F.lit(last)).coalesce(1).write.mode("append").parquet(log)
    return f"{state_dir}/checkpoints/{last}"
