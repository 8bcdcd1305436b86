"""Streaming roll-up of hourly readings to daily means, with a lateness bound.

A reading is on time when it is received no later than the end of its day (its ``Time`` read
as UTC) plus the lateness bound. Late readings are not guessed at by the watermark: they are
identified row by row from ``received_at`` and written to a side table, and the on-time
readings are aggregated per app and day.

The watermark only decides when a day is final. It follows the time of receipt of on-time readings,
not the readings' own days: a day is closed and emitted, once, within an hour after an on-time reading
has been received beyond the day's lateness bound. A reading that is dated ahead of its receipt
closes nothing, and neither does one with a wrong, later time of receipt: it counts as late. Results therefore do not depend on how arrivals are batched, as long as files
arrive in the order their readings were received (the feed's delivery order).

A bounded backfill ends with an end-of-input marker (``close_input``): one row dated at the
end of the calendar that advances the watermark past every open day. It closes the stream for
good, so it is only for inputs that are complete.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.dates import day_deadline_micros, reading_epoch_micros, reading_time
from playmetrics.functions.numeric import round_half_even
from playmetrics.schemas import LATENESS_HOURS, PLAYER_HOURLY
from playmetrics.sinks.tables import parquet_exists

# The end-of-input marker: an app id no feed uses, a null count, the last representable day.
MARKER_APP_ID = -1
MARKER_TIME = "9999-12-30 00:00:00"


def _with_timing(readings: DataFrame, lateness_hours: int) -> DataFrame:
    t = reading_time("Time")
    day = F.to_date(t)
    received = F.unix_micros("received_at")
    return readings.select(
        "app_id", "Time", "Playercount", "received_at",
        day.alias("date"),
        # UTC midnight of the reading's day as an instant, whatever the session time zone.
        F.timestamp_seconds(F.unix_date(day).cast("long") * 86400).alias("day_ts"),
        (received <= day_deadline_micros(t, lateness_hours)).alias("on_time"),
        (received - reading_epoch_micros(t)).alias("_delay_us"),
    )


def late_readings_stream(readings: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """The late readings of a stream, with ``delay_hours`` (a stateless filter)."""
    timed = _with_timing(readings, lateness_hours)
    return timed.where(~F.col("on_time")).select(
        "app_id", "Time", "Playercount", "received_at",
        (F.col("_delay_us") / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def daily_means_stream(readings: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Final daily means of the on-time readings: ``appid, date, Playercount, readings``, one
    row per app and day, emitted once the day is closed."""
    columns = ["app_id", "day_ts", "date", "Playercount"]
    timed = _with_timing(readings, lateness_hours).withWatermark("day_ts", "0 seconds").where(F.col("on_time"))
    # Spark follows the slower of the two watermarks. The second is the receipt clock, set back by
    # the day itself and the lateness bound; its rows count nothing. Their app id is computed, as
    # Spark would drop the whole branch, and its watermark, for a constant that a filter excludes.
    set_back = F.expr(f"INTERVAL {24 + lateness_hours} HOURS 1 SECOND")
    clock = _with_timing(readings, lateness_hours).where(F.col("on_time")).select(
        (F.col("app_id") * 0 + MARKER_APP_ID).alias("app_id"), F.date_trunc("HOUR", F.col("received_at") - set_back).alias("day_ts"),
        F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("Playercount"),
    ).withWatermark("day_ts", "0 seconds")
    days = timed.select(columns).union(clock).groupBy("app_id", "day_ts", "date").agg(
        F.avg("Playercount").alias("_mean"), F.count("Playercount").alias("readings")
    )
    return days.where(F.col("app_id").isNotNull() & (F.col("readings") > 0)).select(
        F.col("app_id").alias("appid"), "date", round_half_even("_mean").alias("Playercount"), "readings",
    )


class HourlyRollup:
    """The roll-up as two streaming queries sharing a state folder:

    ``<state>/days``  final daily means (Parquet, exactly once through the file sink log)
    ``<state>/late``  late readings (Parquet side table)
    ``<state>/control`` end-of-input markers
    ``<state>/checkpoints/...`` offsets, state and commits of both queries

    Restarting with the same state folder resumes from the checkpoints: files already read
    are not read again and committed batches are not written twice.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, state_dir: str,
                 lateness_hours: int = LATENESS_HOURS):
        self.spark = spark
        self.source = source
        self.state = state_dir.rstrip("/")
        self.lateness_hours = lateness_hours

    def control_stream(self) -> DataFrame:
        """End-of-input markers as a stream (the folder is created empty when missing)."""
        if not parquet_exists(self.spark, f"{self.state}/control"):
            self.spark.createDataFrame([], PLAYER_HOURLY).write.mode("append").parquet(f"{self.state}/control")
        return self.spark.readStream.schema(PLAYER_HOURLY).parquet(f"{self.state}/control")

    def close_input(self) -> None:
        """Append the end-of-input marker, so the next run emits every remaining day."""
        moment = datetime(9999, 12, 30, tzinfo=timezone.utc)
        marker = self.spark.createDataFrame(
            [(MARKER_APP_ID, MARKER_TIME, None, moment)], PLAYER_HOURLY)
        marker.coalesce(1).write.mode("append").parquet(f"{self.state}/control")

    def start(self, available_now: bool = True, side_output: bool = True) -> list[StreamingQuery]:
        """Start the roll-up and, unless ``side_output`` is off, the late-reading side output."""
        readings = self.source.unionByName(self.control_stream())
        days = daily_means_stream(readings, self.lateness_hours)

        def sink(df: DataFrame, name: str) -> StreamingQuery:
            writer = (df.writeStream.format("parquet").outputMode("append")
                      .option("path", f"{self.state}/{name}")
                      .option("checkpointLocation", f"{self.state}/checkpoints/{name}"))
            writer = writer.trigger(availableNow=True) if available_now else writer
            return writer.start()

        queries = [sink(days, "days")]
        if side_output:
            queries.append(sink(late_readings_stream(self.source, self.lateness_hours), "late"))
        return queries

    def run_to_end(self) -> None:
        """Process everything available, close the input and flush the remaining days (the
        marker only concerns the roll-up, so the side output is not restarted for it)."""
        for q in self.start():
            q.awaitTermination()
        self.close_input()
        for q in self.start(side_output=False):
            q.awaitTermination()

    def days(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/days")

    def late(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/late")


def stream_table(spark: SparkSession, raw_dir: str, name: str, schema) -> DataFrame:
    """The raw table ``<raw_dir>/<name>.parquet`` read as a stream of arriving files.

    The table may be a single Parquet file (streamed from its folder with a file-name
    filter) or a folder of part files (streamed as that folder).
    """
    path = f"{raw_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(raw_dir)
    return reader.parquet(path)
