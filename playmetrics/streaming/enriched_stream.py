"""Streaming form of the enriched view.

Hourly facts are the closed days of the streaming roll-up (late readings excluded); daily
facts are the kept rows of the daily feed as it arrives. Both get the ISO calendar fields and
are enriched by stream-static joins with the dimension and price tables, then appended to a
Parquet table. The joins are the batch view's joins, so the final table equals the batch view
over the same facts, with the same multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmetrics.plans.enriched import player_counts_enriched
from playmetrics.plans.facts import daily_part, with_iso_calendar
from playmetrics.schemas import LATENESS_HOURS
from playmetrics.streaming.hourly_rollup import HourlyRollup, daily_means_stream


def enriched_facts_stream(
    hourly: DataFrame, daily: DataFrame, apps: DataFrame, developers: DataFrame,
    languages: DataFrame, publishers: DataFrame, prices: DataFrame,
    lateness_hours: int = LATENESS_HOURS,
) -> DataFrame:
    """The enriched view over streaming facts; the dimension and price sides are static."""
    hourly_facts = daily_means_stream(hourly, lateness_hours).select("appid", "date", "Playercount")
    daily_facts = daily_part(daily)
    facts = with_iso_calendar(hourly_facts.unionByName(daily_facts))
    return player_counts_enriched(facts, apps, developers, languages, publishers, prices)


class EnrichedStream:
    """The enriched stream appended to ``<state>/enriched`` with its checkpoint, plus the
    end-of-input control folder of the hourly roll-up (``<state>/control``)."""

    def __init__(self, spark: SparkSession, hourly: DataFrame, daily: DataFrame,
                 dims: dict[str, DataFrame], state_dir: str, lateness_hours: int = LATENESS_HOURS):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self._rollup = HourlyRollup(spark, hourly, self.state, lateness_hours)
        self.hourly = hourly
        self.daily = daily
        self.dims = dims
        self.lateness_hours = lateness_hours

    def start(self, available_now: bool = True) -> StreamingQuery:
        hourly = self.hourly.unionByName(self._rollup.control_stream())
        out = enriched_facts_stream(hourly, self.daily, self.dims["apps"], self.dims["developers"],
                                    self.dims["languages"], self.dims["publishers"], self.dims["prices"],
                                    self.lateness_hours)
        writer = (out.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{self.state}/enriched")
                  .option("checkpointLocation", f"{self.state}/checkpoints/enriched"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_to_end(self) -> None:
        """Process everything available, close the input and flush the remaining days."""
        self.start().awaitTermination()
        self._rollup.close_input()
        self.start().awaitTermination()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/enriched")
