"""Facts and prices stored side by side, so that the enriched view joins them without moving either.

Both tables are divided into the same buckets by app and date. Spark then joins bucket with bucket; the days of
a busy app are spread over all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.plans.enriched import player_counts_enriched
from playmetrics.plans.star import Star

KEYS = ("appid", "date")


def write_bucketed(df: DataFrame, path: str, table: str, buckets: int) -> DataFrame:
    """Store rows in ``buckets`` by app and date, under a table name that the session's catalogue does not have yet."""
    placed = df.repartition(buckets, *KEYS)  # one file for each bucket
    placed.write.bucketBy(buckets, *KEYS).sortBy(*KEYS).option("path", path).format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def colocated_enriched_view(spark: SparkSession, star: Star, path: str, name: str, buckets: int = 64) -> DataFrame:
    """Store facts and prices under ``path``, as tables ``<name>_facts`` and ``<name>_prices``, and return the enriched
    view over them. Choose ``buckets`` so that one of them fits in a task: about 200 MB of prices each."""
    facts = write_bucketed(star.facts, f"{path}/facts", f"{name}_facts", buckets)
    prices = write_bucketed(star.prices, f"{path}/prices", f"{name}_prices", buckets)
    return player_counts_enriched(facts, star.apps, star.developers, star.languages, star.publishers, prices)
