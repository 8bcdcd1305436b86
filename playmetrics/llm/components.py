"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.settings import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for each node of the
    edges (``a``, ``b``: long). Null ends and loops are ignored.

    Each round ties every node's larger neighbours, then its smaller ones, to the least of
    them. The number of edges never grows, and rounds grow with the logarithm of the graph. A node with very many
    neighbours meets them in a join against one row, which Spark can split.
    """
    tied = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()
    before = None
    while True:
        tied = saved(tied)
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return tied.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                tied.select("low", "low").distinct())
        before = state
        ends = tied.select(F.col("high").alias("node"), F.col("low").alias("other")).union(tied.select("low", "high"))
        least = ends.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        tied = ends.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = tied.groupBy("high").agg(F.min("low").alias("least"))
        moved = tied.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        tied = moved.union(least).distinct()
