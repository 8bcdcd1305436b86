"""Free-text search of the catalogue over app names, developers, genres and tags.

The index has a row for each word of each app and is stored sorted by word, so that a search reads only the
parts of the files that hold its words.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.sinks.tables import TableStore

#: How soon further occurrences of a word stop to count, and how much a long document is held against an app.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: str | Column) -> Column:
    """The runs of letters and decimal digits in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def app_texts(apps: DataFrame, developers: DataFrame, genres: DataFrame, tags: DataFrame) -> DataFrame:
    """What an app can be found by: distinct ``appid, field, text`` rows. ``text`` is null for an app without a name."""
    known = apps.where("appid IS NOT NULL").select("appid").distinct()
    described = [df.join(known, "appid", "left_semi").select("appid", F.lit(field).alias("field"), F.col(field).alias("text"))
                 for df, field in ((developers, "developerfirm"), (genres, "genre"), (tags, "tag"))]
    named = apps.where("appid IS NOT NULL").select("appid", F.lit("name").alias("field"), F.col("name").alias("text"))
    return reduce(DataFrame.unionByName, described, named).distinct()


class SearchIndex:
    """A search index under ``root``. Searches see the last index that was stored whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def build(self, texts: DataFrame) -> None:
        """Index ``appid, text`` rows; those of one app form its document, which may be without words."""
        run = self.store.begin()
        found = texts.select("appid", F.explode_outer(words("text")).alias("word"))
        counts = found.groupBy("appid", "word").agg(F.count("word").alias("times"))
        sizes = counts.groupBy("appid").agg(F.sum("times").alias("length"))
        lengths = run.write_table("lengths", sizes)
        postings = counts.where("word IS NOT NULL").join(lengths, "appid")
        # A word that very many apps have is spread over several files.
        run.write_table("postings", postings.repartitionByRange("word", "appid").sortWithinPartitions("word", "appid"))
        run.write_table("totals", lengths.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")))
        run.commit()

    def search(self, queries: Iterable[str], top: int = 10) -> DataFrame:
        """The ``top`` best apps for each distinct query: ``query, rank, appid, score``.

        An app scores by the query's words that it has (BM25): rare words count more, and so do words that
        make up much of its document. Apps whose scores agree to nine decimals are listed by id; a query without a
        known word has no rows.
        """
        asked = self.spark.createDataFrame([(q,) for q in sorted(set(queries))], "query string")
        asked = asked.select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
        wanted = [r["word"] for r in asked.select("word").distinct().collect()]  # as many as were typed
        current = self.store.latest()
        totals = self.store.read("totals", tables=current).first()
        met = self.store.read("postings", tables=current).where(F.col("word").isin(wanted))
        having = met.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
        rarity = F.log1p((totals["documents"] - F.col("having") + 0.5) / (F.col("having") + 0.5))
        share = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals["mean_length"]))
        weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + share)
        scored = met.join(asked.join(having, "word"), "word").groupBy("query", "appid").agg(F.sum(weight).alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "appid")
        ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        return ranked.select("query", "rank", "appid", "score")
