"""Prepare a corpus for training: five stages, each over all that the one before has kept.

Each stage takes (spark, docs, folder of tables) and returns the documents that go on, with the
columns they came with; the last one returns token ids. A null text may become an empty one. ``run`` writes the result of each stage
under the checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import bpe, decontamination, near_duplicates, repeated_passages, toxicity
from playmetrics.llm.jobs import table, toxicity_machine, vocabulary
from playmetrics.settings import job_dir, new_run_id

TOXIC = 0.7


def with_text(found: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``row`` with the new text and its length, in the order of ``like``."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in like.columns:
        row = row.withField("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select([F.col("row")[c].alias(c) for c in like.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the factorization machine takes for toxic."""
    scored = toxicity.score(docs, toxicity_machine(spark, docs, folder))
    return scored.filter(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of over 50 words that occur more than once out of the texts."""
    return with_text(repeated_passages.remove(repeated_passages.find(docs, length=51, words=True), words=True), docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take benchmark items out of the texts, and drop texts that are mostly such items."""
    others = [c for c in docs.columns if c != "text"]
    found = decontamination.find(docs, table(spark, folder, "benchmark"), keep=others)
    return with_text(decontamination.remove(found), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text again."""
    encoded = bpe.encode(docs, vocabulary("byte_bpe_50k.json"))
    return encoded.select("row.doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, path = table(spark, folder, "documents"), job_dir(spark, "corpus_pipeline", new_run_id())
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
