"""The operators applied to whole tables; each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import bpe, collocations, decontamination, fill_in_middle, language_id, licence_scan, quality_model, quality_rules, secret_scan, token_codes, toxicity
from playmetrics.llm import near_duplicates as near_duplicate_sets
from playmetrics.llm import repeated_passages as passages
from playmetrics.settings import job_dir, new_run_id


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(remainder: int, parts: int):
    """Whether a document belongs to the fold that learning must not see; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document from the files."""
    path = job_dir(spark, "token_files", new_run_id())
    token_codes.write_tokens(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_codes.document_digests(spark, path)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four documents."""
    documents = table(spark, folder, "documents").withColumn("held_out", fold(2, 4))
    profiles = language_id.learn(documents.filter("NOT held_out AND doc_id IS NOT NULL"))
    rows = language_id.predict(documents, profiles, keep=["doc_id", "held_out"])
    return rows.select("row.doc_id", "row.held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by the model that learns from heuristics."""
    documents = table(spark, folder, "documents")
    rows = quality_model.score(documents, quality_model.learn(documents), keep=["doc_id"])
    return rows.select("row.doc_id", "score", "kept")


def toxicity_machine(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.Machine:
    """Learned from two thirds of the labelled documents."""
    labels = table(spark, folder, "labels").filter(~fold(1, 3))
    return toxicity.learn(documents, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    documents = table(spark, folder, "documents").withColumn("held_out", fold(1, 3))
    rows = toxicity.score(documents, toxicity_machine(spark, documents, folder), keep=["doc_id", "held_out"])
    return rows.select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items."""
    found = decontamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def licence_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence family of every sentence that mentions a licence."""
    return licence_scan.scan(table(spark, folder, "documents"), keep=["doc_id"]).select("row.doc_id", "paragraph", "family", "probability", "confirmed", "sentence", "notice")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document against the counting rules and a model of trusted texts: all those labelled
    as good."""
    good = table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    documents = table(spark, folder, "documents").select("doc_id", "text")
    good = good.hint("shuffle_hash")  # ids grow with the corpus; texts need no sorting
    ratios = quality_rules.learn_ratios(documents.join(good, "doc_id", "left"))
    rows = quality_rules.judge(documents, ratios, keep=["doc_id"])
    return rows.select("row.doc_id", *[c for c in rows.columns[1:] if c != "score"], "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document; the smallest id of each is kept."""
    groups = near_duplicate_sets.similar_groups(table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    return passages.digests(passages.find(table(spark, folder, "documents"), keep=["doc_id"]))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at line ends and rearranged, and the digest of the text rebuilt from that."""
    made = fill_in_middle.transform(table(spark, folder, "documents"), keep=["doc_id"])
    again = fill_in_middle.restored(F.col("form"), F.col("output"))
    return made.select("row.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(again, 256).alias("restored_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(table(spark, folder, "documents")).withColumnRenamed("group", "lang")


def secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The secrets in every document. With the folder of an earlier run's ``ledger`` only new texts and
    new rules are scanned; without it, everything is."""
    book = secret_scan.Ledger(spark, ledger or job_dir(spark, "secret_ledger", new_run_id()))
    found = secret_scan.scan(table(spark, folder, "documents"), book, keep=["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secret_scan.BASE_RULES]))
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", r.kind))).cast("long").alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES]
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))
