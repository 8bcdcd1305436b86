"""The whole pipeline on the smallest tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_token_ids(spark, sf0001):
    given = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.dtypes == given.dtypes
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert 0 < last.count() < given.count()
    assert last.filter("NOT lossless").count() == 0
