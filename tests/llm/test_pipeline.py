"""The corpus pipeline, stage by stage, on stored tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stages_keep_columns_and_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny).persist()
        assert docs.columns == columns, name
        assert docs.count() <= before, name
        before = docs.count()
    assert docs.select("doc_id").distinct().count() == before > 0
    assert docs.where("text like '%@%.example.com%'").count() == 0
    tokens = corpus_pipeline.encode(spark, docs, tiny)
    assert tokens.count() == before and tokens.where("length(ids) != 4 * n_tokens").count() == 0
