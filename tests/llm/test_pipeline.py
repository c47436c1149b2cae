"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_most_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    assert n / 2 < out.count() < n
