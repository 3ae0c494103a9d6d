from __future__ import annotations

import corpus_pipeline

from ..conftest import data


def test_stages_keep_columns_and_every_decision(spark):
    folder = data("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, number
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() < before
    assert result.where("size(ids) = 0 and decoded <> ''").count() == 0
