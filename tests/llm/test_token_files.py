"""Token counts come back under the right document."""

from __future__ import annotations

from ledgercheck.llm import pieces
from ledgercheck.llm.token_files import document_token_counts

from .rows import documents


def test_every_document_keeps_its_count_when_scans_are_cut_anew(spark, tmp_path):
    texts = [(None if k == 7 else k, None if k == 9 else "word " * (k % 50)) for k in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs.repartition(12).write.parquet(f"{tmp_path}/documents.parquet")
    want = sorted(((r.doc_id, len(r.ids)) for r in pieces.encode(docs, pieces.load_model()).collect()), key=str)
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "2")
    try:
        counts = document_token_counts(spark.read.parquet(f"{tmp_path}/documents.parquet"))
        spark.conf.set(setting, "12")  # as if executors had joined since
        got = sorted(((r.doc_id, r.n_tokens) for r in counts.collect()), key=str)
    finally:
        spark.conf.unset(setting)
    assert got == want


def test_no_documents(spark):
    assert document_token_counts(documents(spark, [(1, "a")]).limit(0)).collect() == []
