from __future__ import annotations

import random
import zlib

import numpy as np

from ledgercheck.llm import quality

from ..conftest import data
from .rows import documents, odd


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{data('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.score(docs, quality.fit(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_labels_of_the_held_out_fifth_are_not_read(spark):
    draws = random.Random(7)
    texts = [(k, " ".join(draws.choices(("good fine nice" if k % 2 else "bad $$$ ###").split(), k=20))) for k in range(120)]
    docs = documents(spark, texts)

    def scores(flip):
        rows = [(k, 1 - k % 2 if flip and zlib.crc32(str(k).encode()) % 5 == 0 else k % 2) for k in range(120)]
        return sorted(map(tuple, quality.score(docs, quality.fit(docs, spark.createDataFrame(rows, "doc_id long, quality int"))).collect()))

    assert scores(False) == scores(True)


def test_linear_time_score_equals_the_sum_over_pairs():
    draws = np.random.default_rng(0)
    machine = quality.Machine(0.1, draws.normal(size=20), draws.normal(size=(20, 3)) / 3)
    places, values = np.array([1, 4, 7, 19]), draws.normal(size=4)
    raw = 0.1 + machine.weights[places] @ values + sum(
        machine.factors[a] @ machine.factors[b] * x * y
        for i, (a, x) in enumerate(zip(places, values)) for b, y in list(zip(places, values))[:i])
    assert abs(machine.score(places, values) - 1 / (1 + np.exp(-raw))) < 1e-9


def test_odd_rows_and_missing_labels(spark):
    texts = odd()
    docs = documents(spark, texts)
    machine = quality.fit(docs, spark.createDataFrame([(None, 1), (901, None)], "doc_id long, quality int"))
    rows = quality.score(docs, machine).collect()
    assert len(rows) == len(texts) and all(r.score == 0.5 and r.predicted == 1 for r in rows)
    assert quality.keep_good(docs, machine).columns == docs.columns
    assert quality.keep_good(docs, machine).count() == len(texts)
    assert quality.score(docs.limit(0), machine).count() == 0


def test_filter_survives_columns_of_any_name_and_repeated_ids(spark):
    texts = [(k % 50, " ".join(("good fine nice" if k % 2 else "bad $$$ ###").split() * 9)) for k in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(50)], "doc_id long, quality int")
    kept = quality.keep_good(docs, quality.fit(docs, labels)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(k % 50 for k in range(200) if k % 2)
