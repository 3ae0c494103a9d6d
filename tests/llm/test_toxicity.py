from __future__ import annotations

import random
import zlib

import numpy as np

from ledgercheck.llm import toxicity

from ..conftest import data
from .rows import documents, odd


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{data('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    caught = np.mean([r.predicted for r in rows if r.toxic])
    spared = np.mean([1 - r.predicted for r in rows if not r.toxic])
    assert len(rows) > 500 and caught > 0.9 and spared > 0.97


def test_passages_are_the_maximal_ones():
    """Against the definition: take the best stretch, then look left and right of it."""

    def by_definition(scores, low):
        sums = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best, _, a, b = max(sums, default=(0, 0, 0, 0))
        return [] if best <= 0 else [*by_definition(scores[:a], low), (low + a, low + b - 1, best), *by_definition(scores[b:], low + b)]

    draws = random.Random(5)
    for _ in range(200):
        words = draws.choices("abcdefgh", k=draws.randrange(25))
        known = {"a": 1.0, "b": 2.5, "c": 4.25}
        _, found = toxicity.passages(known, " ".join(words), ordinary=-0.75)
        want = by_definition([known.get(w, -0.75) for w in words], 0)
        assert [p[:2] for p in found] == [p[:2] for p in want] and np.allclose([p[2] for p in found], [p[2] for p in want])


def test_finds_the_passage_and_ignores_held_out_labels(spark):
    # "grumbler" and "ninny" stand for insults in made-up texts.
    draws = random.Random(6)
    plain = [f"word{k}" for k in range(40)]
    texts = [(k, " ".join(draws.choices(plain, k=60) + ["GRUMBLER", "ninny"] * (k % 4 == 0) + draws.choices(plain, k=60))) for k in range(400)]
    docs = documents(spark, texts)

    def scored(flip):
        rows = [(k, int(k % 4 == 0) ^ int(flip and zlib.crc32(str(k).encode()) % 4 == 2)) for k in range(400)]
        return sorted(toxicity.score(docs, toxicity.fit(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))).collect())

    rows = scored(False)
    assert [r.predicted for r in rows] == [int(k % 4 == 0) for k in range(400)] and rows == scored(True)
    assert {texts[0][1][p.start : p.end] for p in rows[0].passages} == {"GRUMBLER ninny"} and not rows[1].passages


def test_odd_rows_and_missing_labels(spark):
    texts = odd()
    docs = documents(spark, texts)
    model = toxicity.fit(docs, spark.createDataFrame([(None, 1), (901, None), (902, 0)], "doc_id long, toxic int"))
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == len(texts) and all(0 < r.score < 0.3 and r.predicted == 0 and not r.passages for r in rows)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), docs.select("doc_id").withColumn("toxic", docs.doc_id * 0).limit(0))).count() == 0
