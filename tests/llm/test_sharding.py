from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from ledgercheck.llm import sharding

from .rows import documents, odd


def test_shards_are_gapless_and_equally_large(spark):
    texts = odd([(k, f"text {k}") for k in range(500)])
    rows = sharding.shuffle_into_shards(documents(spark, texts), shards=8).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    known = dict(texts[:500])
    for r in rows:
        if r.doc_id in known:
            code = known[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(code) + 1, zlib.crc32(code))


def test_result_does_not_depend_on_partitions(spark):
    texts = [(k, f"text {k}") for k in range(200)]
    a, b = ({tuple(r) for r in sharding.shuffle_into_shards(documents(spark, texts, n)).collect()} for n in (1, 7))
    assert a == b


def test_fewer_rows_than_shards_and_none(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    assert sorted(r.slot for r in sharding.shuffle_into_shards(docs).collect()) == [0, 0]
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_matrix_has_exact_margins_and_the_right_spread():
    counts = np.array([30, 0, 50, 20])
    first = []
    for seed in range(3000):
        sent = sharding.communication_matrix(counts, 3, seed)
        assert sent.sum(1).tolist() == counts.tolist() and sent.sum(0).tolist() == [34, 33, 33]
        first.append(sent[0, 0])
    # Hypergeometric: 34 places of 100, 30 rows drawn.
    assert abs(np.mean(first) - 10.2) < 0.2
    assert abs(np.var(first) - 30 * 0.34 * 0.66 * 70 / 99) < 0.4


def test_draws_from_populations_beyond_a_billion():
    draws = np.random.default_rng(0)
    got = [sharding.hypergeometric(draws, 10**11, 3 * 10**11, 10**6) for _ in range(300)]
    assert abs(np.mean(got) - 250_000) < 150 and 250 < np.std(got) < 650
