from __future__ import annotations

import numpy as np
import pytest

from ledgercheck.llm import vector_codes
from ledgercheck.llm.metric_tree import grow, owners

SCHEMA = "vec_id long, embedding array<float>, label int, points string, of_label string, v string"


def table(spark, vectors, labels=None):
    rows = [(i, v, labels and labels[n], "p", "o", "v") for n, (i, v) in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_codes(points, parts, entries, rounds):
    """The same compression with every distance worked out."""
    x = points.reshape(len(points), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        codes = ((x[:, :, None] - books) ** 2).sum(-1).argmin(2)
        for p, k in np.ndindex(*books.shape[:2]) if left else ():
            if (held := x[codes[:, p] == k, p]).size:
                books[p, k] = held.sum(0) // len(held)
    return codes, ((x - books[np.arange(parts), codes]) ** 2).sum((1, 2)), books


def test_codes_equal_those_without_trees(spark):
    draws = np.random.default_rng(3)
    vectors = (draws.normal(size=(700, 8)) / 4 + draws.integers(0, 4, (700, 1))).astype(np.float32)
    vectors[100:160] = vectors[7]  # a group of copies
    codes, books = vector_codes.compress(table(spark, list(enumerate(vectors.tolist()))), parts=4, entries=9, rounds=3)
    want = plain_codes(np.floor(vectors.astype(float) * 256).astype(np.int64), 4, 9, 3)
    rows = sorted(codes.collect())
    assert [r.vec_id for r in rows] == list(range(700))
    assert np.array_equal([r.codes for r in rows], want[0]) and [r.error for r in rows] == want[1].tolist()
    assert np.array_equal(books, want[2])


def test_balls_hold_all_points_and_their_sums():
    points = np.random.default_rng(4).integers(-50, 50, (500, 3))
    order, balls = grow(points)
    assert sorted(order) == list(range(500))
    for b in balls:
        held = points[order[b["low"] : b["high"]]]
        assert (b["sum"] == held.sum(0)).all() and np.sqrt(((held - b["centre"]) ** 2).sum(1)).max() <= b["radius"] + 1e-9
    far = np.array([[0, 0, 0], [9000, 0, 0]])
    assert [(ball["high"], entry) for ball, entry in owners(balls, order, points, far)] == [(500, 0)]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(5, [0.5, -0.1]), (None, [0.5, 0.0]), (1, [0.5, -0.1]), (2, None), (3, [nan, 0.0]), (4, [inf, 0.0]), (6, [None, 0.0]),
               (7, []), (8, [0.1]), (9, [3e38, -3e38]), (5, [0.5, -0.1])]
    df = table(spark, vectors, [1, None, None, 1, 1, 1, 1, 1, 1, 2, 1])
    codes, books = vector_codes.compress(df, parts=2, entries=1, rounds=0)
    rows = {(r.vec_id, r.label, r.error, r.label_error) for r in vector_codes.with_label_error(codes).collect()}
    assert codes.count() == 5 and books.tolist() == [[[128]], [[-26]]]
    far = (2**23 - 128) ** 2 + (2**23 - 26) ** 2
    assert rows == {(5, 1, 0, 0), (1, None, 0, 676), (None, None, 676, 676), (9, 2, far, far)}
    codes, books = vector_codes.compress(df.limit(0))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="3 equal parts"):
        vector_codes.compress(df, parts=3)
