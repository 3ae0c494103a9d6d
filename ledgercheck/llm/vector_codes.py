"""Vectors compressed to one small code a part, with codebooks learned by k-means.

Every vector is cut into equal parts. Each part position has a codebook, and a
part is stored as the index of its nearest entry. Assigning parts to entries is
driven by trees of balls (see :mod:`.metric_tree`): a ball that lies wholly
nearest to one entry is added to it by its cached sum, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_folder
from .metric_tree import grow, owners, packed, unpacked
from .text import if_small

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
CHUNK = 2048
LARGEST = 1 << 23


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as parts x entries x components.

    ``vectors`` has ``vec_id``, ``embedding`` and perhaps ``label``; other columns
    are ignored. Components become whole numbers, 1/256 each, rounded down, and
    beyond +-32,768 count as that. Vectors that are null or hold a null or
    non-finite component are left out, as are those of another length than most.
    Returns ``vec_id``, ``label``, ``codes`` (one index a part) and ``error`` (summed
    squared distances, in those units), one row a vector. An empty table gives
    no rows and no entries.

    Codebooks start as the parts of the vectors with the smallest ids. Each round
    assigns every part to its nearest entry, the first of equally near ones, and
    moves entries to the mean of their parts, rounded down; unused ones stay.

    The trees are built once, over chunks of vectors, and kept in the checkpoint
    folder. What a round sends to the driver are sums by entry, whose number does
    not depend on the vectors'.
    """
    checkpoint_folder(vectors.sparkSession)
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )).select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), F.transform(
        whole, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    ).alias("v"))
    length = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    size = length.n if length else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("v") == size)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).select("v").collect()
    width = size // parts
    books = np.array([r.v for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    kind = kept.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), CHUNK):
                chunk = batch.slice(low, CHUNK)
                points = chunk.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), parts, width)
                trees = [packed(*grow(points[:, p])) for p in range(parts)]
                one = pa.array([0, len(chunk)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(one, chunk.column(0)), pa.ListArray.from_arrays(one, chunk.column(1)),
                    pa.array([points.astype("<i4").tobytes()], pa.binary()), pa.array([trees], pa.list_(pa.binary())),
                ], ["vec_id", "label", "points", "trees"])

    forest = kept.mapInArrow(build, f"vec_id array<long>, label array<{kind}>, points binary, trees array<binary>").checkpoint()
    for _ in range(rounds if size else 0):
        books = _moved(forest, books)
    return _encoded(forest, books, kind), books


def _chunks(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Each chunk with its points and, by part, the entries that own them."""
    parts, _, width = books.shape
    for batch in batches:
        for at in range(len(batch)):
            points = np.frombuffer(batch.column("points")[at].as_py(), "<i4").reshape(-1, parts, width).astype(np.int64)
            trees = batch.column("trees")[at]
            yield batch.slice(at, 1), points, [unpacked(trees[p].as_py(), width) for p in range(parts)]


def _moved(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts
        for _, points, trees in _chunks(batches, books):
            for p, (order, balls) in enumerate(trees):
                for ball, entry in owners(balls, order, points[:, p], books[p]):
                    if np.ndim(entry):
                        held = points[order[ball["low"] : ball["high"]], p]
                        np.add.at(sums[p], entry, np.c_[held, np.ones(len(held), np.int64)])
                    else:
                        sums[p, entry] += np.r_[ball["sum"], ball["high"] - ball["low"]]
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    totals = forest.select("points", "trees").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, total in totals:
        sums[cell] = total
    sums = sums.reshape(parts, entries, width + 1)
    n = sums[..., -1:]
    return np.where(n > 0, sums[..., :-1] // np.maximum(n, 1), books)


def _encoded(forest: DataFrame, books: np.ndarray, kind: str) -> DataFrame:
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, trees in _chunks(batches, books):
            codes = np.zeros(points.shape[:2], np.int64)
            for p, (order, balls) in enumerate(trees):
                for ball, entry in owners(balls, order, points[:, p], books[p]):
                    codes[order[ball["low"] : ball["high"]], p] = entry
            error = ((points - books[np.arange(parts), codes]) ** 2).sum((1, 2))
            ends = pa.array(np.arange(0, codes.size + 1, parts), pa.int32())
            yield pa.RecordBatch.from_arrays([
                row.column("vec_id").flatten(), row.column("label").flatten(),
                pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))), pa.array(error),
            ], ["vec_id", "label", "codes", "error"])

    return forest.mapInArrow(encode, f"vec_id long, label {kind}, codes array<int>, error long")


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the row's label; nulls are one label."""
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(if_small(sums), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
