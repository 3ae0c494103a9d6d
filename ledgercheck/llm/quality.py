"""Text quality scores from a factorisation machine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
STATISTICS = 15
TRAINING_DOCUMENTS = 4000
FACTORS = 8
THRESHOLD = 0.3
ROWS_AT_ONCE = 256  # of an Arrow batch, which may hold thousands of long texts
WORDS_HELD = 200_000


class Machine(NamedTuple):
    """A fitted factorisation machine over hashed words and statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability of good quality.

        All pairwise interactions cost one pass over the features: the sum of
        products of pairs is half the square of the sum less the sum of squares.
        """
        v = self.factors[places] * values[:, None]
        pairs = 0.5 * (v.sum(0) ** 2 - (v * v).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[places] @ values + pairs, -30, 30))))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Machine:
    """Learn ``labels.quality`` from texts outside the held-out fifth.

    Uses at most ``documents`` labelled documents, those with the lowest hash
    of their id, so that the machine fits on the driver at any corpus size. Of
    rows that share an id, one is read.
    Rows without an id or a label are passed over. With no labelled document
    at all, every text scores one half.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id"))).where("quality in (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(F.max("quality").cast("double").alias("good"))
        .where("labelled is not null").orderBy(F.xxhash64("labelled"), "labelled").limit(documents)
    )
    # At most ``documents`` rows of two numbers, so the texts stay where they are.
    sample = _inputs(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    read = sample.select("doc_id", "good", _read("text", "n_chars").alias("found"))
    rows = read.groupBy("doc_id").agg(F.min(F.struct("good", "found.places", "found.features")).alias("d")).select("d.*").collect()
    x = np.zeros((len(rows), BUCKETS + STATISTICS), np.float32)
    for row, found in zip(x, rows):
        row[found["places"]] = found["features"]
    return _learn(x, np.array([r["good"] for r in rows], np.float32))


def score(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row.

    The whole text and ``n_chars`` are read, nothing else. Null and empty texts
    are scored by their statistics; rows without a ``doc_id`` are scored and
    not held out; equal rows get equal scores.
    """

    scored = _inputs(docs).withColumn("score", _chance(machine)("text", "n_chars"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return docs.where(_chance(machine)(F.col("text").cast("string"), _length(docs)) >= threshold)


def _length(docs: DataFrame) -> Column:
    return F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _length(docs).alias("n_chars"))


def _rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[Iterator[tuple]]:
    """What is read of each text of each batch; few texts are unpacked at once."""
    reader = Reader()
    for texts, lengths in batches:
        yield (reader.read(*row) for low in range(0, len(texts), ROWS_AT_ONCE)
               for row in zip(texts[low : low + ROWS_AT_ONCE].to_pylist(), lengths[low : low + ROWS_AT_ONCE].to_pylist()))


def _chance(machine: Machine) -> Callable[..., Column]:
    @F.arrow_udf("double")
    def chance(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for read in _rows(batches):
            yield pa.array((machine.score(*row) for row in read), pa.float64())

    return chance


def _read(text: str, n_chars: str) -> Column:
    @F.arrow_udf("places array<int>, features array<float>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for rows in _rows(batches):
            places, features = zip(*rows)
            yield pa.StructArray.from_arrays([pa.array(places, pa.list_(pa.int32())), pa.array(features, pa.list_(pa.float32()))], ["places", "features"])

    return read(text, n_chars)


class Buckets(dict):
    """Maps a word to its hash bucket, remembering those met."""

    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_HELD:
            self.clear()
        place = self[word] = crc32(word.lower().encode("utf-8", "surrogatepass")) % BUCKETS
        return place


class Reader:
    """Turns texts into feature places and values."""

    def __init__(self) -> None:
        self.bucket = Buckets()
        kinds = np.zeros((256, 6))
        for k, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?", b"!#$%&*|<>{}[]\\/=+_@^~`", b" \t\r", b"\n")):
            kinds[list(chars), k] = 1
        self.kinds = kinds

    def read(self, text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
        text = text or ""
        words = text.split()
        distinct = Counter(words)
        counts = np.bincount(
            np.fromiter(map(self.bucket.__getitem__, distinct), np.int64, len(distinct)),
            np.fromiter(distinct.values(), float, len(distinct)), BUCKETS,
        )
        places = np.flatnonzero(counts)
        values = np.log1p(counts[places])
        values /= max(1e-9, np.sqrt(values @ values))

        code = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        upper, digit, mark, symbol, blank, line = (np.bincount(code, minlength=256) @ self.kinds) / max(1, len(code))
        lines = text.split("\n")
        statistics = np.array([
            upper, digit, mark, 2 * symbol, blank, 4 * line,
            np.log1p(len(words)) / 10, np.log1p(len(code)) / 12, len(code) / max(1, len(words)) / 20,
            len(distinct) / max(1, len(words)), len(set(lines)) / len(lines), max(distinct.values(), default=0) / max(1, len(words)),
            np.log1p(max(0.0, n_chars or 0.0)) / 12, float(n_chars is None),
            3 * sum(map(eq, words, words[1:])) / max(1, len(words)),
        ])
        return np.r_[places, BUCKETS + np.arange(STATISTICS)], np.r_[values, statistics]


def _learn(x: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.03, decay: float = 2e-4) -> Machine:
    """Logistic loss over all rows at once, by Adam."""
    draws = np.random.default_rng(0)
    width = x.shape[1]
    values = np.r_[np.zeros(1 + width), draws.normal(0, 0.02, width * FACTORS)].astype(np.float32)
    if not len(y):
        return Machine(0.0, values[1 : 1 + width], np.zeros((width, FACTORS), np.float32))
    squares, first, second = x * x, np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, factors = values[1 : 1 + width], values[1 + width :].reshape(width, FACTORS)
        sums = x @ factors
        raw = values[0] + x @ weights + 0.5 * ((sums * sums).sum(1) - squares @ (factors * factors).sum(1))
        off = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
        pull = x.T @ (off[:, None] * sums) - (squares.T @ off)[:, None] * factors
        slope = np.r_[off.sum(), x.T @ off, pull.ravel()] + decay * np.r_[0, values[1:]]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values = values.astype(np.float32)
    return Machine(float(values[0]), values[1 : 1 + width], values[1 + width :].reshape(width, FACTORS))
