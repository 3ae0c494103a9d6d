"""Toxic passages, found as the stretches of a text whose words score highest.

Each word has a score: how much likelier it is in toxic than in clean documents
(log-odds under a Dirichlet prior). A passage is a stretch that no longer or
shorter one outscores. How high a passage of clean text would reach by chance
follows an extreme-value law, which makes texts of any length comparable.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 20_000
ORDINARY = -0.1
LEAST_Z = 2.5
CHANCE = 0.01
THRESHOLD = 0.3
WORDS_HELD = 200_000
ROWS_AT_ONCE = 256
WORD = re.compile(r"\w+")


class Model(NamedTuple):
    """Word scores, the extreme-value law of clean text, and its link to a probability."""

    scores: dict[str, float]
    decay: float
    size: float
    base: float
    slope: float

    def surprise(self, passages: list[float], n_words: int) -> float:
        """How far the passages exceed what clean text of this length reaches, in nats, summed up."""
        floor = np.log(max(1e-9, self.size * n_words))
        return float(sum(max(0.0, self.decay * s - floor) for s in passages))

    def probability(self, surprise: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.base + self.slope * np.log1p(surprise), -30, 30))))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def passages(scores: dict[str, float], text: str, ordinary: float = ORDINARY) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and every maximal passage as first word, last word and score.

    One scan over the words. Of the open candidates, each remembers the nearest
    earlier one that begins lower, so a new word finds what it joins in constant
    time on average.
    """
    words = WORD.findall(text)
    found = list(map(scores.get, map(str.lower, words)))
    held: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest lower one
    total, done = 0.0, 0
    for at, score in enumerate(found):
        if score is None:
            continue
        before = total + ordinary * (at - done)
        total, done, first = before + score, at + 1, at
        while True:
            lower = len(held) - 1
            while lower >= 0 and held[lower][0] >= before:
                lower = held[lower][4]
            if lower < 0 or held[lower][1] >= total:
                held.append((before, total, first, at, lower))
                break
            before, _, first, _, _ = held[lower]
            del held[lower:]
    return len(words), [(first, last, high - low) for low, high, first, last, _ in held]


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from ``labels.toxic`` outside the held-out quarter, and from all texts.

    The prior of each word is its share of all documents. Labels come from at
    most ``documents`` documents, those with the lowest hash of their id. A word
    counts once a document, whatever its case. Words that are not clearly
    commoner in toxic documents share one score below zero. Rows without an id
    or a label are passed over; without any toxic label no text is toxic.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id"))).where("toxic in (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(F.max("toxic").cast("int").alias("toxic"))
        .where("labelled is not null").orderBy(F.xxhash64("labelled"), "labelled").limit(documents)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # At most ``documents`` rows of two numbers, so the texts stay where they are.
    joined = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"), "left").select("doc_id", "text", "toxic")
    counts = joined.mapInArrow(_word_counts, "word string, seen long, in_toxic long, in_clean long")
    counts = counts.groupBy("word").agg(F.sum("seen"), F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean"))
    # A word in fewer toxic documents than three cannot be told from chance.
    rows = counts.where("word is null or in_toxic > 2").collect()
    scores, shares = _word_scores({r[0]: r[1:] for r in rows})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [passages(scores, t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "toxic": batch.column(2), "n_words": pa.array([n for n, _ in read], pa.int64()),
                "passages": pa.array([[s for *_, s in found] for _, found in read], pa.list_(pa.float64())),
            })

    measured = joined.where("toxic is not null").mapInArrow(measure, "doc_id long, toxic int, n_words long, passages array<double>")
    # One row a document, for the bound to hold whatever rows repeat an id.
    return _calibrate(scores, shares, measured.groupBy("doc_id").agg(F.min(F.struct("toxic", "n_words", "passages")).alias("d")).select("d.*").collect())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each word: all, toxic and clean ones; the null word sums them up."""
    kinds = (Counter(), Counter(), Counter())

    def counted() -> pa.RecordBatch:
        seen = list(kinds[0])
        sums = [[k[w] for w in seen] + [k.total()] for k in kinds]
        for k in kinds:
            k.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([*seen, None], pa.string()), *(pa.array(s, pa.int64()) for s in sums)], ["word", "seen", "in_toxic", "in_clean"]
        )

    for batch in batches:
        for text, toxic in zip(batch.column(1), batch.column(2).to_pylist()):
            words = set(map(str.lower, set(WORD.findall(text.as_py() or ""))))
            kinds[0].update(words)
            if toxic is not None:
                kinds[1 if toxic else 2].update(words)
            if len(kinds[0]) > WORDS_HELD:
                yield counted()
    yield counted()


def _word_scores(counts: dict[str | None, tuple[int, int, int]]) -> tuple[dict[str, float], dict[str, float]]:
    """Log-odds of the words that are clearly commoner in toxic documents, and their share of clean ones."""
    seen, in_toxic, in_clean = counts.pop(None, (0, 0, 0))
    scores, shares = {}, {}
    for word, (n, toxic, clean) in counts.items():
        prior = n / seen * in_toxic
        a, b = toxic + prior, clean + prior
        odds = np.log(a / (2 * in_toxic - a)) - np.log(b / (in_clean + in_toxic - b))
        if odds / np.sqrt(1 / a + 1 / b) >= LEAST_Z:
            scores[word], shares[word] = float(odds), b / (in_clean + in_toxic)
    return scores, shares


def _calibrate(scores: dict[str, float], shares: dict[str, float], rows: list) -> Model:
    """Fit the extreme-value law to clean documents, then the probability to all."""
    toxic = np.array([r.toxic for r in rows], float)
    rate = (toxic.sum() + 0.1) / (len(rows) + 1)
    if not scores:
        return Model({}, 1.0, 1.0, float(np.log(rate / (1 - rate))), 0.0)
    value, share = np.array(list(scores.values())), np.array(list(shares.values()))
    low, high = 0.0, 20.0
    for _ in range(60):  # the decay at which the expected exponential of a clean word's score is one
        decay = (low + high) / 2
        expected = share @ np.exp(decay * value) + (1 - share.sum()) * np.exp(decay * ORDINARY)
        low, high = (decay, high) if expected < 1 else (low, decay)
    decay = max(decay, 0.05)
    clean = [r for r in rows if not r.toxic]
    size = (len(clean) + 1) / (1 + sum(r.n_words * np.exp(-decay * max(r.passages, default=0.0)) for r in clean))
    model = Model(scores, float(decay), float(size), 0.0, 1.0)
    x = np.log1p([model.surprise(r.passages, r.n_words) for r in rows])
    features, weights = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(50):  # Newton steps, with a slight pull to zero so that separable labels converge
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        weights += np.clip(np.linalg.solve(bend, features.T @ (toxic - p) - 0.1 * weights), -2, 2)
    return model._replace(base=float(weights[0]), slope=float(weights[1]))


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``passages`` for every row.

    ``passages`` lists what clean text of that length reaches in fewer than one
    of a hundred cases: start and end in code points, and the summed word
    scores. Only the text is read, and all of it. Null, empty and wordless texts
    score lowest; rows without a ``doc_id`` are scored and not held out; equal
    texts get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                chances, shown = [], []
                for text in batch.column(1).to_pylist():
                    n_words, found = passages(model.scores, text or "")
                    chances.append(model.probability(model.surprise([s for *_, s in found], n_words)))
                    kept = [p for p in found if model.size * n_words * np.exp(-model.decay * p[2]) < CHANCE]
                    places = [m.span() for m in WORD.finditer(text)] if kept else []
                    shown.append([{"start": places[a][0], "end": places[b][1], "score": s} for a, b, s in kept])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(chances, pa.float64()), pa.array(shown, kind)], ["doc_id", "score", "passages"]
                )

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, passages array<struct<start: long, end: long, score: double>>"
    )
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
