"""Uniformly random shards of exact sizes."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_folder
from .text import whole_text

CELLS = 4096


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0, cells: int = CELLS) -> DataFrame:
    """Deal all rows into ``shards`` shards by one uniformly random permutation.

    Returns one row per input row: ``doc_id``, ``size`` (bytes of the text plus
    1), ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard,
    counted from 0 without gaps. Shard sizes differ by at most one. Null texts
    count as empty, null ids are allowed, other columns are ignored, and an
    empty input gives an empty result. The same rows and seed give the same
    shards however the input is partitioned; rows alike in id and text are
    interchangeable.

    Rows fall into ``cells`` cells by a hash. How many rows each cell sends to
    each shard is drawn from the exact distribution a uniform permutation has
    (multivariate hypergeometric), from the cells' counts alone. Each cell then
    permutes its rows and cuts them by those counts, and each shard permutes
    what it received. Both permutations run per cell, so no task holds a shard.
    The matrix has ``cells`` times ``shards`` numbers, whatever the input holds.
    """
    checkpoint_folder(docs.sparkSession)
    text = whole_text()
    rows = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    )
    rows = rows.withColumn("cell", _uniform(seed, "cell", cells))
    counts = np.zeros(cells, np.int64)
    for cell, n in rows.groupBy("cell").count().collect():
        counts[cell] = n
    sent = communication_matrix(counts, shards, seed)
    bounds = _numbers(np.cumsum(sent, axis=1))

    local = Window.partitionBy("cell").orderBy(_random(seed, "local"), "doc_id", "text_crc32")
    dealt = rows.withColumn("place", F.row_number().over(local) - 1).withColumn(
        "shard", F.size(F.filter(F.get(bounds, F.col("cell")), lambda upto: upto <= F.col("place"))).cast("int")
    )
    # A second random key orders the shard; its leading part names the cell it lies in.
    dealt = dealt.withColumn("cell", _uniform(seed, "slot", cells)).checkpoint()
    received = np.zeros((shards, cells), np.int64)
    for shard, cell, n in dealt.groupBy("shard", "cell").count().collect():
        received[shard, cell] = n
    before = _numbers(np.cumsum(received, axis=1) - received)
    within = Window.partitionBy("shard", "cell").orderBy(_random(seed, "order"), "doc_id", "text_crc32")
    slot = F.get(F.get(before, F.col("shard")), F.col("cell")) + F.row_number().over(within) - 1
    return dealt.select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))


def communication_matrix(counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows each cell sends to each shard under a uniformly random permutation."""
    total = int(counts.sum())
    left = np.array([total // shards + (k < total % shards) for k in range(shards)], np.int64)
    draws = np.random.default_rng(seed)
    sent = np.zeros((len(counts), shards), np.int64)
    for cell, n in enumerate(counts):
        if n:
            sent[cell] = _draw(draws, left, int(n))
            left -= sent[cell]
    return sent


def _draw(draws: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` rows go to each shard, of the places that are left."""
    taken, rest = np.zeros(len(left), np.int64), int(left.sum())
    for shard, places in enumerate(left):
        rest -= int(places)
        taken[shard] = hypergeometric(draws, int(places), rest, n) if n and places else 0
        n -= int(taken[shard])
    return taken


def hypergeometric(draws: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without return are among the ``good`` ones.

    Inverts the distribution around its mean, for populations of any size; what
    lies further than twelve standard deviations is below double precision.
    """
    mean = n * good / (good + bad)
    reach = 12 * (mean * bad / (good + bad)) ** 0.5 + 12
    k = np.arange(max(0, n - bad, int(mean - reach)), min(n, good, int(mean + reach) + 1) + 1, dtype=float)
    step = np.log((good - k[:-1]) * (n - k[:-1])) - np.log((k[:-1] + 1) * (bad - n + k[:-1] + 1))
    log = np.r_[0, np.cumsum(step)]
    chance = np.cumsum(np.exp(log - log.max()))
    return int(k[np.searchsorted(chance, draws.random() * chance[-1], "right")])


def _random(seed: int, use: str) -> Column:
    return F.xxhash64(F.lit(f"{use} {seed}"), "doc_id", "text_hash")


def _uniform(seed: int, use: str, cells: int) -> Column:
    return F.pmod(_random(seed, use), F.lit(cells)).cast("int")


def _numbers(matrix: np.ndarray) -> Column:
    """The matrix as one constant, so that looking it up needs no join."""
    return F.from_json(F.lit(json.dumps(matrix.tolist())), "array<array<bigint>>")
