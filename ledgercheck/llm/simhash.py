"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared bit-sliced: 64 members of a block share one machine
word per bit position, so a handful of bitwise operations moves 64 distance
counters on at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_folder
from .components import connected_components
from .text import if_small

BITS = 64
HASHES_AT_ONCE = 1 << 16
WORDS_AT_ONCE = 1 << 15
HOT_SHARE = 1000


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of each text.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Every
    shingle of ``shingle`` words counts as often as it occurs; a shorter text
    is one shingle. A bit is set if more than half of the shingles' XXH64 have
    it. Null, empty and blank texts have the fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _batch_fingerprints(batch.column(1), shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def _batch_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    ones, total = np.zeros((len(texts), BITS), np.int64), np.zeros(len(texts), np.int64)
    held: list[np.ndarray] = []
    rows: list[int] = []

    def count() -> None:
        if held:
            starts = np.cumsum([0, *map(len, held[:-1])])
            bits = np.unpackbits(np.concatenate(held).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            np.add.at(ones, rows, np.add.reduceat(bits, starts, axis=0, dtype=np.int64))
            held.clear()
            rows.clear()

    waiting = 0
    for row, text in enumerate(texts):
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        total[row] = max(1, len(words) - shingle + 1)
        for first in range(0, total[row], HASHES_AT_ONCE):
            part = words[first : first + HASHES_AT_ONCE + shingle - 1]
            runs = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
            held.append(np.fromiter(map(digest, map(b" ".join, runs)), np.uint64))
            rows.append(row)
            waiting += len(held[-1])
            if waiting >= HASHES_AT_ONCE:
                count()
                waiting = 0
    count()
    majority = (2 * ones > total[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, block: int = 4096) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` reachable over links. Rows without
    a ``doc_id`` take part and get the component's smallest known id, null if it
    has none. Other columns are ignored; an empty input gives an empty result.

    Only different fingerprints are compared. They are cut into ``radius + 2``
    bit ranges: two fingerprints within the radius agree on at least two ranges,
    so each pair of ranges is a key under which candidates meet. A key with more
    than ``block`` members is split into chunks, and each two chunks meet once:
    every pair within the radius is found however crowded a key is.

    Fingerprints that more than one in ``HOT_SHARE`` rows have, so fewer than
    ``HOT_SHARE`` of them, get their component by broadcast, the others by a shuffled join.
    """
    checkpoint_folder(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    roots = connected_components(_links(distinct.select("fingerprint"), radius, block))
    members = roots.select(F.col("node").alias("fingerprint"), "root").union(roots.select("root", "root").distinct())
    linked = distinct.join(members, "fingerprint")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest"))
    linked = linked.join(lowest, "root").select("fingerprint", "lowest")
    component = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first_id").alias("component_id"), "copies"
    ).checkpoint()
    is_hot = F.col("copies") > max(1, prints.count() // HOT_SHARE)
    hot, others = F.broadcast(component.where(is_hot)), component.where(~is_hot)
    found = prints.join(hot, "fingerprint").union(prints.join(hot, "fingerprint", "left_anti").join(others, "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id")


def _links(prints: DataFrame, radius: int, block: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits."""
    edges = [round(BITS * k / (radius + 2)) for k in range(radius + 3)]
    ranges = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(ranges, 2)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks)
    )).alias("band", "key"))
    shared = keyed.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    chunks = F.ceil(F.col("members") / block).cast("int")
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    meetings = F.when(F.col("chunks") == 1, F.array(F.array(F.lit(0), F.lit(0)))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: other != F.col("chunk")),
        lambda other: F.array(F.least(other, F.col("chunk")), F.greatest(other, F.col("chunk"))),
    ))
    blocks = (
        keyed.join(shared, ["band", "key"])
        .withColumn("chunks", chunks).withColumn("chunk", chunk)
        .select("fingerprint", "band", "key", F.explode(meetings).alias("meeting"))
        .select("fingerprint", F.xxhash64("band", "key", "meeting").alias("block"))
    )
    return (
        blocks.repartition("block").sortWithinPartitions("block")
        .mapInArrow(partial(_link_blocks, radius=radius), "a long, b long").distinct()
    )


def _link_blocks(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare within each run of equal ``block``; a run may span batches."""
    prints, blocks = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        prints = np.concatenate([prints, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)])
        blocks = np.concatenate([blocks, batch.column(1).to_numpy(zero_copy_only=False)])
        whole = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
        if whole:
            yield _forest(prints[:whole], blocks[:whole], radius)
            prints, blocks = prints[whole:], blocks[whole:]
    if len(blocks):
        yield _forest(prints, blocks, radius)


def _forest(prints: np.ndarray, blocks: np.ndarray, radius: int) -> pa.RecordBatch:
    """One link for each member that is near another of its block."""
    root = np.arange(len(prints))
    for a, b in near_pairs(prints, blocks, radius):
        _unite(root, a, b)
    moved = np.flatnonzero(root != np.arange(len(prints)))
    columns = [pa.array(x.view(np.int64)) for x in (prints[moved], prints[root[moved]])]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def near_pairs(prints: np.ndarray, blocks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs, in parts, of the members of one block within ``radius`` bits.

    ``blocks`` is sorted. Each block is stored as words of up to 64 members, one
    word per bit position. A member meets a word by XOR with its own bit, and
    the differences go through carry-save adders into bitwise counters. Words
    whose members have all exceeded the radius are given up every eight bits.
    """
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    sizes = np.diff(np.r_[starts, len(blocks)])
    words = -(-sizes // BITS)
    word_start = np.repeat(starts, words) + BITS * (np.arange(words.sum()) - np.repeat(np.cumsum(words) - words, words))
    word_size = np.minimum(BITS, np.repeat(starts + sizes, words) - word_start)
    lane = np.arange(len(prints))
    word_of = np.repeat(np.arange(len(word_start)), word_size)
    place = (lane - word_start[word_of]).astype(np.uint64)
    planes = np.zeros((BITS, len(word_start)), np.uint64)
    for bit in range(BITS):
        planes[bit] = np.bitwise_or.reduceat(((prints >> np.uint64(bit)) & np.uint64(1)) << place, word_start)
    full = ~np.uint64(0)
    absent = np.where(word_size == BITS, np.uint64(0), full << (word_size % BITS).astype(np.uint64))

    block_of = np.repeat(np.arange(len(starts)), sizes)
    meets, first_word = words[block_of], (np.cumsum(words) - words)[block_of]
    upto = np.cumsum(meets)
    low = 0
    while low < len(prints):
        high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + WORDS_AT_ONCE, "right")))
        asks = np.repeat(np.arange(low, high), meets[low:high])
        nth = np.arange(len(asks)) - np.repeat(np.cumsum(meets[low:high]) - meets[low:high], meets[low:high])
        word = first_word[asks] + nth
        beyond = absent[word]
        own = word == word_of[asks]
        beyond[own] |= np.uint64(1) << place[asks[own]]
        asks, word, beyond = _within(prints, planes, asks, word, beyond, radius)
        near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, at = np.nonzero(near)
        if len(which):
            yield asks[which], word_start[word[which]] + at
        low = high


def _within(prints, planes, asks, word, beyond, radius):
    """Drop words that lie wholly beyond the radius; mark members that do."""
    digits = int(radius).bit_length()
    spare = (1 << digits) - 1 - radius
    counters = [np.full(len(asks), ~np.uint64(0) if spare >> d & 1 else 0, np.uint64) for d in range(digits)]
    for bit in range(0, BITS, 2):
        x, y = (
            planes[b][word] ^ (np.uint64(0) - ((prints[asks] >> np.uint64(b)) & np.uint64(1))) for b in (bit, bit + 1)
        )
        if not digits:
            beyond = beyond | x | y
        else:
            odd = counters[0] ^ x
            carry = (counters[0] & x) | (odd & y)
            counters[0] = odd ^ y
            for d in range(1, digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            beyond = beyond | carry
        if bit % 8 == 6:
            kept = np.flatnonzero(~beyond)
            if len(kept) < len(asks):
                asks, word, beyond = asks[kept], word[kept], beyond[kept]
                counters = [c[kept] for c in counters]
    return asks, word, beyond


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of linked members; ``root`` ends at each set's first member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root[:] = root[root]


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Documents without near-duplicates: each group keeps its smallest ``doc_id``.

    All columns stay. Rows without a ``doc_id`` stay too, for nothing tells them
    apart; rows that share a ``doc_id`` are one document and stay or go together.
    """
    extra = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct().checkpoint()
    gone = if_small(extra)
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")
