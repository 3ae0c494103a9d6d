"""Exact duplicates by content, safe under any number of copies."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_folder

SALTS = 16


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest
    ``doc_id``), ``group_size``, ``kept`` and ``text_sha256``. Null counts as
    empty text. A row without a ``doc_id`` is kept only where no row of its
    group has one; rows that share the kept ``doc_id`` are all kept. Other
    columns are ignored; an empty input gives an empty result.

    Copies are combined in three steps, each comparing whole texts: within the
    input partition, then per digest and salt (a partition has one salt, so a
    hot text reaches up to ``salts`` tasks, one row from each partition), then
    over the salt winners of a digest. Where a digest turned out to have a
    single text, the rows find their group by the digest alone; texts that
    share a digest would find theirs by comparing the text again.
    """
    checkpoint_folder(docs.sparkSession)
    texts = _digests(docs, with_text=True).withColumn("salt", F.spark_partition_id() % salts)
    winners = texts.groupBy("digest", "salt", "norm").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    groups = (
        winners.repartition("digest").groupBy("digest", "norm")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
        .groupBy("digest").agg(
            F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("size").alias("size"),
        ).checkpoint()
    )
    rows = _digests(docs, with_text=False)
    found = rows.join(groups.where("texts = 1"), "digest")
    if not groups.where("texts > 1").isEmpty():
        found = found.unionByName(_by_text(docs, groups.where("texts > 1").select("digest")))
    return found.select(
        "doc_id", "keep_id", F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _by_text(docs: DataFrame, clashing) -> DataFrame:
    """Groups of different texts that share a digest."""
    texts = _digests(docs, with_text=True).join(clashing, "digest", "left_semi")
    groups = texts.groupBy("digest", "norm").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    return texts.join(groups, ["digest", "norm"]).select("digest", "doc_id", F.lit(2).cast("long").alias("texts"), "keep_id", "size")


def _digest(text: bytes) -> bytes:
    return sha256(text).digest()


def _digests(docs: DataFrame, with_text: bool) -> DataFrame:
    """``doc_id``, ``digest`` and, if asked for, ``norm``: the text as it is compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes A to Z only, also within UTF-8 text
            texts = [b"" if t is None else t.lower() for t in batch.column(1).to_pylist()]
            columns = {"doc_id": batch.column(0), "digest": pa.array(map(_digest, texts), pa.binary())}
            if with_text:
                columns["norm"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, digest binary" + ", norm binary" * with_text
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(run, schema)
