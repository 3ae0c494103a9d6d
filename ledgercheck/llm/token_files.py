"""Flat token files of a corpus: writing them, and counting tokens by document from them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from . import pieces
from .token_counts import count_tokens

END_OF_DOCUMENT = 2
LINE_END = END_OF_DOCUMENT.to_bytes(2, "little").decode()


def write_token_files(docs: DataFrame, folder: str) -> None:
    """Write each partition's documents as 16-bit identifiers, each ended by 2.

    Spark's text writer puts the identifiers' bytes down as they are and ends
    each row with the two bytes of the separator. The files are in
    ``kind=tokens``. The task that writes one also writes a file of the same
    part number to ``kind=names``, with place and ``doc_id`` of its documents.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            ids = batch.column(1)
            ends = 2 * ids.offsets.to_numpy()
            data = pa.py_buffer(ids.values.to_numpy().astype("<u2").tobytes())
            places = range(done, done := done + len(ids))
            names = [f"{nth} {'' if doc is None else doc}".encode() for nth, doc in zip(places, batch.column(0).to_pylist())]
            tokens = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype("<i4").tobytes()), data])
            for kind, values in (("names", pa.array(names, pa.binary())), ("tokens", tokens)):
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(ids), pa.string()), pa.array(places, pa.int64()), values], ["kind", "nth", "value"])

    encoded = pieces.encode(docs, pieces.load_model())
    # The writer wants its rows by kind; sorted here, they also stay in order.
    rows = encoded.mapInArrow(packed, "kind string, nth long, value binary").sortWithinPartitions("kind", "nth")
    rows.select("kind", F.col("value").cast("string")).write.partitionBy("kind").option("lineSep", LINE_END).text(folder)


def document_token_counts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokens of every document, counted in token files alone: ``doc_id``, ``n_tokens``, ``part``, ``nth``.

    The files are written to ``folder``, by default a fresh one. Part number and
    place give a document its ``doc_id`` back. Both were written with the tokens,
    so the table is read once only. Null and empty texts have no tokens; other
    columns are ignored; without documents there are no files and no rows.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-files")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, n_tokens long, part long, nth long")
    write_token_files(docs, folder)
    counted = count_tokens(spark, f"{folder}/kind=tokens", END_OF_DOCUMENT).select(_part("file"), "nth", "n_tokens")
    name = F.split("value", " ")
    named = spark.read.schema("value string").option("lineSep", LINE_END).text(f"{folder}/kind=names").select(
        F.nullif(name[1], F.lit("")).cast("long").alias("doc_id"), _part("_metadata.file_path"), name[0].cast("long").alias("nth")
    )
    return named.join(counted, ["part", "nth"]).select("doc_id", "n_tokens", "part", "nth")


def _part(file: str) -> Column:
    return F.regexp_extract(file, r"part-(\d+)[^/]*$", 1).cast("long").alias("part")
