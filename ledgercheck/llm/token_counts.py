"""Token counts of the documents in flat token files without an index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_folder

BLOCK_TOKENS = 4 << 20


def count_tokens(spark: SparkSession, path: str, end_of_document: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count each document's tokens in little-endian files of ``width`` bytes a token.

    Every document ends with the identifier ``end_of_document``, which is not
    counted. Returns ``file``, ``nth`` (the document's place in its file, from
    0), ``first_token`` (where it begins), ``n_tokens`` and ``ended``, false for
    tokens after a file's last separator. Empty documents count 0 tokens, empty
    files have no documents, and bytes that make no whole token are ignored.

    Files are cut into blocks of ``block_tokens`` and each block is searched on
    its own. A document that crosses blocks began after the last separator
    before it, which a running maximum over the blocks' last separators gives;
    a running count of separators numbers the documents.
    """
    checkpoint_folder(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")
    )
    blocks = files.where("tokens > 0").select("file", "tokens", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))
    ).alias("begin"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, begin in zip(*(c.to_pylist() for c in batch.columns)):
                found = separators(file, begin, min(tokens - begin, block_tokens), end_of_document, width)
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "tokens": [tokens], "begin": [begin], "ends": pa.array([found], pa.list_(pa.int64())),
                })

    searched = blocks.repartition("file", "begin").mapInArrow(search, "file string, tokens long, begin long, ends array<long>").checkpoint()
    before = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    # One row of numbers for each block: a file of a terabyte has some 130,000.
    carried = searched.select("file", "begin", F.size("ends").cast("long").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")).select(
        "file", "begin", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    ended = searched.join(carried, ["file", "begin"]).select("file", "earlier", F.posexplode(F.arrays_zip(
        F.col("ends").alias("end"), F.concat(F.array("previous"), F.slice("ends", F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0)))).alias("previous"),
    )).alias("at", "d")).where("d.end is not null").select(
        "file", (F.col("earlier") + F.col("at")).alias("nth"), (F.col("d.previous") + 1).alias("first_token"),
        (F.col("d.end") - F.col("d.previous") - 1).alias("n_tokens"), F.lit(True).alias("ended"),
    )
    rest = searched.groupBy("file", "tokens").agg(
        F.sum(F.size("ends")).alias("nth"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("first_token")
    ).where("first_token < tokens").select(
        "file", "nth", "first_token", (F.col("tokens") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("ended")
    )
    return ended.union(rest)


def separators(file: str, begin: int, tokens: int, end_of_document: int, width: int) -> np.ndarray:
    """Places of the separator within one block of a file, counted in the whole file."""
    store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
    with store.open_input_file(name) as opened:
        block = np.frombuffer(opened.read_at(tokens * width, begin * width), f"<u{width}")
    return np.flatnonzero(block == end_of_document) + begin
