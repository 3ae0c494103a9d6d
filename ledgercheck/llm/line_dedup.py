"""Passages of several lines that occur more than once in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import whole_text

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove later occurrences of passages of at least ``window`` lines.

    Every run of ``window`` consecutive lines is looked up over the whole
    corpus. Its first occurrence, by ``doc_id`` and then position, stays; the
    lines that any later occurrence covers go, so longer repeated passages go
    as a whole. A text of fewer lines is one run, which only an equal text repeats.
    A removed line always survives at an earlier place. An occurrence that
    overlaps the first takes the lines that both hold: of ``a b a b a``, ``a b`` stays.

    Returns the input's columns with ``text`` shortened, and ``removed_lines``
    (long) in place of any column of that name. Texts without a repeated passage come back
    unchanged, null included. Runs of blank lines are no passages. A text all of whose
    lines repeat becomes empty. Rows that share ``doc_id`` and text count as
    one document; a null ``doc_id`` comes before all others.
    """
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        whole_text().alias("text"),
    ).withColumn("version", F.xxhash64("text"))
    starts = later_occurrences(rows, window)
    rows = rows.drop("text")
    joined = rows.join(starts.withColumnsRenamed({"doc_id": "of_id", "version": "of_version"}),
                       F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
    joined = joined.withColumn("lines", F.when(F.col("starts").isNotNull(), F.split("row.text", "\n")))
    lines = F.col("lines")
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (window - 1))))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    )
    removed = F.when(F.col("starts").isNull(), 0).otherwise(F.size(lines) - F.size(left)).cast("long")
    kept = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*kept, removed.alias("removed_lines"))


def later_occurrences(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where repeated windows start again: ``doc_id``, ``version``, ``starts``.

    Windows are compared by two chained 64-bit hashes of their lines. Counting
    them folds on the map side, and only windows known to repeat are looked at
    again, in a join whose hot keys adaptive execution splits.
    """
    # The lines are a column of their own, for used within a lambda the text would be split for each window.
    rows = rows.select("doc_id", "version", F.split("text", "\n").alias("lines"))
    windows = rows.select("doc_id", "version", F.explode(_windows(F.col("lines"), window)).alias("w")).select(
        "w.hash", "w.check", F.struct("doc_id", "version", "w.start").alias("at")
    )
    repeated = windows.groupBy("hash", "check").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        windows.join(repeated, ["hash", "check"]).where("at > first")
        .groupBy("at.doc_id", "at.version").agg(F.collect_set("at.start").alias("starts"))
    )


def _windows(lines: Column, window: int) -> Column:
    """Start and hashes of each run of lines that is not blank throughout; a shorter text is one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(lines) - window, F.lit(0)))

    def hashed(start: Column) -> Column:
        run = F.slice(lines, start + 1, window)
        return F.struct(
            start.alias("start"), F.xxhash64(run).alias("hash"), F.xxhash64(F.lit(1), run).alias("check"),
            F.exists(run, lambda line: F.trim(line) != "").alias("written"),
        )

    return F.filter(F.transform(starts, hashed), lambda w: w["written"])
