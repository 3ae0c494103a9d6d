"""Tables that a stream updates with every micro-batch.

A batch writes its changed rows to a folder of its own, so one that runs again
replaces only its own rows. After every so many batches the current rows are
written as a snapshot; readers need the newest snapshot and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import numbered_folders

SNAPSHOT_EVERY = 20


def write_changes(changes: DataFrame, table: str, batch_id: int, keys: Sequence[str], every: int = SNAPSHOT_EVERY,
                  keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write a batch's changed rows, and a snapshot when one is due.

    ``keep`` drops rows that nothing will need again; they go with the next snapshot.
    """
    changes.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    if batch_id % every == every - 1:
        rows = current_rows(changes.sparkSession, table, keys)
        keep(rows).write.mode("overwrite").parquet(f"{table}/_snapshots/upto={batch_id}")


def current_rows(spark: SparkSession, table: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The newest row of each key, as of batch ``before`` if given; None before any batch."""
    def earlier(folder: str, name: str) -> list[int]:
        return [n for n in numbered_folders(spark, folder, name) if before is None or n < before]

    snapshot = max(earlier(f"{table}/_snapshots", "upto"), default=-1)
    batches = [n for n in earlier(table, "batch_id") if n > snapshot]
    found = None
    if batches:
        found = spark.read.option("basePath", table).parquet(*(f"{table}/batch_id={n}" for n in batches))
        found = found.withColumn("batch_id", F.col("batch_id").cast("long"))
    if snapshot >= 0:
        rows = spark.read.parquet(f"{table}/_snapshots/upto={snapshot}").withColumn("batch_id", F.lit(snapshot).cast("long"))
        found = found.unionByName(rows) if batches else rows
    if found is None:
        return None
    values = [c for c in found.columns if c not in keys and c != "batch_id"]
    best = found.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_l_row"))
    return best.select(*keys, *[F.col(f"_l_row.{c}").alias(c) for c in values])
