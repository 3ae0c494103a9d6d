"""Loading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``n`` of all completely written tables ``<folder>/<name>=<n>``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    return [int(p.getName()[len(name) + 1:]) for p in found
            if p.getName().startswith(f"{name}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
