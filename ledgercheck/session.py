"""Session settings every job relies on, and where jobs put their output."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "spark.ledgercheck.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Day boundaries and hours are UTC in every rule and report."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Shared folder for written results.

    Taken from ``spark.ledgercheck.output.dir``, else the cluster's checkpoint
    folder. Only a local session may have neither: it writes to its SQL
    warehouse folder, which on a cluster might be local to one machine.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {OUTPUT_ROOT_KEY} or spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the output root for one run of ``job``."""
    return f"{output_root(spark)}/ledgercheck/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_folder(spark: SparkSession) -> str:
    """Checkpoint folder for streams and lineage cuts, from the session."""
    cp = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not cp:
        cp = output_root(spark) + "/ledgercheck/_checkpoints"
        spark.sparkContext.setCheckpointDir(cp)
    return cp.rstrip("/")


def ship_code_with_tasks() -> None:
    """Send this package's code inside pickled Python functions.

    Python workers then run pandas UDFs of this package even where the
    package is not installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__.rsplit(".", 1)[0]])
