"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``, of one orderable type. Returns
    ``node`` and ``root``, one row for each node that is not itself the root.

    Alternates two steps until nothing moves. First every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    ones to the smallest of them. Either step keeps connectivity, never adds
    links, and a component ends as a star around its smallest node after about
    log-squared rounds. Neighbour lists are never gathered: the minimum is an
    aggregate and the handing over an equi-join, whose hot keys adaptive
    execution splits. Each round is checkpointed to the shared folder.
    """
    checkpoint_folder(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stars.distinct().checkpoint()
    state = _state(stars)
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        handed = stars.join(lowest, "a")
        stars = handed.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")),
        )).alias("link")).select("link.*").where("a <> b").distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """A count and an order-free checksum: equal when a round moved nothing."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())
