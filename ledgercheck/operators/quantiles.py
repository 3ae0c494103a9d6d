"""Exact quantiles without holding a group's values in one task.

For sorted values x0..x(n-1) the q-quantile is x(h) at h = (n-1)q, linearly
interpolated between x(floor h) and x(floor h + 1).

1. Values are counted, repeated ones folded on the map side, and the counts summed
   up by slice. A slice holds values within a fixed ratio of each other, so there
   are at most some millions of slices however many values there are.
2. A window over the slices tells which ones hold the wanted ranks. Only the
   distinct values of those slices are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 100_000  # for each factor of e that values grow by
PARTS = 64


def join_groups(rows: DataFrame, groups: DataFrame, on: Sequence[str], spread_by: str) -> DataFrame:
    """Join ``rows`` with ``groups``, a table of one row per group.

    A few groups may hold all rows, so each is split into ``PARTS`` join keys by
    a hash of the column ``spread_by``.
    """
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int"))
    return parts.join(copies, [*on, "_part"]).drop("_part")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = (),
                    slices: int = SLICES, names: Sequence[str] | None = None) -> DataFrame:
    """One row per group: ``n`` and one column per quantile (``names``).

    ``value`` must be a non-null double column (filter nulls and NaN first), and
    the columns of ``group`` hold no nulls.
    """
    g = list(group)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    x = F.col("_x")
    # Never falls as x grows; infinity has a slice of its own.
    slice_of = F.signum(x) * F.floor(F.least(F.log1p(F.abs(x)), F.lit(800.0)) * slices)
    counts = df.select(*g, F.col(value).cast("double").alias("_x")).groupBy(*g, "_x").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_slice", slice_of.cast("long"))

    def ranks(first: Column, after: Column) -> Column:
        """Of each quantile's two ranks, those in [first, after)."""
        wanted = []
        for i, q in enumerate(probs):
            h = (F.col("_n") - 1) * F.lit(float(q))
            for upper in (0, 1):
                rank = F.least(F.floor(h) + upper, F.col("_n") - 1)
                wanted.append(F.struct(F.lit(2 * i + upper).alias("i"), rank.alias("k"), (h - F.floor(h)).alias("frac")))
        return F.filter(F.array(*wanted), lambda r: (first <= r["k"]) & (r["k"] < after))

    every = Window.partitionBy(*g)
    upto = counts.groupBy(*g, "_slice").agg(F.sum("_c").alias("_in")).select(
        *g, "_slice", "_in", F.sum("_in").over(every).alias("_n"), F.sum("_in").over(every.orderBy("_slice")).alias("_upto"))
    targets = upto.select(*g, "_slice", "_n", (F.col("_upto") - F.col("_in")).alias("_below"),
                          ranks(F.col("_upto") - F.col("_in"), F.col("_upto")).alias("_r")).where(F.size("_r") > 0)
    within = Window.partitionBy(*g, "_slice").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = join_groups(counts, targets.drop("_r"), [*g, "_slice"], "_x").withColumn("_last", F.col("_below") + F.sum("_c").over(within))
    found = ranked.select(*g, "_x", "_n", F.explode(ranks(F.col("_last") - F.col("_c"), F.col("_last"))).alias("_r"))

    def quantile(i: int) -> Column:
        x0, x1 = (F.max(F.when(F.col("_r.i") == 2 * i + upper, x)) for upper in (0, 1))
        frac = F.max(F.when(F.col("_r.i") == 2 * i, F.col("_r.frac")))
        return F.when((frac == 0) | (x1 == x0), x0).otherwise(x0 + (x1 - x0) * frac)

    return found.groupBy(*g).agg(F.coalesce(F.max("_n"), F.lit(0)).alias("n"), *[quantile(i).alias(n) for i, n in enumerate(names)])
