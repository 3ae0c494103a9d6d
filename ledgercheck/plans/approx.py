"""Approximate profiles for very large inputs.

Quantiles come from Spark's ``percentile_approx`` (a mergeable
Greenwald-Khanna summary per task): the reported value is an amount that
occurs and its rank is within ``n / accuracy`` of the target. Distinct counts
use HyperLogLog++ (``approx_count_distinct``). Both aggregate partially on the
map side, so no task ever holds a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import nan_to_null
from .profiling import _box, _typed_amounts

# Rank error at most n / ACCURACY: 10,000 gives 0.0001 n.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def amount_quantiles_approx(transactions: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of amounts (+Infinity kept)."""
    amounts = transactions.select(nan_to_null(F.col("amount")).alias("amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def account_count_approx(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active accounts (as stored) per UTC day."""
    rows = transactions.where(F.col("timestamp").isNotNull() & F.col("account_id").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("account_id", rsd).alias("active_accounts")
    ).orderBy("day")


def amount_box_by_type_approx(transactions: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Box-plot figures per type from approximate quartiles; whiskers exact given them."""
    amounts = _typed_amounts(transactions)
    quartiles = amounts.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select("transaction_type", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))
    return _box(amounts, quartiles)


def heavy_hitter_accounts(transactions: DataFrame, min_share: float = 0.01, k: int = 20) -> DataFrame:
    """Accounts (null included) carrying more than ``min_share`` of all rows.

    Counts are exact per account with map-side partial aggregation, so even an
    account holding a third of the rows is folded to one row per task before
    the shuffle. The total is a one-row broadcast; the result keeps at most
    ``k`` accounts, those with the most rows.
    """
    counts = transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = transactions.agg(F.count(F.lit(1)).alias("_l_total"))
    shares = counts.crossJoin(F.broadcast(total)).withColumn(
        "share", F.col("est_rows") / F.col("_l_total")
    )
    return (
        shares.where(F.col("share") > F.lit(min_share))
        .orderBy(F.desc("est_rows"), F.asc_nulls_last("account_id"))
        .limit(k)
        .select("account_id", "est_rows", "share")
    )
