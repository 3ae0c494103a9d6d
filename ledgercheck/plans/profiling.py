"""Data profiles of landed transactions: size, column quality, amount shape
and time patterns. Charts are published as the tables behind them.

Exact quantiles interpolate linearly between neighbours and are computed by
``operators.quantiles.exact_quantiles``, which never holds a group's values in
one task; the approximate jobs in ``approx`` trade exactness for one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import nan_to_null
from ..functions.text import clean_text
from ..operators.quantiles import exact_quantiles, join_groups

HISTOGRAM_BINS = 60


def _amounts(transactions: DataFrame) -> DataFrame:
    return transactions.select(nan_to_null(F.col("amount")).alias("amount")).where(F.col("amount").isNotNull())


def dataset_overview(transactions: DataFrame) -> DataFrame:
    """Rows, time range and distinct accounts (as stored)."""
    return transactions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("account_id").alias("distinct_accounts"),
    )


def column_quality(transactions: DataFrame) -> DataFrame:
    """Per column: Spark type, nulls (NaN included), null share and distinct values.

    Each column is counted by itself, reading no other, so a task holds the
    distinct values of one column of its rows, not of all columns at once.
    """
    return reduce(DataFrame.union, [
        _one_column(transactions, f, i) for i, f in enumerate(transactions.schema.fields)
    ]).orderBy("position").drop("position")


def _one_column(transactions: DataFrame, field: T.StructField, position: int) -> DataFrame:
    c = F.col(field.name)
    value = nan_to_null(c) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c
    counts = transactions.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.isnull("value"), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
    )
    return counts.select(
        F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"), "null_count",
        F.round(F.try_divide(F.col("null_count") * 100.0, F.col("rows")), 2).alias("null_pct"),
        "distinct_values", F.lit(position).alias("position"),
    )


def amount_distribution(transactions: DataFrame) -> DataFrame:
    """Mean and upper quantiles of amounts; +Infinity kept."""
    amounts = _amounts(transactions)
    moments = amounts.agg(F.avg("amount").alias("mean"), F.max("amount").alias("max"))
    q = exact_quantiles(amounts, "amount", [0.5, 0.9, 0.99], names=["p50", "p90", "p99"])
    return q.crossJoin(moments).select("n", "mean", "p50", "p90", "p99", "max")


def amount_outliers(transactions: DataFrame) -> DataFrame:
    """Amounts outside the 1.5 IQR fences; the fences are a one-row broadcast."""
    amounts = _amounts(transactions)
    fences = exact_quantiles(amounts, "amount", [0.25, 0.75], names=["q1", "q3"]).withColumns(
        {
            "lower_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "upper_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    counted = amounts.crossJoin(F.broadcast(fences)).agg(
        F.count_if((F.col("amount") < F.col("lower_fence")) | (F.col("amount") > F.col("upper_fence"))).alias(
            "outliers"
        )
    )
    return fences.crossJoin(counted).select(
        "n", "q1", "q3", "lower_fence", "upper_fence", "outliers",
        F.try_divide(F.col("outliers").cast("double"), F.col("n")).alias("outlier_share"),
    )


def amount_histogram(transactions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of finite amounts from min to max; empty bins kept."""
    spark = transactions.sparkSession
    finite = _amounts(transactions).where(F.abs("amount") != float("inf"))
    bounds = finite.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    bucket = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("amount") - F.col("lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = finite.crossJoin(F.broadcast(bounds)).groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    grid = grid.where(F.col("lo").isNotNull())
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("bin")
    )


def _box(amounts: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outliers of each type given its quartiles (one row per type)."""
    fenced = quartiles.withColumns(
        {
            "_l_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_l_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    a = F.col("amount")
    inside = (a >= F.col("_l_lo")) & (a <= F.col("_l_hi"))
    fences = fenced.select("transaction_type", "_l_lo", "_l_hi")
    stats = join_groups(amounts, fences, ["transaction_type"], "amount").groupBy("transaction_type").agg(
        F.min(F.when(inside, a)).alias("whisker_low"),
        F.max(F.when(inside, a)).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )
    return fenced.join(stats, "transaction_type").select(
        "transaction_type", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    ).orderBy("transaction_type")


def _typed_amounts(transactions: DataFrame) -> DataFrame:
    return transactions.select("transaction_type", nan_to_null(F.col("amount")).alias("amount")).where(
        F.col("transaction_type").isNotNull() & F.col("amount").isNotNull()
    )


def amount_box_by_type(transactions: DataFrame) -> DataFrame:
    """Box-plot figures of amounts per raw transaction type, exact quartiles."""
    amounts = _typed_amounts(transactions)
    quartiles = exact_quantiles(amounts, "amount", [0.25, 0.5, 0.75], group=["transaction_type"],
                                names=["q1", "median", "q3"])
    return _box(amounts, quartiles)


def weekday_volume(transactions: DataFrame) -> DataFrame:
    """Average transactions per weekday over the dates of that weekday present."""
    rows = transactions.where(F.col("timestamp").isNotNull())
    day = F.to_date("timestamp")
    grouped = rows.groupBy(F.weekday(day).alias("_l_wd")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_distinct(day).alias("dates_present"),
        F.first(F.date_format(day, "EEEE")).alias("weekday"),
    )
    return grouped.select(
        (F.col("_l_wd") + 1).cast("int").alias("weekday_no"), "weekday", "tx_count", "dates_present",
        (F.col("tx_count") / F.col("dates_present")).alias("avg_per_day"),
    ).orderBy("weekday_no")


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Transactions per UTC hour of day; empty hours absent."""
    rows = transactions.where(F.col("timestamp").isNotNull())
    return rows.groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("tx_count")
    ).orderBy("hour")


def status_distribution(results: DataFrame) -> DataFrame:
    """Count and share per verdict status; the total is a one-row broadcast."""
    counts = results.groupBy("validation_status").agg(F.count(F.lit(1)).alias("tx_count"))
    total = counts.agg(F.sum("tx_count").alias("_l_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "validation_status", "tx_count", (F.col("tx_count") / F.col("_l_total")).alias("share")
    ).orderBy(F.desc("tx_count"))


def duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Transaction ids (stripped, case kept) on more than one landed row.

    ``distinct_versions`` counts distinct rows ignoring where and when they
    landed; null and NaN amounts each count as one value.
    """
    content = [c for c in transactions.columns if c not in ("source_file", "line_no", "landed_at")]
    keyed = transactions.withColumn("_l_key", clean_text(F.col("transaction_id"))).where(
        F.col("_l_key").isNotNull()
    )
    grouped = keyed.groupBy("_l_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*content)).alias("distinct_versions"),
        (F.count_distinct(F.struct("amount")) > 1).alias("amounts_differ"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return grouped.where(F.col("records") > 1).select(
        F.col("_l_key").alias("transaction_id"), "records", "distinct_versions", "amounts_differ",
        "first_landed", "last_landed",
    )
