"""Compliance reports over validation results.

Each report reads a results table (the landed columns plus the verdict
columns, as ``validation.validate_batch`` returns or ``load_results`` reads
back) and groups on raw values: ``ve`` and ``VE`` are two countries and a null
account is a group of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import nan_to_null
from ..operators.rules import RULE_IDS
from ..operators.running_total import contribution
from ..session import checkpoint_folder
from .validation import summary_columns

NO_CATEGORY = "(sin categoria)"


def _anchored(results: DataFrame, as_of: Column | None) -> DataFrame:
    """Attach the anchor time: ``as_of`` or the latest timestamp of the whole table.

    The latest timestamp is a one-row aggregate, broadcast to every row.
    """
    if as_of is not None:
        return results.withColumn("_l_anchor", as_of.cast("timestamp"))
    anchor = results.agg(F.max("timestamp").alias("_l_anchor"))
    return results.crossJoin(F.broadcast(anchor))


def _money(c: Column) -> Column:
    return F.round(c, 2)


def top_rejected_accounts(results: DataFrame, days: int = 7, k: int = 10, as_of: Column | None = None) -> DataFrame:
    """Accounts with the largest rejected amount in the trailing ``days`` days."""
    anchored = _anchored(results, as_of)
    recent = anchored.where(
        (F.col("validation_status") == "REJECTED")
        & (F.col("timestamp") >= F.col("_l_anchor") - F.make_dt_interval(F.lit(days)))
    )
    amount = nan_to_null(F.col("amount"))
    per_account = recent.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rejected_tx"),
        _money(F.sum(amount)).alias("total_rejected_usd"),
        _money(F.avg(amount)).alias("avg_rejected_usd"),
    )
    return per_account.orderBy(F.desc_nulls_last("total_rejected_usd"), F.asc_nulls_last("account_id")).limit(k)


def rejection_rate_long(results: DataFrame) -> DataFrame:
    """Rejection rate (%) and volume per transaction type and merchant category."""
    category = F.coalesce(F.col("merchant_category"), F.lit(NO_CATEGORY)).alias("merchant_category")
    grouped = results.groupBy("transaction_type", category).agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.count_if(F.col("validation_status") == "REJECTED").alias("_l_rejected"),
    )
    return grouped.select(
        "transaction_type", "merchant_category", "total_tx",
        F.round(F.col("_l_rejected") * 100.0 / F.col("total_tx"), 1).alias("rejection_rate_pct"),
    ).orderBy(F.asc_nulls_last("transaction_type"), F.desc("rejection_rate_pct"))


MAX_PIVOT_CATEGORIES = 10_000


def rejection_rate_pivot(results: DataFrame, categories: list[str] | None = None,
                         max_categories: int = MAX_PIVOT_CATEGORIES) -> DataFrame:
    """The same rate with types as rows and merchant categories as columns.

    Tables name columns without regard to case. Of categories that differ in
    case alone, the first in code order keeps its name; the others get their
    number in brackets, such as ``grocery (2)``. Passing ``categories`` avoids
    the extra job that finds them. More than ``max_categories`` are an error, for each
    is a column; ``rejection_rate_long`` has no such limit.

    The rates of a type are one array until they are checkpointed, and become
    columns last: Spark's driver describes each step of a plan with the names of all
    its columns, again after every stage, and thousands of long names fill it.
    """
    category = F.coalesce(F.col("merchant_category"), F.lit(NO_CATEGORY))
    if categories is None:
        categories = [r[0] for r in results.select(category).distinct().limit(max_categories + 1).collect()]
    if len(categories) > max_categories:
        raise ValueError(f"more than {max_categories} merchant categories for one table; use rejection_rate_long")
    digests = {c: hashlib.sha256(c.encode()).hexdigest() for c in sorted(categories)}
    place = {digest: i for i, digest in enumerate(sorted(digests.values()))}
    rejected = F.when(F.col("validation_status") == "REJECTED", 1.0).otherwise(0.0)
    rows = results.select("transaction_type", F.sha2(category, 256).alias("_l_category"), rejected.alias("_l_rejected"))
    # One row without a verdict for each cell, so that every type has all the categories asked for and no others.
    cells = results.select("transaction_type").distinct().select(
        "transaction_type", F.explode(F.split(F.lit(" ".join(place)), " ")), F.lit(None).cast("double"))
    rates = (
        rows.union(cells).groupBy("transaction_type", "_l_category")
        .agg(F.round(F.avg("_l_rejected") * 100, 1).alias("_l_rate"), F.bool_or(F.isnull("_l_rejected")).alias("_l_asked"))
        .where("_l_asked")
        .groupBy("transaction_type")
        .agg(F.array_sort(F.collect_list(F.struct("_l_category", "_l_rate")))["_l_rate"].alias("_l_rates"))
        .orderBy(F.asc_nulls_last("transaction_type"))
    )
    taken, fields = {"transaction_type"}, [T.StructField("transaction_type", results.schema["transaction_type"].dataType)]
    for c in digests:
        name, number = c, 1
        while name.lower() in taken:
            number += 1
            name = f"{c} ({number})"
        taken.add(name.lower())
        fields.append(T.StructField(name, T.DoubleType()))
    order = [place[digest] for digest in digests.values()]

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(1).flatten()
            columns = [batch.column(0), *(cells[i :: len(order)] for i in order)]
            yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])

    checkpoint_folder(results.sparkSession)
    return rates.checkpoint().mapInArrow(widen, T.StructType(fields))


def _listed(results: DataFrame) -> Column:
    return F.split(F.col("violated_rules"), r"\|")


def top_rule_by_country(results: DataFrame) -> DataFrame:
    """The most violated rule per country, ties kept."""
    rows = results.where(
        F.col("country_code").isNotNull() & (F.col("country_code") != "")
        & F.col("violated_rules").isNotNull() & (F.col("violated_rules") != "")
    )
    per_rule = (
        rows.select("country_code", F.explode(F.array_distinct(_listed(rows))).alias("most_frequent_rule"))
        .groupBy("country_code", "most_frequent_rule")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    best = Window.partitionBy("country_code").orderBy(F.desc("violations"))
    return (
        per_rule.withColumn("_l_rank", F.rank().over(best))
        .where(F.col("_l_rank") == 1)
        .drop("_l_rank")
        .orderBy("country_code", "most_frequent_rule")
    )


def review_alerts(results: DataFrame, hours: int = 24, min_reviews: int = 3, as_of: Column | None = None) -> DataFrame:
    """Accounts with more than ``min_reviews`` REVIEW verdicts in the trailing window."""
    anchored = _anchored(results, as_of)
    recent = anchored.where(
        (F.col("validation_status") == "REVIEW")
        & (F.col("timestamp") >= F.col("_l_anchor") - F.make_dt_interval(F.lit(0), F.lit(hours)))
    )
    grouped = recent.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("review_tx_24h"),
        F.min("timestamp").alias("first_review"),
        F.max("timestamp").alias("last_review"),
        _money(F.sum(nan_to_null(F.col("amount")))).alias("total_amount_usd"),
    )
    return grouped.where(F.col("review_tx_24h") > min_reviews).orderBy(
        F.desc("review_tx_24h"), F.desc_nulls_last("total_amount_usd")
    )


def batch_summary(results: DataFrame) -> DataFrame:
    """One row: rows per status and violations per rule."""
    return results.agg(*summary_columns())


def review_bursts_any_window(results: DataFrame, hours: int = 24, min_reviews: int = 3) -> DataFrame:
    """Accounts with more than ``min_reviews`` reviews within any ``hours`` span.

    For each REVIEW row r, n(r) counts REVIEW rows of its account in
    [r - hours, r]. n depends only on (account, instant), so rows are first
    folded to distinct instants with their multiplicity. With hour buckets,
    n(r) = (rows of r's hour up to r) + (rows of the previous hours - 1 whole
    hours) + (rows of the hour ``hours`` back at or after r - hours). The first
    term is a running count per (account, hour); the second a window over
    hourly totals per account; the third the hour's total minus a probe
    placed at r - hours in that hour's running count. No partition holds
    more than one account-hour of instants or one account's hourly totals.
    """
    micros_per_hour = 3600 * 1_000_000
    reviews = results.where((F.col("validation_status") == "REVIEW") & F.col("timestamp").isNotNull())
    points = reviews.groupBy(
        F.coalesce(F.col("account_id"), F.lit("")).alias("_k"), F.col("account_id").isNull().alias("_kn"),
        F.col("timestamp").alias("_ts"),
    ).agg(F.count(F.lit(1)).alias("_w"), F.first("account_id").alias("account_id"))
    points = points.withColumn("_hb", F.floor(F.unix_micros("_ts") / F.lit(micros_per_hour)))
    keys = ["_k", "_kn"]

    hourly = points.groupBy(*keys, "_hb").agg(F.sum("_w").alias("_hc"))
    by_hour = Window.partitionBy(*keys).orderBy("_hb")
    hourly = hourly.select(
        *keys, "_hb",
        F.coalesce(F.sum("_hc").over(by_hour.rangeBetween(-(hours - 1), -1)), F.lit(0)).alias("_whole"),
        F.coalesce(F.sum("_hc").over(by_hour.rangeBetween(-hours, -hours)), F.lit(0)).alias("_edge"),
    )

    real = points.select(*keys, "_hb", "_ts", "_w", F.lit(1).alias("_kind"), F.col("_ts").alias("_of"))
    probes = points.select(
        *keys, (F.col("_hb") - hours).alias("_hb"),
        (F.col("_ts") - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("_ts"),
        F.lit(0).cast("bigint").alias("_w"), F.lit(0).alias("_kind"), F.col("_ts").alias("_of"),
    )
    in_hour = Window.partitionBy(*keys, "_hb").orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = real.unionByName(probes).withColumn("_run", F.sum("_w").over(in_hour))
    own = counted.where(F.col("_kind") == 1).select(*keys, "_hb", "_of", F.col("_run").alias("_upto"))
    back = counted.where(F.col("_kind") == 0).select(*keys, "_of", F.col("_run").alias("_before"))

    n = (
        own.join(back, [*keys, "_of"])
        .join(hourly, [*keys, "_hb"])
        .select(*keys, "_of", (F.col("_upto") + F.col("_whole") + F.col("_edge") - F.col("_before")).alias("_n"))
    )
    per_account = n.groupBy(*keys).agg(
        F.max(F.struct(F.col("_n").alias("n"), (-F.unix_micros("_of")).alias("neg_ts"))).alias("_best")
    )
    totals = points.groupBy(*keys).agg(F.sum("_w").alias("review_tx"), F.first("account_id").alias("account_id"))
    return per_account.join(totals, keys).where(F.col("_best.n") > min_reviews).select(
        "account_id",
        F.col("_best.n").cast("bigint").alias("max_reviews_24h"),
        F.timestamp_micros(-F.col("_best.neg_ts")).alias("window_end"),
        F.col("review_tx").cast("bigint").alias("review_tx"),
    )


def account_daily_totals(results: DataFrame) -> DataFrame:
    """Per account and UTC day: volume, the total counted against the limit, verdicts."""
    rows = results.where(F.col("timestamp").isNotNull())
    return rows.groupBy("account_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(contribution(F.col("amount"))).alias("day_total_usd"),
        F.count_if(F.col("validation_status") == "REJECTED").alias("rejected_tx"),
        F.count_if(F.col("validation_status") == "REVIEW").alias("review_tx"),
    )


def daily_limit_breaches(totals: DataFrame, limit: float = 50000.0) -> DataFrame:
    """Account-days whose running total crossed ``limit``, with the first crossing row.

    ``totals`` holds rows with ``daily_accumulated_usd`` (see
    ``validation.daily_running_total``) plus ``timestamp`` and ``landed_at``.
    Totals never decrease in the day's order, so the first crossing row is the
    least row, in that order, among those over the limit: a plain aggregate.
    """
    rows = totals.where(F.col("timestamp").isNotNull())
    over = F.col("daily_accumulated_usd") > F.lit(limit)
    first = F.min(
        F.when(over, F.struct("timestamp", "landed_at", "source_file", "line_no", "transaction_id"))
    )
    grouped = rows.groupBy("account_id", F.to_date("timestamp").alias("day")).agg(
        first.alias("_l_first"),
        F.count_if(over).alias("breach_rows"),
        F.max("daily_accumulated_usd").alias("day_total_usd"),
    )
    return grouped.where(F.col("day_total_usd") > F.lit(limit)).select(
        "account_id", "day",
        F.col("_l_first.timestamp").alias("first_breach_at"),
        F.concat_ws(":", F.col("_l_first.source_file"), F.col("_l_first.line_no").cast("string")).alias(
            "first_breach_line"
        ),
        F.col("_l_first.transaction_id").alias("first_breach_tx"),
        "breach_rows", "day_total_usd",
    )


def _unpivot_rules(df: DataFrame, ids: list[Column], value: str) -> DataFrame:
    return df.unpivot(ids, [r.lower().replace("-", "_") for r in RULE_IDS], "rule_key", value).withColumn(
        "rule_id", F.upper(F.regexp_replace("rule_key", "_", "-"))
    ).drop("rule_key")


def rules_by_day(results: DataFrame) -> DataFrame:
    """Violations per rule and UTC day (days with rows), zeros kept."""
    rows = results.where(F.col("timestamp").isNotNull())
    listed = _listed(rows)
    per_day = rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        *[F.count_if(F.array_contains(listed, F.lit(r))).alias(r.lower().replace("-", "_")) for r in RULE_IDS]
    )
    return _unpivot_rules(per_day, [F.col("day")], "violations").select("day", "rule_id", "violations")
