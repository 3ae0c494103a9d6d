"""Daily limits fitted to what accounts actually move in a day, and what escapes them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip
from ..operators import chain
from ..operators import fields as fd
from ..operators.rules import DEFAULT_CONFIG, build_rules
from ..operators.running_total import SLICE_ROWS, contribution, with_running_sums
from ..session import checkpoint_folder
from .monitoring import current_records
from .validation import LANDED_ORDER, validated, with_landed_total

NEW_ACCOUNT_DAYS = DEFAULT_CONFIG["RG-003"]["new_account_max_age_days"]
SLICE_USD = 100
DAILY_LIMIT = DEFAULT_CONFIG["RG-002"]["daily_limit_usd"]
DAY_MICROS = 24 * 3600 * 1_000_000


def account_days(transactions: DataFrame) -> DataFrame:
    """``account_id``, ``day``, the day's ``total`` in whole cents and the account's ``segment``."""
    age = F.col("age")
    segment = F.when(is_blank(F.col("account_id")) | age.isNull() | (age < 0), "unknown").when(
        age < NEW_ACCOUNT_DAYS, "new").otherwise("established")
    days = transactions.where(F.col("timestamp").isNotNull()).groupBy("account_id", F.to_date("timestamp").alias("day")).agg(
        F.round(F.sum(contribution(F.col("amount"))), 2).alias("total"), F.max("account_age_days").alias("age")
    )
    return days.select("account_id", "day", "total", segment.alias("segment"))


def segment_limits(transactions: DataFrame, percent: int = 99) -> DataFrame:
    """Per segment the least day total that ``percent`` of its account-days do not exceed.

    Totals are counted in slices of ``SLICE_USD`` first. Only the slice that the
    limit lies in is ranked, and it has at most 100 x ``SLICE_USD`` distinct totals.
    """
    totals = account_days(transactions).groupBy(
        "segment", "total", F.floor(F.least("total", F.lit(1e15)) / SLICE_USD).alias("slice")
    ).agg(F.count(F.lit(1)).alias("n"))
    all_slices = Window.partitionBy("segment")
    slices = totals.groupBy("segment", "slice").agg(F.sum("n").alias("n")).select(
        "segment", "slice", F.sum("n").over(all_slices).alias("account_days"),
        F.sum("n").over(all_slices.orderBy("slice")).alias("upto"), F.col("n").alias("inside"),
    ).withColumn("rank", F.ceil(F.col("account_days") * percent / 100))
    chosen = slices.where((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("inside")))
    ranked = totals.join(chosen, ["segment", "slice"]).withColumn(
        "reached", F.col("upto") - F.col("inside") + F.sum("n").over(Window.partitionBy("segment", "slice").orderBy("total"))
    )
    return ranked.where(F.col("reached") >= F.col("rank")).groupBy("segment", "account_days").agg(F.min("total").alias("limit_usd"))


def limit_effects(transactions: DataFrame, limits: DataFrame) -> DataFrame:
    """Rejections and caught fraud per segment, now and under ``limits``."""
    segments = account_days(transactions).select(F.col("account_id").alias("_l_account"), F.col("day").alias("_l_day"), "segment")
    rows = fd.with_typed_fields(with_landed_total(transactions.where(F.col("timestamp").isNotNull())))
    rows = rows.join(segments, F.col("account_id").eqNullSafe(F.col("_l_account")) & (F.to_date("timestamp") == F.col("_l_day")))
    rows = rows.join(F.broadcast(limits), "segment")  # at most three segments
    rules = build_rules()
    over = F.round(F.col(fd.TOTAL), 2) > F.col("limit_usd")
    fitted = [replace(r, condition=over) if r.rule_id == "RG-002" else r for r in rules]
    for prefix, used in (("_h_now_", rules), ("_h_new_", fitted)):
        rows = chain.with_hits(rows, used, prefix)

    def rejected(used: list, prefix: str) -> Column:
        return chain.verdict_columns(used, prefix)["validation_status"] == "REJECTED"

    judged = rows.select("segment", "account_days", "limit_usd", "is_flagged",
                         rejected(rules, "_h_now_").alias("now"), rejected(fitted, "_h_new_").alias("new"))
    return judged.groupBy("segment", "account_days", "limit_usd").agg(
        F.count_if("now").alias("rejected_now"), F.count_if("new").alias("rejected_new"),
        F.count_if(F.col("now") & F.col("is_flagged")).alias("frauds_now"),
        F.count_if(F.col("new") & F.col("is_flagged")).alias("frauds_new"),
    )


def daily_limit_escapes(transactions: DataFrame, limit: float = DAILY_LIMIT, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Records that passed although their owner moved more than ``limit`` within 24 hours.

    Every transaction counts once. An owner is an account id without surrounding
    white space and in upper case. ``cause`` is ``spelling`` if the owner's own day is
    over the limit and only its accounts' day totals are not, else ``midnight``.

    The last 24 hours are the day so far and the end of the day before. That end is a
    running sum backwards in time, read off at a mark that each record sets 24
    hours earlier; nothing is subtracted, so infinite amounts stay infinite.
    """
    checkpoint_folder(transactions.sparkSession)
    line, day = ["source_file", "line_no"], ["owner", "day"]
    current = current_records(transactions).checkpoint()
    timed = current.where(F.col("timestamp").isNotNull()).select(
        *LANDED_ORDER, "timestamp", F.upper(strip(F.col("account_id"))).alias("owner"), F.to_date("timestamp").alias("day"),
        contribution(F.col("amount")).alias("adds"))
    rows = with_running_sums(timed, day, ["timestamp", *LANDED_ORDER], {"owner_day_usd": "adds"}, slice_rows).select(
        *line, *day, F.unix_micros("timestamp").alias("at"), "adds", "owner_day_usd").checkpoint()
    # At one instant a mark comes first: it leaves out what is exactly 24 hours old.
    moves = rows.select(*line, *day, (-F.col("at")).alias("back"), F.lit(1).alias("moves"), "adds")
    marks = rows.select(*line, "owner", F.date_sub("day", 1).alias("day"), (DAY_MICROS - F.col("at")).alias("back"),
                        F.lit(0).alias("moves"), F.lit(0.0).alias("adds"), "owner_day_usd")
    events = moves.unionByName(marks, allowMissingColumns=True)
    marked = with_running_sums(events, day, ["back", "moves", *line], {"day_before_usd": "adds"}, slice_rows).where("moves = 0")
    over = marked.withColumn("owner_24h_usd", F.col("owner_day_usd") + F.col("day_before_usd")).where(F.round("owner_24h_usd", 2) > limit)
    passed = validated(current).where("validation_status != 'REJECTED'").select(
        *line, "transaction_id", "account_id", F.col(fd.TOTAL).alias("day_total_usd"))
    return passed.join(over.select(*line, "owner_day_usd", "owner_24h_usd"), line).select(
        *line, "transaction_id", "account_id", "day_total_usd", "owner_day_usd", "owner_24h_usd",
        F.when(F.round("owner_day_usd", 2) > limit, "spelling").otherwise("midnight").alias("cause"))
