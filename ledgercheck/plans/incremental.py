"""Incremental validation and keeping the latest verdict per transaction.

``IncrementalValidator`` validates only records landed in a new range while
day totals still include every record landed before. Only the account-days
the new records touch are re-totalled: earlier records are semi-joined on
(account, day) with the new ones, so a run costs in proportion to what it
covers, not to the whole history. Results are appended to a table
partitioned by range; re-running a range replaces only that range's own partition, and the
completed ranges are recorded so a restarted run resumes after the last one.

``late_revisions`` finds stored verdicts whose day total late records raise.

``upsert_latest`` keeps one current verdict per transaction id: the record
with the greatest (landed_at, source_file, line_no) wins. Merging writes a
new version of the table; applying the same input twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.text import clean_text
from ..operators import fields as fd
from ..operators.rules import build_rules
from ..operators.running_total import contribution
from ..sources.tables import numbered_folders
from .validation import ROW_REF, SHORT_VERDICT, validated

DAY_MICROS = 86_400_000_000
INCREMENT_COLUMNS = (*ROW_REF, "landed_at", "daily_accumulated_usd", *SHORT_VERDICT)


def _ts(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)


PERIODS = 50


def within_days_of(seen: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``seen`` on the UTC days of ``new``, so that the scan skips files of other days.

    The days become constants, as up to ``PERIODS`` periods. If strays leave more,
    the periods closest to each other are joined and the scan reads the days between.
    """
    days = sorted(r[0] for r in new.where(F.col("timestamp").isNotNull()).select(
        F.floor(F.unix_micros("timestamp") / DAY_MICROS)).distinct().collect())
    gaps = sorted((b - a for a, b in zip(days, days[1:]) if b - a > 1), reverse=True)
    widest = gaps[PERIODS - 1] if len(gaps) >= PERIODS else 1
    firsts = [b for a, b in zip([float("-inf"), *days], days) if b - a > widest]
    lasts = [a for a, b in zip(days, [*days[1:], float("inf")]) if b - a > widest]
    within = F.lit(False)
    for first, last in zip(firsts, lasts):
        within = within | F.col("timestamp").between(
            F.timestamp_micros(F.lit(first * DAY_MICROS)), F.timestamp_micros(F.lit((last + 1) * DAY_MICROS - 1)))
    return seen.where(within)


def validate_range(transactions: DataFrame, after: str | datetime, upto: str | datetime,
                   config: Mapping | None = None) -> DataFrame:
    """Verdicts of records landed in (after, upto], as a full run up to ``upto`` gives."""
    lo, hi = F.lit(_ts(after)).cast("timestamp"), F.lit(_ts(upto)).cast("timestamp")
    seen = transactions.where(F.col("landed_at") <= hi)
    new = seen.where(F.col("landed_at") > lo)
    touched = new.select(
        F.col("account_id").alias("_l_acct"), F.to_date("timestamp").alias("_l_day")
    ).where(F.col("_l_day").isNotNull()).distinct()
    same_day = within_days_of(seen, new).join(
        touched,
        F.col("account_id").eqNullSafe(F.col("_l_acct")) & (F.to_date("timestamp") == F.col("_l_day")),
        "left_semi",
    )
    no_time = new.where(F.col("timestamp").isNull())
    scope = same_day.unionByName(no_time)
    judged = validated(scope, rules=build_rules(config))
    return judged.where(F.col("landed_at") > lo).select(
        *ROW_REF, "landed_at", F.col(fd.TOTAL).alias("daily_accumulated_usd"), *SHORT_VERDICT
    )


VERDICT = ("daily_accumulated_usd", "validation_status", "violated_rules")


def verdicts_by_copy(transactions: DataFrame, *keep: str) -> DataFrame:
    """Verdicts with ``copy``, which numbers identical records by their day totals."""
    order = Window.partitionBy("source_file", "line_no").orderBy(fd.TOTAL)
    return validated(transactions).withColumns({"copy": F.row_number().over(order), VERDICT[0]: F.col(fd.TOTAL)}).select(
        *ROW_REF, "copy", *VERDICT, *keep
    )


def late_revisions(transactions: DataFrame, stored: DataFrame, after: str | datetime, upto: str | datetime) -> DataFrame:
    """Corrected verdicts of records landed by ``after``, given those landed by ``upto``.

    ``stored`` holds the verdicts given so far (see ``verdicts_by_copy``). Late
    records raise the day total of those that follow them in time, so only
    account-days that a late record falls on are validated again.
    """
    lo, hi = F.lit(_ts(after)).cast("timestamp"), F.lit(_ts(upto)).cast("timestamp")
    seen = transactions.where((F.col("landed_at") <= hi) & F.col("timestamp").isNotNull())
    late = seen.where((F.col("landed_at") > lo) & (contribution(F.col("amount")) > 0))
    days = late.groupBy(F.col("account_id").alias("_l_acct"), F.to_date("timestamp").alias("_l_day")).agg(
        F.min("timestamp").alias("_l_first")
    )
    touched = within_days_of(seen, late).join(
        days, F.col("account_id").eqNullSafe(F.col("_l_acct")) & (F.to_date("timestamp") == F.col("_l_day"))
    )
    again = verdicts_by_copy(touched, "landed_at", "timestamp", "_l_first")
    again = again.where((F.col("landed_at") <= lo) & (F.col("timestamp") > F.col("_l_first")))
    before = stored.select("source_file", "line_no", "copy", F.col(VERDICT[0]).alias("old_total_usd"),
                           F.col("validation_status").alias("old_status"))
    return again.join(before, ["source_file", "line_no", "copy"]).select(
        *ROW_REF, "copy", "old_total_usd", F.col(VERDICT[0]).alias("new_total_usd"),
        "old_status", F.col("validation_status").alias("new_status"), "violated_rules",
    )


def with_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """The stored verdicts with revised ones in place; revising twice changes nothing more."""
    key = ["source_file", "line_no", "copy"]
    new = revisions.select(*key, F.struct("new_total_usd", "new_status", "violated_rules").alias("new"))
    replaced = stored.join(new, key, "left")
    values = [F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col("new")[n]).alias(c)
              for c, n in zip(VERDICT, ("new_total_usd", "new_status", "violated_rules"))]
    return replaced.select(*ROW_REF, "copy", *values)


@dataclass
class IncrementalValidator:
    """Appends each landed range's verdicts to ``results_folder``.

    ``state_folder`` records completed ranges (one small Parquet file per
    range), so a restarted run continues after the last completed one.
    """

    results_folder: str
    state_folder: str
    start: str = "2026-02-16T00:00:00Z"

    def last_completed(self, spark: SparkSession) -> datetime | None:
        try:
            row = spark.read.parquet(self.state_folder).agg(F.max("upto").alias("upto")).first()
        except AnalysisException:
            return None
        return None if row is None or row.upto is None else _ts(row.upto)

    def run(self, spark: SparkSession, transactions: DataFrame, upto: str | datetime,
            after: str | datetime | None = None, config: Mapping | None = None) -> DataFrame:
        """Validate (after, upto]; ``after`` defaults to the last completed range."""
        start = _ts(after) if after is not None else (self.last_completed(spark) or _ts(self.start))
        end = _ts(upto)
        label = end.strftime("%Y%m%dT%H%M%SZ")
        out = validate_range(transactions, start, end, config).withColumn("landed_range", F.lit(label))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("landed_range")
            .parquet(self.results_folder)
        )
        record = spark.createDataFrame(
            [(start.isoformat(), end.isoformat(), datetime.now(timezone.utc).isoformat())],
            "after string, upto string, completed_at string",
        )
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.state_folder}/range={label}")
        return spark.read.parquet(self.results_folder).where(F.col("landed_range") == label).drop("landed_range")


LATEST_COLUMNS = ("transaction_id", "account_id", "amount", "timestamp", "validation_status", "violated_rules",
                  "rules_evaluated", "source_file", "line_no", "landed_at", "versions")


def latest_verdicts(transactions: DataFrame, config: Mapping | None = None) -> DataFrame:
    """One row per stripped transaction id: the latest-landed record's verdict.

    A grouped ``max`` over a struct led by (landed_at, source_file, line_no):
    partial aggregation keeps one candidate per id and task before the shuffle.
    """
    judged = validated(transactions, config).withColumn("_l_key", clean_text(F.col("transaction_id")))
    payload = F.struct(
        "landed_at", "source_file", "line_no", "account_id", "amount", "timestamp", "validation_status",
        "violated_rules", "rules_evaluated",
    )
    grouped = judged.where(F.col("_l_key").isNotNull()).groupBy("_l_key").agg(
        F.max(payload).alias("_l_win"), F.count(F.lit(1)).alias("versions")
    )
    return grouped.select(
        F.col("_l_key").alias("transaction_id"),
        *[F.col(f"_l_win.{c}").alias(c) for c in LATEST_COLUMNS[1:-1]],
        "versions",
    )


def merge_latest(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Newer records replace older ones per id; identical input leaves rows unchanged."""
    if existing is None:
        return incoming
    both = existing.select(*LATEST_COLUMNS).unionByName(incoming.select(*LATEST_COLUMNS))
    payload = F.struct("landed_at", "source_file", "line_no", *[c for c in LATEST_COLUMNS
                                                                  if c not in ("landed_at", "source_file", "line_no")])
    best = both.groupBy("transaction_id").agg(F.max(payload).alias("_l_win"))
    return best.select(*[F.col(f"_l_win.{c}").alias(c) for c in LATEST_COLUMNS])


def upsert_latest(spark: SparkSession, table_folder: str, transactions: DataFrame,
                  config: Mapping | None = None) -> DataFrame:
    """Merge the latest verdicts of ``transactions`` into the table at ``table_folder``.

    Each merge writes version ``v=<n+1>`` beside the current one, so a failed
    write never damages the table readers see.
    """
    current = current_version(spark, table_folder)
    existing = spark.read.parquet(f"{table_folder}/v={current}") if current is not None else None
    merged = merge_latest(existing, latest_verdicts(transactions, config))
    nxt = 0 if current is None else current + 1
    merged.write.mode("errorifexists").parquet(f"{table_folder}/v={nxt}")
    return spark.read.parquet(f"{table_folder}/v={nxt}")


def current_version(spark: SparkSession, table_folder: str) -> int | None:
    """Highest completed version number of a versioned table, or None."""
    return max(numbered_folders(spark, table_folder, "v"), default=None)
