"""Batch validation of landed transactions.

The flagship job reads the landed ``transactions`` table, adds each row's
daily running total, runs the rule chain and appends the verdict columns. One
output row per input row; repeated rows are validated again.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import chain
from ..operators import fields as fd
from ..operators.rules import FACTORIES, RULE_IDS, Rule, RuleConfigError, build_rules, merge_config, schema_checks
from ..operators.running_total import SLICE_ROWS, with_daily_running_total

log = logging.getLogger("ledgercheck")

# Order of landed records: ties on the event time are broken by landing.
LANDED_ORDER = ("landed_at", "source_file", "line_no")
ROW_REF = ("source_file", "line_no", "transaction_id")

INPUT_COLUMNS = (
    "transaction_id", "account_id", "amount", "currency", "transaction_type", "timestamp",
    "country_code", "merchant_category", "account_age_days", "daily_tx_count", "is_flagged",
    "balance_before", "memo", "source_file", "line_no", "landed_at",
)
RESULT_COLUMNS = chain.VERDICT_COLUMNS + ("evaluated_at",)


def run_stamp(now: datetime | None = None) -> str:
    """Evaluation time to the second, UTC, ending in Z."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def with_day_total(
    df: DataFrame,
    order: Sequence[str] = LANDED_ORDER,
    account: str = "account_id",
    slice_rows: int = SLICE_ROWS,
    ts: str = fd.PREFIX + "timestamp",
    amount: str = fd.PREFIX + "amount",
) -> DataFrame:
    """Add ``_v_total``: the running day total of the raw account, in ``order``."""
    return with_daily_running_total(
        df, account=account, ts=ts, amount=amount, order=order, out=fd.TOTAL, slice_rows=slice_rows,
    )


def with_landed_total(transactions: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Day totals straight from a typed landed table, before any other column is derived.

    The shuffle then carries only the landed columns, and typing and rules run
    after it, spread over its partitions.
    """
    return with_day_total(transactions, slice_rows=slice_rows, ts="timestamp", amount="amount")


def without_total(df: DataFrame, supplied: Column | None = None) -> DataFrame:
    """No running total: the daily limit sees ``supplied`` or the own amount."""
    return df.withColumn(fd.TOTAL, supplied.cast("double") if supplied is not None else F.lit(None).cast("double"))


def with_verdicts(df: DataFrame, rules: Sequence[Rule], evaluated_at: str | Column | None = None) -> DataFrame:
    """Append the verdict columns for ``rules``; helper columns stay.

    ``evaluated_at`` is the run time as text, or a Column (streams pass the
    micro-batch time); by default the time the plan is built.
    """
    hits = chain.with_hits(df, rules)
    cols = chain.verdict_columns(rules)
    cols["evaluated_at"] = evaluated_at if isinstance(evaluated_at, Column) else F.lit(evaluated_at or run_stamp())
    return hits.withColumns(cols)


def validated(
    transactions: DataFrame,
    config: Mapping | None = None,
    evaluated_at: str | None = None,
    rules: Sequence[Rule] | None = None,
    running_total: bool = True,
) -> DataFrame:
    """Landed transactions with typed views, day total and verdict columns.

    Helper columns (``_v_*``, ``_h_*``) are kept for jobs built on top; use
    ``results`` for the published columns.
    """
    rules = list(rules) if rules is not None else build_rules(config)
    totals = with_landed_total(transactions) if running_total else without_total(transactions)
    return with_verdicts(fd.with_typed_fields(totals), rules, evaluated_at)


def results(df: DataFrame) -> DataFrame:
    """Input columns as landed, then the verdict columns."""
    inputs = [c for c in df.columns if not c.startswith(("_v_", "_r_", "_h_", "_l_", "_g_"))
              and c not in RESULT_COLUMNS]
    return df.select(*inputs, *RESULT_COLUMNS)


def validate_batch(transactions: DataFrame, config: Mapping | None = None, evaluated_at: str | None = None) -> DataFrame:
    """The results table, lazily: every input column plus the verdict columns."""
    return results(validated(transactions, config, evaluated_at))


def summary_columns(status: str = "validation_status", listed: str = "violated_rules") -> list[Column]:
    """Aggregates of one validation run: rows per status, violations per rule."""
    ids = F.split(F.col(listed), r"\|")
    cols = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(status) == "APPROVED").alias("approved"),
        F.count_if(F.col(status) == "REVIEW").alias("review"),
        F.count_if(F.col(status) == "REJECTED").alias("rejected"),
        F.count_if(F.col(status) == "ERROR").alias("error"),
    ]
    for r in RULE_IDS:
        cols.append(F.count_if(F.array_contains(ids, F.lit(r))).alias(r.lower().replace("-", "_")))
    return cols


def run_batch(
    spark: SparkSession,
    transactions: DataFrame,
    output_path: str,
    config: Mapping | None = None,
    evaluated_at: str | None = None,
    output_format: str = "parquet",
    mode: str = "errorifexists",
) -> DataFrame:
    """Validate ``transactions``, write the results table and log the summary.

    The summary is gathered while the table is written (``observe``), so the
    data is read once. Returns the written table, read back. An existing
    ``output_path`` is an error unless the caller passes another ``mode``.
    """
    out = validate_batch(transactions, config, evaluated_at)
    summary = Observation("batch_summary")
    observed = out.observe(summary, *summary_columns())
    observed.write.mode(mode).format(output_format).save(output_path)
    counts = summary.get
    log.info("batch summary %s: %s", output_path, json.dumps(counts, default=str))
    return spark.read.format(output_format).load(output_path)


# ---------------------------------------------------------------------------
# Rules judged alone, and the chain's parts
# ---------------------------------------------------------------------------


def rule_alone(transactions: DataFrame, rule_id: str, config: Mapping | None = None) -> DataFrame:
    """One rule on every row, with no other rule's result: fires and field."""
    if rule_id not in FACTORIES:
        raise RuleConfigError(f"unknown rule {rule_id!r}")
    params = merge_config(config)[rule_id]
    spec = FACTORIES[rule_id](params)
    typed = fd.with_typed_fields(with_landed_total(transactions) if rule_id == "RG-002" else transactions)
    fires = F.coalesce(spec.condition, F.lit(False))
    cols = [*ROW_REF]
    if rule_id == "RG-002":
        cols.append(F.col(fd.TOTAL).alias("daily_accumulated_usd"))
    cols += [fires.alias("fires"), F.when(fires, spec.field).alias("field")]
    if rule_id == "RG-008":
        missing_checks, invalid_checks = schema_checks(params)
        cols.append(F.array_compact(F.array(*[F.when(c, F.lit(f)) for f, c in missing_checks])).alias("missing_fields"))
        cols.append(F.array_compact(F.array(*[F.when(c, F.lit(f)) for f, c in invalid_checks])).alias("invalid_fields"))
    return typed.select(*cols)


def schema_problem_counts(transactions: DataFrame, config: Mapping | None = None) -> DataFrame:
    """Per required field: rows lacking it and rows with an invalid value, zeros kept.

    Judged on every row, not cut by other rules; one aggregate pass.
    """
    params = merge_config(config)["RG-008"]
    missing_checks, invalid_checks = schema_checks(params)
    invalid_by_field = dict(invalid_checks)
    typed = fd.with_typed_fields(transactions)
    aggs = []
    for i, (f, miss) in enumerate(missing_checks):
        aggs.append(F.count_if(miss).alias(f"m{i}"))
        aggs.append(F.count_if(invalid_by_field[f]).alias(f"i{i}") if f in invalid_by_field
                    else F.lit(0).cast("bigint").alias(f"i{i}"))
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"m{i}").alias("missing_rows"), F.col(f"i{i}").alias("invalid_rows"))
        for i, (f, _) in enumerate(missing_checks)
    ])
    return typed.agg(*aggs).select(F.inline(rows))


def daily_running_total(transactions: DataFrame) -> DataFrame:
    """Each row's account total for its UTC day, itself included."""
    totals = with_landed_total(transactions)
    return totals.select(
        *ROW_REF, "account_id", F.to_date(F.col("timestamp").cast("timestamp")).alias("day"),
        F.col(fd.TOTAL).alias("daily_accumulated_usd"),
    )


def violation_chain(transactions: DataFrame, config: Mapping | None = None) -> DataFrame:
    """Listed rule ids (after the short-circuit) and rules reached, per row."""
    rules = build_rules(config)
    df = validated(transactions, rules=rules)
    return df.select(*ROW_REF, chain.violated_array(rules).alias("violated_rules"), "rules_evaluated")


def verdict_status(transactions: DataFrame, config: Mapping | None = None) -> DataFrame:
    """The status each row's violations reduce to."""
    return validated(transactions, config).select(*ROW_REF, "validation_status")


SHORT_VERDICT = ("validation_status", "violated_rules", "violation_count", "rules_evaluated")


def validate_with_context(transactions: DataFrame, config: Mapping | None = None,
                          supplied_total: Column | None = None) -> DataFrame:
    """Rows judged one by one: no window, the daily limit sees ``supplied_total``
    or the row's own amount. Needs no shuffle."""
    rules = build_rules(config)
    typed = without_total(fd.with_typed_fields(transactions), supplied_total)
    return with_verdicts(typed, rules).select(*ROW_REF, *SHORT_VERDICT)


def verdict_document(rules: Sequence[Rule], transaction_id: Column, unreadable: Column | None = None) -> Column:
    """The online verdict as one JSON object; nulls written, never omitted.

    Where ``unreadable`` is true the record was never judged: no violations.
    """
    violations = chain.violations_array(rules)
    if unreadable is not None:
        violations = F.when(unreadable, F.array().cast(violations_type())).otherwise(violations)
    doc = F.struct(
        transaction_id.alias("transaction_id"),
        F.col("validation_status").alias("status"),
        F.col("evaluated_at").alias("evaluated_at"),
        violations.alias("violations"),
        F.col("rules_evaluated").alias("rules_evaluated"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def violations_type() -> str:
    return "array<struct<rule_id:string,severity:string,message:string,field:string>>"


def verdict_json(transactions: DataFrame, config: Mapping | None = None) -> DataFrame:
    """Each row's verdict rendered as the online path's JSON document."""
    rules = build_rules(config)
    df = validated(transactions, rules=rules)
    return df.select(*ROW_REF, verdict_document(rules, F.col("transaction_id")).alias("verdict"))
