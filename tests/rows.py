"""Building small made-up transaction tables for tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgercheck.operators import fields as fd
from ledgercheck.operators.rules import RULE_IDS, build_rules, rule_by_id
from ledgercheck.plans import validation as val

# A made-up transaction that passes every rule.
BASE = {
    "transaction_id": "0b7d1c52-93ae-4f08-8c1d-5a6e21f0d9b4",
    "account_id": "acc-000004711",
    "amount": "184.25",
    "currency": "CAD",
    "transaction_type": "DEPOSIT",
    "timestamp": "2026-02-10T11:05:00Z",
    "country_code": "PT",
    "merchant_category": "bookshop",
    "account_age_days": "912",
    "daily_tx_count": "2",
    "is_flagged": "false",
    "balance_before": "7300.5",
}

RAW_SCHEMA = "case_id int, " + ", ".join(f"`{f}` string" for f in fd.FIELDS) + ", total double"


def raw_frame(spark, cases):
    """cases: list of (overrides, supplied total); overrides replace BASE fields."""
    rows = []
    for i, (overrides, total) in enumerate(cases):
        rec = {**BASE, **overrides}
        rows.append((i, *[rec.get(f) for f in fd.FIELDS], total))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def judge(spark, cases, config=None, rules=None):
    """Verdicts and per-rule results (judged alone) for raw made-up records."""
    df = raw_frame(spark, cases)
    typed = val.without_total(fd.with_text_fields(df), F.col("total"))
    chain_rules = rules if rules is not None else build_rules(config)
    out = val.with_verdicts(typed, chain_rules, "2025-01-10T00:00:00Z")
    alone = {}
    for r in RULE_IDS:
        spec = rule_by_id(r, config)
        alone[r] = F.struct(F.coalesce(spec.condition, F.lit(False)).alias("fires"),
                            F.when(spec.condition, spec.field).alias("field"),
                            F.when(spec.condition, spec.message).alias("message"))
    rows = out.select("case_id", "validation_status", "violated_rules", "violation_count", "rules_evaluated",
                      "violations_json", F.struct(*[alone[r].alias(r) for r in RULE_IDS]).alias("alone")).collect()
    return {r.case_id: r for r in sorted(rows, key=lambda r: r.case_id)}
