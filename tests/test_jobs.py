"""Whole jobs: invariants, written outputs, configurations and increments."""

from __future__ import annotations

import re

import json

import pytest
from pyspark.sql import functions as F

from ledgercheck.operators.rules import CRITICA, RULE_META
from ledgercheck.plans import configurations, effectiveness, incremental, profiling, reports
from ledgercheck.plans import validation as val
from ledgercheck.sources import results

from .conftest import data


@pytest.fixture(scope="module")
def odd_tx(spark):
    return spark.read.parquet(f"{data('odd')}/transactions.parquet")


def test_batch_invariants(spark, odd_tx):
    out = val.validate_batch(odd_tx, evaluated_at="2026-03-01T00:00:00Z").collect()
    assert len(out) == odd_tx.count()
    for r in out:
        listed = r.violated_rules.split("|") if r.violated_rules else []
        critical = [x for x in listed if RULE_META[x][0] == CRITICA]
        assert len(critical) <= 1 and (not critical or listed[-1] == critical[0])
        assert r.rules_evaluated == (int(critical[0][-1]) if critical else 8)
        assert (r.validation_status == "APPROVED") == (not listed)
        assert [v["rule_id"] for v in json.loads(r.violations_json)] == listed
        if listed and all(x in ("RG-005", "RG-007") for x in listed):
            assert r.validation_status == "REVIEW"
        assert r.evaluated_at == "2026-03-01T00:00:00Z"


def test_results_csv_round_trip(spark, odd_tx, folder):
    out = val.validate_batch(odd_tx, evaluated_at="2026-03-01T00:00:00Z")
    results.write_csv(out, f"{folder}/csv")
    back = results.load_results(spark, f"{folder}/csv")
    assert spark.table(results.RESULTS_VIEW).count() == back.count()
    assert back.columns == out.columns and back.dtypes == out.dtypes

    def canon(rows):
        keyed = []
        for r in rows:
            d = r.asDict()
            d = {k: (None if v == "" else v) for k, v in d.items()}
            d = {k: ("nan" if isinstance(v, float) and v != v else v) for k, v in d.items()}
            keyed.append(tuple(sorted(d.items(), key=lambda kv: kv[0])))
        return sorted(keyed, key=repr)

    assert canon(back.collect()) == canon(out.collect())


def test_run_batch_writes_and_logs(spark, odd_tx, folder, caplog):
    caplog.set_level("INFO", logger="ledgercheck")
    written = val.run_batch(spark, odd_tx, f"{folder}/results")
    assert written.count() == odd_tx.count()
    assert any("batch summary" in m for m in caplog.messages)


def test_summary_law(spark, odd_tx):
    s = reports.batch_summary(val.validate_batch(odd_tx)).first()
    assert s.approved + s.review + s.rejected + s.error == s.total_rows


def test_configured_refuses_and_switches_off(spark, odd_tx):
    settings = spark.read.parquet(f"{data('odd')}/rule_settings.parquet")
    out = configurations.validate_configured(odd_tx, settings)
    names = {r.config_name for r in out.select("config_name").distinct().collect()}
    assert "night_wrap" not in names and "default" in names
    off = out.where("config_name = 'all_off'").groupBy("validation_status", "rules_evaluated").count().collect()
    assert [(r.validation_status, r.rules_evaluated) for r in off] == [("APPROVED", 0)]
    default = out.where("config_name = 'default'").select(
        "source_file", "line_no", "validation_status", "violated_rules", "rules_evaluated").collect()
    batch = val.validate_batch(odd_tx).select(
        "source_file", "line_no", "validation_status", "violated_rules", "rules_evaluated").collect()
    assert sorted(map(tuple, default)) == sorted(map(tuple, batch))
    no_geo = out.where("config_name = 'no_geo'").agg(F.max("rules_evaluated")).first()[0]
    assert no_geo == 7


def test_threshold_sweep_is_monotone(spark, odd_tx):
    rows = configurations.rule_threshold_sweep(odd_tx).orderBy("daily_limit_usd").collect()
    assert [r.daily_limit_usd for r in rows] == list(configurations.THRESHOLD_SWEEP)
    assert all(b.rg_002 <= a.rg_002 for a, b in zip(rows, rows[1:]))


def test_detection_metrics_without_positives(spark):
    df = spark.createDataFrame([("APPROVED", True), ("APPROVED", False)], "validation_status string, is_flagged boolean")
    rows = {r.definition: r for r in effectiveness.detection_metrics(df).collect()}
    assert (rows["strict"].precision, rows["strict"].recall, rows["strict"].f1) == (0.0, 0.0, 0.0)


def test_review_alert_boundary(spark):
    from datetime import datetime, timedelta, timezone

    anchor = datetime(2026, 2, 10, 12, tzinfo=timezone.utc)
    rows = [("a", anchor - timedelta(hours=h), "REVIEW", 10.0) for h in (0, 1, 2)]
    base = spark.createDataFrame(rows, "account_id string, timestamp timestamp, validation_status string, amount double")
    assert reports.review_alerts(base).count() == 0
    edge = base.union(spark.createDataFrame([("a", anchor - timedelta(hours=24), "REVIEW", 1.0)], base.schema))
    assert [r.review_tx_24h for r in reports.review_alerts(edge).collect()] == [4]


def test_country_ties_are_kept(spark):
    df = spark.createDataFrame([("VE", "RG-005"), ("VE", "RG-002"), ("VE", "RG-005|RG-002")],
                               "country_code string, violated_rules string")
    got = {(r.most_frequent_rule, r.violations) for r in reports.top_rule_by_country(df).collect()}
    assert got == {("RG-005", 2), ("RG-002", 2)}


def test_incremental_resumes_and_reruns(spark, odd_tx, folder):
    job = incremental.IncrementalValidator(f"{folder}/results", f"{folder}/ranges", start="2026-02-10T00:00:00Z")
    cols = ["source_file", "line_no", "validation_status", "violated_rules", "rules_evaluated"]
    first = job.run(spark, odd_tx, upto="2026-02-16T00:00:00Z").count()
    assert job.last_completed(spark).isoformat().startswith("2026-02-16")
    second = sorted(map(tuple, job.run(spark, odd_tx, upto="2026-02-23T00:00:00Z").select(*cols).collect()))
    again = job.run(spark, odd_tx, upto="2026-02-23T00:00:00Z", after="2026-02-16T00:00:00Z").count()
    table = spark.read.parquet(f"{folder}/results")
    assert table.count() == first + again and len(second) == again
    lo, hi = "2026-02-16T00:00:00Z", "2026-02-23T00:00:00Z"
    full = val.validated(odd_tx.where(F.col("landed_at") <= F.lit(hi).cast("timestamp"))).where(
        F.col("landed_at") > F.lit(lo).cast("timestamp"))
    assert sorted(map(tuple, full.select(*cols).collect())) == second


def test_upsert_is_idempotent(spark, odd_tx, folder):
    def canon(df):
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                      key=repr)

    first = incremental.upsert_latest(spark, folder, odd_tx)
    second = incremental.upsert_latest(spark, folder, odd_tx)
    assert canon(first) == canon(second)
    ids = first.select("transaction_id").distinct().count()
    assert ids == first.count()


def test_review_bursts_against_brute_force(spark):
    import random
    from datetime import datetime, timedelta, timezone

    rng = random.Random(9)
    base = datetime(2026, 2, 2, tzinfo=timezone.utc)
    rows = []
    for _ in range(600):
        acct = rng.choice(["a", "b", None, "c "])
        kind = rng.random()
        if kind < 0.3:
            ts = base + timedelta(hours=rng.randrange(0, 96))  # exactly on the hour
        elif kind < 0.5 and rows:
            ts = rows[rng.randrange(len(rows))][1] + timedelta(hours=24)  # exactly 24 hours later
        else:
            ts = base + timedelta(seconds=rng.randrange(0, 96 * 3600))
        rows.append((acct, ts, rng.choice(["REVIEW", "REVIEW", "REJECTED"])))
    df = spark.createDataFrame(rows, "account_id string, timestamp timestamp, validation_status string")
    reviews = [(a, t) for a, t, s in rows if s == "REVIEW"]
    want = {}
    for a in {a for a, _ in reviews}:
        times = sorted(t for x, t in reviews if x == a)
        counts = [(sum(1 for u in times if t - timedelta(hours=24) <= u <= t), t) for t in times]
        best = max(c for c, _ in counts)
        if best > 3:
            want[a] = (best, min(t for c, t in counts if c == best), len(times))
    got = {r.account_id: (r.max_reviews_24h, r.window_end.replace(tzinfo=timezone.utc), r.review_tx)
           for r in reports.review_bursts_any_window(df).collect()}
    assert got == want


def test_pivot_agrees_with_long_form(spark, odd_tx, folder):
    res = val.validate_batch(odd_tx)
    long = {(r.transaction_type, r.merchant_category): r.rejection_rate_pct
            for r in reports.rejection_rate_long(res).collect()}
    # Categories that differ in case alone, such as Grocery and grocery, must still fit one table.
    reports.rejection_rate_pivot(res).write.parquet(f"{folder}/pivot")
    by_name = {}
    for (kind, category), rate in long.items():
        by_name.setdefault((kind, category.lower()), []).append(rate)
    found = {}
    for row in spark.read.parquet(f"{folder}/pivot").collect():
        rates = row.asDict()
        kind = rates.pop("transaction_type")
        for name, rate in rates.items():
            if rate is not None:
                found.setdefault((kind, re.sub(r" \(\d+\)$", "", name).lower()), []).append(rate)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in by_name.items()}



def test_verdict_documents_match_the_batch(spark, odd_tx):
    from collections import Counter

    docs = Counter()
    for r in val.verdict_json(odd_tx).collect():
        doc = json.loads(r.verdict)
        assert set(doc) == {"transaction_id", "status", "evaluated_at", "violations", "rules_evaluated"}
        assert all(set(v) == {"rule_id", "severity", "message", "field"} for v in doc["violations"])
        docs[(r.source_file, r.line_no, doc["transaction_id"], doc["status"], doc["rules_evaluated"],
              "|".join(v["rule_id"] for v in doc["violations"]))] += 1
    # Identical repeated rows get different day totals, so compare as multisets.
    batch = Counter((b.source_file, b.line_no, b.transaction_id, b.validation_status, b.rules_evaluated,
                     b.violated_rules) for b in val.validate_batch(odd_tx).collect())
    assert docs == batch


def test_pivot_refuses_more_categories_than_columns_allow(odd_tx):
    results = val.validate_batch(odd_tx)
    with pytest.raises(ValueError, match="rejection_rate_long"):
        reports.rejection_rate_pivot(results, max_categories=3)


def test_column_quality_counts_each_column_by_itself(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, 1), ("A", float("nan"), 1), (None, None, 1), ("a", 1.0, None), ("", -0.0, 2), ("a ", 0.0, 2)],
        "name string, amount double, age bigint")
    report = profiling.column_quality(rows)
    assert [tuple(r) for r in report.collect()] == [
        ("name", "string", 1, 16.67, 4), ("amount", "double", 2, 33.33, 2), ("age", "bigint", 1, 16.67, 2)]
    # An Expand would give every task the distinct values of all columns together.
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in profiling.column_quality(rows.limit(0)).collect()] == [
        ("name", "string", 0, None, 0), ("amount", "double", 0, None, 0), ("age", "bigint", 0, None, 0)]


def test_pivot_plan_does_not_repeat_long_names(spark):
    category = "market " * 100
    results = spark.createDataFrame(
        [("PAYMENT", category, "REJECTED"), ("PAYMENT", category, "APPROVED"), ("PAYMENT", None, "REVIEW"), (None, "fuel", "REJECTED")],
        "transaction_type string, merchant_category string, validation_status string")
    table = reports.rejection_rate_pivot(results)
    assert table.columns == ["transaction_type", "(sin categoria)", "fuel", category]
    assert [tuple(r) for r in table.collect()] == [("PAYMENT", 0.0, None, 50.0), (None, None, 100.0, None)]
    chosen = reports.rejection_rate_pivot(results, ["fuel", "travel"])
    assert [r.asDict() for r in chosen.collect()] == [
        {"transaction_type": "PAYMENT", "fuel": None, "travel": None}, {"transaction_type": None, "fuel": 100.0, "travel": None}]
    # The driver keeps a description of every plan, which lists all columns of each step.
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    assert table._jdf.queryExecution().explainString(mode).count(category) <= 2
