"""Physical plan checks: pruning, pushdown, shuffles and the JVM-only path."""

from __future__ import annotations

from ledgercheck import jobs
from ledgercheck.plans import validation as val

from .conftest import data


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plan_stays_in_the_jvm_with_one_row_shuffle(spark):
    tx = spark.read.parquet(f"{data('sf0.001')}/transactions.parquet")
    text = plan(val.validate_batch(tx))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # Whole rows are read and shuffled once, by (account, day, slice). The other
    # reads take the columns that find busy groups and sum up their slices.
    reads = [line for line in text.split("\n") if "ReadSchema" in line]
    assert sum("memo" in line for line in reads) == 1
    assert text.count("Exchange hashpartitioning") <= 5


def test_single_rule_reads_only_its_columns(spark):
    text = plan(jobs.rule_currency(spark, data("sf0.001")))
    read = text[text.index("ReadSchema"):].split("\n")[0] if "ReadSchema" in text else ""
    for col in ("memo", "merchant_category", "balance_before", "amount"):
        assert col not in read
    assert "Exchange" not in text


def test_time_filters_reach_the_scan(spark):
    text = plan(jobs.hourly_volume(spark, data("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp)]" in text


def test_context_validation_needs_no_shuffle(spark):
    text = plan(jobs.validate_with_context(spark, data("sf0.001")))
    assert "Exchange" not in text


def test_reports_write_nothing_and_read_only_what_they_need(spark, tmp_path):
    spark.conf.set("spark.ledgercheck.output.dir", str(tmp_path))
    try:
        for report in (jobs.top_rejected_accounts, jobs.rule_violation_counts, jobs.account_risk_profile, jobs.fraud_rate_by_status):
            scans = [line for line in plan(report(spark, data("sf0.001"))).split("\n") if "FileScan" in line]
            assert scans and not any("memo" in line for line in scans), report.__name__
        assert not list(tmp_path.iterdir())
    finally:
        spark.conf.unset("spark.ledgercheck.output.dir")


def test_json_bodies_are_parsed_once_for_all_fields(spark):
    assert plan(jobs.validate_json_messages(spark, data("sf0.001"))).count("from_json") <= 4
