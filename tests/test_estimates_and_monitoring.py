"""Approximate profiles within their bounds, configurations side by side, daily checks."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercheck.plans import approx, configurations, effectiveness, monitoring
from ledgercheck.plans import validation as val

from .conftest import data


@pytest.fixture(scope="module")
def tx(spark):
    return spark.read.parquet(f"{data('odd')}/transactions.parquet")


def _rank_error(values, found, share):
    """How far, in ranks, ``found`` lies from the quantile."""
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    return max(0, low - share * len(values), share * len(values) - high)


def test_approximate_quantiles_keep_their_rank_error(tx):
    rows = [(r.transaction_type, r.amount) for r in tx.select("transaction_type", "amount").collect() if r.amount is not None and r.amount == r.amount]
    amounts = np.sort([a for _, a in rows])
    r = approx.amount_quantiles_approx(tx).first()
    assert r.n == len(amounts)
    for share, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert _rank_error(amounts, found, share) <= len(amounts) / approx.ACCURACY + 1
    for box in approx.amount_box_by_type_approx(tx).collect():
        of_type = np.sort([a for t, a in rows if t == box.transaction_type])
        for share, found in ((0.25, box.q1), (0.5, box.median), (0.75, box.q3)):
            assert _rank_error(of_type, found, share) <= len(of_type) / approx.ACCURACY + 1


def test_approximate_accounts_per_day(tx):
    exact = {r.day: r.n for r in tx.where("timestamp is not null").groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("account_id").alias("n")).collect()}
    got = {r.day: r.active_accounts for r in approx.account_count_approx(tx).collect()}
    assert {d for d, n in exact.items() if n} == set(got)
    assert all(abs(n - exact[d]) <= max(1, 5 * approx.DISTINCT_RSD * exact[d]) for d, n in got.items())


def test_configurations_agree_with_their_verdicts(spark, tx):
    settings = spark.read.parquet(f"{data('odd')}/rule_settings.parquet")
    tx = tx.dropDuplicates(["source_file", "line_no"])  # copies of a record may get different verdicts
    counts, moves, default = defaultdict(Counter), Counter(), {}
    rows = configurations.validate_configured(tx, settings).groupBy("config_name", "source_file", "line_no", "validation_status").count().collect()
    for r in rows:
        counts[r.config_name][r.validation_status] += r["count"]
        if r.config_name == "default":
            default[r.source_file, r.line_no] = r.validation_status
    for r in rows:
        before = default[r.source_file, r.line_no]
        if before != r.validation_status:
            moves[r.config_name, before, r.validation_status] += r["count"]
    compared = {r.config_name: (r.approved, r.review, r.rejected) for r in configurations.config_comparison(tx, settings).collect()}
    assert compared == {c: (n["APPROVED"], n["REVIEW"], n["REJECTED"]) for c, n in counts.items()}
    assert {tuple(r)[:3]: r.rows for r in configurations.config_verdict_diff(tx, settings).collect()} == moves


def test_daily_precision_adds_up(tx):
    results = val.validate_batch(tx)
    days = monitoring.rule_precision_by_day(results).collect()
    strict = effectiveness.detection_metrics(results.where("timestamp is not null")).where("definition = 'strict'").first()
    assert [sum(d[c] for d in days) for c in ("tp", "fp", "fn", "tn")] == [strict[c] for c in ("tp", "fp", "fn", "tn")]
    assert all(d.precision == (d.tp / (d.tp + d.fp) if d.tp + d.fp else 0.0) for d in days)


def test_supplied_counts_match_a_plain_count(tx):
    landed, supplied, rows = defaultdict(set), defaultdict(list), Counter()
    cells = tx.where("timestamp is not null").select(
        "account_id", F.to_date("timestamp").alias("day"), "transaction_id", "source_file", "line_no", "daily_tx_count").collect()
    for r in cells:
        key = (r.account_id, r.day)
        landed[key].add((r.transaction_id or "").strip() or (r.source_file, r.line_no))
        supplied[key] += [r.daily_tx_count] if (r.daily_tx_count or 0) > 0 or r.daily_tx_count == 0 else []
    want = {}
    for key, found in landed.items():
        high = max(supplied[key], default=None)
        want[key] = (len(found), min(supplied[key], default=None), high, None if high is None else high - len(found), ((high or 0) > 20) != (len(found) > 20))
    checked = monitoring.supplied_count_check(tx)
    assert {(r.account_id, r.day): tuple(r)[2:] for r in checked.collect()} == want
    for r in cells:
        rows[r.source_file, want[r.account_id, r.day][4]] += 1
    for r in monitoring.doubtful_rows_by_file(tx, checked).collect():
        assert (r.rows, r.doubtful_rows) == (rows[r.source_file, True] + rows[r.source_file, False], rows[r.source_file, True])
