"""The sliced daily running total against a sequential computation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledgercheck.operators.running_total import with_daily_running_total
from ledgercheck.plans import validation as val

from .conftest import data


def sequential(rows):
    """Running totals by walking rows in (account, day, ts, seq) order."""
    out, totals = {}, {}
    for r in sorted((r for r in rows if r["ts"] is not None),
                    key=lambda r: (r["acct"] is None, r["acct"] or "", r["ts"].date(), r["ts"], r["seq"])):
        key = (r["acct"], r["ts"].date())
        own = r["amt"] if r["amt"] is not None and r["amt"] == r["amt"] and r["amt"] > 0 else 0.0
        totals[key] = totals.get(key, 0.0) + own
        out[r["seq"]] = totals[key]
    for r in rows:
        if r["ts"] is None:
            out[r["seq"]] = r["amt"] if r["amt"] is not None and r["amt"] == r["amt"] and r["amt"] > 0 else 0.0
    return out


def made_up_rows(n=3000, seed=3):
    rng = random.Random(seed)
    start = datetime(2026, 2, 2, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        acct = rng.choice(["hot"] * 6 + ["a", "b", " b", "B", "", None])
        if rng.random() < 0.2:
            ts = start + timedelta(hours=rng.randrange(0, 72))  # many exact ties on the hour
        else:
            ts = start + timedelta(seconds=rng.randrange(0, 3 * 86400))
        if rng.random() < 0.02:
            ts = None
        amt = rng.choice([rng.uniform(-50, 5000), None, float("nan"), 0.0, 30000.0])
        rows.append({"seq": i, "acct": acct, "ts": ts, "amt": amt})
    return rows


def test_matches_sequential_with_small_slices(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(r["seq"], r["acct"], r["ts"], r["amt"]) for r in rows],
                               "seq bigint, acct string, ts timestamp, amt double")
    want = sequential(rows)
    for slice_rows in (8, 100, 1_000_000):  # the first two force busy groups apart
        got = with_daily_running_total(df.repartition(5), "acct", "ts", "amt", ["seq"],
                                       slice_rows=slice_rows).collect()
        assert len(got) == len(rows)
        for r in got:
            assert abs(r.daily_accumulated_usd - want[r.seq]) < 1e-6 * max(1.0, want[r.seq]), (slice_rows, r)


def test_only_busy_groups_are_cut_and_evenly(spark):
    start = datetime(2026, 2, 2, tzinfo=timezone.utc)
    rows = [(k, "hot" if k % 4 else f"a{k % 400}", start, 1.0) for k in range(8000)]  # all at one instant
    df = spark.createDataFrame(rows, "seq bigint, acct string, ts timestamp, amt double")
    totals = with_daily_running_total(df, "acct", "ts", "amt", ["seq"], slice_rows=400)
    got = sorted((r.acct, r.seq, r.daily_accumulated_usd) for r in totals.collect())
    seen = {}
    for acct, _, total in got:
        seen[acct] = seen.get(acct, 0) + 1
        assert total == seen[acct]
    # Windows run by account, day and slice: no partition key holds more than a fraction of the hot account.
    tasks = totals.withColumn("task", F.spark_partition_id()).where("acct = 'hot'").groupBy("task").count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 4000


def test_equal_timestamps_keep_input_order(spark):
    ts = datetime(2025, 1, 10, 12, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(2, "acc", ts, 30000.0), (1, "acc", ts, 30000.0)],
                               "seq bigint, acct string, ts timestamp, amt double")
    got = {r.seq: r.daily_accumulated_usd for r in with_daily_running_total(df, "acct", "ts", "amt", ["seq"]).collect()}
    assert got == {1: 30000.0, 2: 60000.0}


def test_totals_survive_repartitioning(spark):
    tx = spark.read.parquet(f"{data('odd')}/transactions.parquet")
    key = ["source_file", "line_no", "transaction_id", "account_id", "day", "daily_accumulated_usd"]
    a = sorted((tuple(r[:-1]), r[-1]) for r in val.daily_running_total(tx).select(*key).collect())
    b = sorted((tuple(r[:-1]), r[-1]) for r in
               val.daily_running_total(tx.repartition(13, F.rand(1))).select(*key).collect())
    assert [k for k, _ in a] == [k for k, _ in b]
    assert all(abs(x - y) <= 1e-9 * max(1.0, abs(x)) for (_, x), (_, y) in zip(a, b))


def test_totals_never_decrease_within_a_day(spark):
    tx = spark.read.parquet(f"{data('odd')}/transactions.parquet")
    rows = val.daily_running_total(tx.where(F.col("timestamp").isNotNull())).join(
        tx.select("source_file", "line_no", "timestamp", "landed_at").dropDuplicates(["source_file", "line_no"]),
        ["source_file", "line_no"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.account_id, r.day), []).append(
            ((r.timestamp, r.landed_at, r.source_file, r.line_no), r.daily_accumulated_usd))
    for items in groups.values():
        totals = [t for _, t in sorted(items, key=lambda x: x[0])]
        assert all(b >= a for a, b in zip(totals, totals[1:]))
