"""Late and repeated records, and fitted limits, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgercheck.plans import incremental, limits, monitoring
from ledgercheck.plans import validation as val

from .conftest import data

AFTER, UPTO = "2026-02-16T00:00:00Z", "2026-02-23T00:00:00Z"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tx(spark, request):
    return spark.read.parquet(f"{data(request.param)}/transactions.parquet")


def verdicts(df):
    """(file, line) -> (day total, status) of each copy, by total."""
    found = defaultdict(list)
    for r in val.validated(df).select("source_file", "line_no", F.col("_v_total").alias("total"), "validation_status").collect():
        found[r.source_file, r.line_no].append((round(r.total or 0.0, 4), r.validation_status))
    return {k: sorted(v) for k, v in found.items()}


def latest(tx):
    """The current record of each transaction."""
    current = {}
    for r in tx.collect():
        key = (r.transaction_id or "").strip() or (r.source_file, r.line_no)
        if key not in current or (r.landed_at, r.source_file, r.line_no) > (current[key].landed_at, current[key].source_file, current[key].line_no):
            current[key] = r
    return list(current.values())


def test_repeats_that_cause_rejections(spark, tx):
    single, counted = verdicts(spark.createDataFrame(latest(tx), tx.schema)), verdicts(tx)
    want = {k: (v[0][0], max(counted[k])[0], v[0][1]) for k, v in single.items()
            if v[0][1] != "REJECTED" and any(s == "REJECTED" for _, s in counted[k])}
    rows = monitoring.repeat_caused_rejections(tx).collect()
    assert {(r.source_file, r.line_no): (round(r.single_total_usd, 4), round(r.counted_total_usd, 4), r.single_status) for r in rows} == want
    assert len(rows) == len(want) and all(r.single_total_usd <= 50000 < r.counted_total_usd for r in rows)


def test_late_records_revise_stored_verdicts(spark, tx, folder):
    old = tx.where(F.col("landed_at") <= F.lit(AFTER).cast("timestamp"))
    both = tx.where(F.col("landed_at") <= F.lit(UPTO).cast("timestamp"))
    incremental.verdicts_by_copy(old).write.parquet(f"{folder}/0")
    stored = spark.read.parquet(f"{folder}/0")
    revised = incremental.late_revisions(tx, stored, AFTER, UPTO)
    before, now, want = verdicts(old), verdicts(both), []
    for key, copies in before.items():
        want += [(*key, *a, *b) for a, b in zip(copies, now[key]) if a[0] < b[0]]
    got = [(r.source_file, r.line_no, round(r.old_total_usd, 4), r.old_status, round(r.new_total_usd, 4), r.new_status) for r in revised.collect()]
    assert sorted(got) == sorted(want)
    assert all(a == b or b == "REJECTED" for *_, a, _, b in got)
    incremental.with_revisions(stored, revised).write.parquet(f"{folder}/1")
    once = spark.read.parquet(f"{folder}/1")
    twice = incremental.with_revisions(once, incremental.late_revisions(tx, once, AFTER, UPTO))
    assert once.count() == stored.count() and once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    assert once.exceptAll(stored).count() == len(want)


def test_limits_per_segment(tx):
    totals, ages = defaultdict(float), defaultdict(list)
    for r in tx.where("timestamp is not null").select("account_id", F.to_date("timestamp").alias("day"), "amount", "account_age_days").collect():
        totals[r.account_id, r.day] += r.amount if r.amount and r.amount > 0 else 0.0
        ages[r.account_id, r.day] += [] if r.account_age_days is None else [r.account_age_days]
    segments = defaultdict(list)
    for key, total in totals.items():
        age = max(ages[key], default=-1)
        segments["unknown" if not (key[0] or "").strip() or age < 0 else "new" if age < 30 else "established"].append(total)
    found = limits.segment_limits(tx)
    got = {r.segment: (r.account_days, r.limit_usd) for r in found.collect()}
    assert set(got) == set(segments)
    for name, values in segments.items():
        assert got[name] == (len(values), pytest.approx(sorted(values)[math.ceil(len(values) * 99 / 100) - 1], abs=0.011))
    rejected = val.validated(tx.where("timestamp is not null")).where("validation_status = 'REJECTED'")
    effects = limits.limit_effects(tx, found).collect()
    assert sum(r.rejected_now for r in effects) == rejected.count()
    assert sum(r.frauds_now for r in effects) == rejected.where("is_flagged").count()


def test_a_fitted_limit_replaces_the_fixed_one(spark, tx):
    fixed = limits.segment_limits(tx).withColumn("limit_usd", F.lit(50000.0))
    assert all(r.rejected_now == r.rejected_new and r.frauds_now == r.frauds_new for r in limits.limit_effects(tx, fixed).collect())
    none = fixed.withColumn("limit_usd", F.lit(-1.0))
    assert sum(r.rejected_new for r in limits.limit_effects(tx, none).collect()) == tx.where("timestamp is not null").count()


@pytest.mark.parametrize("limit, slice_rows", [(50000.0, limits.SLICE_ROWS), (2000.0, 16)])
def test_escapes_from_the_daily_limit(spark, tx, limit, slice_rows):
    records = latest(tx)
    judged, owners = verdicts(spark.createDataFrame(records, tx.schema)), defaultdict(list)
    for r in records:
        if r.timestamp:
            usd = r.amount if r.amount and r.amount > 0 else 0.0
            owners[r.account_id and r.account_id.strip().upper()].append((r.timestamp, r.landed_at, r.source_file, r.line_no, usd))
    want = {}
    for moves in owners.values():
        moves.sort()
        for k, (at, _, file, line, _) in enumerate(moves):
            total, status = judged[file, line][0]
            recent = [m for m in moves[: k + 1] if m[0] > at - timedelta(hours=24)]
            of_day, in_24h = sum(m[4] for m in recent if m[0].date() == at.date()), sum(m[4] for m in recent)
            if status != "REJECTED" and round(in_24h, 2) > limit:
                want[file, line] = (total, of_day, in_24h, "spelling" if round(of_day, 2) > limit else "midnight")
    rows = limits.daily_limit_escapes(tx, limit, slice_rows).collect()
    got = {(r.source_file, r.line_no): (r.day_total_usd, r.owner_day_usd, r.owner_24h_usd, r.cause) for r in rows}
    assert len(rows) == len(got) and set(got) == set(want) and (want or limit == 50000.0)
    for key, (*sums, cause) in want.items():
        assert got[key][3] == cause and got[key][:3] == pytest.approx(sums, abs=0.001)
        assert got[key][0] <= got[key][1] + 0.001 and got[key][1] <= got[key][2]
