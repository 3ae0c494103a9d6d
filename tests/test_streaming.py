"""Streaming jobs against their batch forms, restarts included."""

from __future__ import annotations

import json
import os
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F
from ledgercheck.sources.json_messages import corrupt_messages
from ledgercheck.streaming import alerts, batch_table, day_totals, fraud_scores, online

from .conftest import data


def _source(spark, folder, parts):
    """Split the odd messages into ``parts`` files in arrival order."""
    msgs = spark.read.parquet(f"{data('odd')}/json_messages.parquet").orderBy("received_at", "msg_id")
    rows = msgs.collect()
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = f"{folder}/part-{i:03d}"
        spark.createDataFrame(chunk, msgs.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return msgs, paths


def _stage(spark, src_paths, live, upto):
    """Make the first ``upto`` files visible in the watched folder."""
    for p in src_paths[:upto]:
        name = p.rsplit("/", 1)[-1]
        for f in spark.read.parquet(p).inputFiles():
            target = f"{live}/{name}.parquet"
            import os
            import shutil

            if not os.path.exists(target):
                shutil.copy(f.replace("file://", ""), target)


def _verdict_rows(df):
    return {r.msg_id: (r.transaction_id, r.validation_status, r.violated_rules, r.violation_count, r.rules_evaluated)
            for r in df.collect()}


def expected_daily_limit(rows):
    """Per account in arrival order: totals kept for the newest three days."""
    state, out = {}, {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.msg_id)):
        if r.corrupt or r.ts is None:
            continue
        own = r.amount if r.amount is not None and r.amount > 0 else 0.0
        days = state.setdefault(r.account_id, {})
        day = r.ts.date()
        newest = max(days) if days else None
        if newest is not None and day < newest - timedelta(days=2):
            out[r.msg_id] = (own, True)
            continue
        days[day] = days.get(day, 0.0) + own
        out[r.msg_id] = (days[day], False)
        newest = max(days)
        for d in [d for d in days if d < newest - timedelta(days=2)]:
            del days[d]
    return out


def test_stream_daily_limit_keeps_totals(spark, folder):
    msgs, parts = _source(spark, f"{folder}/src", 4)
    import os

    live = f"{folder}/live"
    os.makedirs(live)
    sink, cp = f"{folder}/sink", f"{folder}/cp"
    for visible in (2, 4):  # stop after two files, restart from the checkpoint
        _stage(spark, parts, live, visible)
        stream = online.message_stream(spark, live, max_files_per_trigger=1)
        # Small slices and snapshots, so that busy days are cut and totals pass through both.
        online.run_to_end(lambda: day_totals.keep_daily_limit(stream, sink, cp, slice_rows=8, snapshot_every=2))
    rows = day_totals.verdicts(spark, sink).collect()
    got = {r.msg_id: r for r in rows}
    assert len(rows) == len(got)
    assert len(got) == msgs.count()
    from ledgercheck.operators import fields as fd
    from ledgercheck.sources.json_messages import ingest_json

    typed = fd.with_text_fields(ingest_json(msgs)).select(
        "msg_id", "received_at", "corrupt", "account_id", fd.v("timestamp").alias("ts"), fd.v("amount").alias("amount"))
    want = expected_daily_limit(typed.collect())
    for msg_id, (total, late) in want.items():
        assert got[msg_id].late is late
        assert got[msg_id].daily_accumulated_usd == pytest.approx(total, rel=1e-9, abs=1e-6)
    errors = {r.msg_id for r in typed.where("corrupt").collect()}
    assert {m for m, r in got.items() if r.validation_status == "ERROR"} == errors


def _at(text):
    from datetime import datetime

    return datetime.fromisoformat(text)


def test_closed_alerts_are_emitted_once_and_open_ones_are_current(spark, folder):
    schema = "validation_status string, event_ts timestamp, account_id string, amount double"

    def land(name, rows):
        spark.createDataFrame([("REVIEW", _at(t), a, 1.0) for t, a in rows], schema).coalesce(1).write.mode("append").parquet(f"{folder}/verdicts")

    def alerts():
        counts = online.review_alert_counts(spark.readStream.schema(schema).parquet(f"{folder}/verdicts"))
        online.run_to_end(lambda: online.append_to(counts.where("reviews > 3"), f"{folder}/closed", f"{folder}/cp1"))
        online.run_to_end(lambda: online.upsert_batches(counts, f"{folder}/counts", f"{folder}/cp2", ["window_start", "window_end", "account_id"]))
        closed = spark.read.schema(counts.schema).parquet(f"{folder}/closed")
        current = online.latest_rows(spark, f"{folder}/counts", ["window_start", "window_end", "account_id"]).where("reviews > 3")
        return closed, online.with_open_alerts(closed, current)

    land("first", [("2026-02-09T10:10:00", "a")] * 4 + [("2026-02-09T10:20:00", "b")] * 3)
    closed, everything = alerts()
    assert closed.count() == 0 and everything.count() == 24
    land("later", [("2026-02-12T00:00:00", "c")] * 4)
    closed, everything = alerts()
    assert {(r.account_id, r.reviews) for r in closed.collect()} == {("a", 4)} and closed.count() == 24
    assert everything.groupBy("window_start", "account_id").count().where("count > 1").count() == 0
    assert everything.count() == 48


def test_a_stream_reads_a_table_stored_as_a_folder_or_a_file(spark, folder):
    messages = spark.read.parquet(f"{data('odd')}/json_messages.parquet")
    messages.repartition(3).write.parquet(f"{folder}/json_messages.parquet")
    for path in (f"{folder}/json_messages.parquet", f"{data('odd')}/json_messages.parquet"):
        name = f"{folder}/out-{len(path)}"
        online.run_to_end(lambda: online.append_to(online.message_stream(spark, path), name, f"{name}-cp"))
        assert spark.read.parquet(name).count() == messages.count()


def test_far_future_timestamps_do_not_stop_the_day_totals(spark, folder):
    bodies = [f'{{"account_id": "x", "amount": {k}, "timestamp": "{y}-12-31T10:00:00Z"}}' for k, y in ((5, 2026), (6, 9999), (7, 9999))]
    rows = [(k, _at("2026-02-09T00:00:00"), b, None) for k, b in enumerate(bodies)]
    spark.createDataFrame(rows, online.MESSAGE_SCHEMA).write.parquet(f"{folder}/in")
    online.run_to_end(lambda: day_totals.keep_daily_limit(online.message_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/cp"))
    got = {r.msg_id: (str(r.day), r.daily_accumulated_usd) for r in day_totals.verdicts(spark, f"{folder}/out").select("msg_id", F.col("day").cast("string").alias("day"), "daily_accumulated_usd").collect()}
    assert got == {0: ("2026-12-31", 5.0), 1: ("9999-12-31", 6.0), 2: ("9999-12-31", 13.0)}


def _typed_messages(spark, messages):
    from ledgercheck.operators import fields as fd
    from ledgercheck.sources.json_messages import ingest_json

    rows = fd.with_text_fields(ingest_json(messages)).select(
        "msg_id", "received_at", "corrupt", "account_id", fd.v("timestamp").alias("ts"), fd.v("amount").alias("amount")).collect()
    return sorted(rows, key=lambda r: (r.received_at, r.msg_id))


def _positive(amount):
    return amount if amount is not None and amount > 0 else 0.0


@pytest.mark.parametrize("parts", [1, 5])
def test_cross_channel_totals_count_core_records_landed_by_then(spark, folder, parts):
    messages, paths = _source(spark, f"{folder}/src", parts)
    landed = spark.read.parquet(f"{data('odd')}/transactions.parquet")
    import os

    os.makedirs(live := f"{folder}/live")
    for visible in sorted({1, parts}):  # with a stop and a restart between
        _stage(spark, paths, live, visible)
        stream = online.message_stream(spark, live, max_files_per_trigger=1)
        online.run_to_end(lambda: day_totals.keep_cross_channel_limit(
            stream, lambda: landed, f"{folder}/out", f"{folder}/cp", slice_rows=8, snapshot_every=2))
    rows = day_totals.verdicts(spark, f"{folder}/out").collect()
    got = {r.msg_id: r for r in rows}
    assert len(rows) == len(got) == messages.count()

    core, sums = {}, {}
    for r in landed.where("timestamp is not null").select("account_id", "timestamp", "landed_at", "amount").collect():
        core.setdefault((r.account_id, r.timestamp.date()), []).append((r.landed_at, _positive(r.amount)))
    seen_core = 0
    for m in _typed_messages(spark, messages):
        row, own = got[m.msg_id], _positive(m.amount)
        if m.corrupt:
            assert (row.validation_status, row.account_id, row.day, row.core_usd, row.daily_accumulated_usd, row.stale) == ("ERROR", None, None, None, None, False)
            continue
        key = (m.account_id, m.ts and m.ts.date())
        stale = m.ts is not None and abs((key[1] - m.received_at.date()).days) > 7
        landed_usd = 0.0
        if m.ts is not None and not stale:
            landed_usd = sum(a for t, a in core.get(key, ()) if t <= m.received_at)
            sums[key] = own = sums.get(key, 0.0) + own
            seen_core += landed_usd > 0
        assert row.stale is stale and row.core_usd == pytest.approx(landed_usd, rel=1e-9), m
        assert row.daily_accumulated_usd == pytest.approx(landed_usd + own, rel=1e-9), m
    assert seen_core > 10


@pytest.mark.parametrize("parts", [1, 6])
def test_trailing_alerts_at_any_batch_size_and_after_a_restart(spark, folder, parts):
    schema = "msg_id long, received_at timestamp, account_id string, event_ts timestamp, amount double, validation_status string"
    start, rows = _at("2026-02-02T00:00:00"), []
    for k in range(240):  # made-up reviews: bursts, late ones, ties, a gap of six days
        received = start + timedelta(hours=k // 3 + (150 if k > 150 else 0))
        rows.append((k, received, "ab"[k % 5 == 0], received - timedelta(hours=k * 7 % 60), float(k), "REVIEW" if k % 4 else "APPROVED"))
    size = len(rows) // parts
    for part in range(parts):
        spark.createDataFrame(rows[part * size : (part + 1) * size], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if part in (0, parts - 1):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
            found = alerts.trailing_review_alerts(stream)
            online.run_to_end(lambda: online.append_to(found, f"{folder}/out", f"{folder}/cp"))
    want = set()
    reviews = [r for r in rows if r[5] == "REVIEW"]
    for n, (msg, received, account, at, _, _) in enumerate(reviews):
        held = [r for r in reviews[: n + 1] if r[2] == account and r[1] >= received - timedelta(days=5) and at - timedelta(hours=24) <= r[3] <= at]
        if len(held) > 3:
            want.add((msg, account, len(held), min(r[3] for r in held), at, sum(r[4] for r in held)))
    got = [tuple(r) for r in spark.read.schema(found.schema).parquet(f"{folder}/out").collect()]
    assert len(want) > 20 and len(got) == len(want)
    assert {(*r[:3], *(t.isoformat() for t in r[3:5]), r[5]) for r in got} == {(*r[:3], *(t.isoformat() for t in r[3:5]), r[5]) for r in want}


def test_readers_of_a_batch_table_start_from_its_newest_snapshot(spark, folder):
    assert batch_table.current_rows(spark, folder, ["k"]) is None
    for n in range(8):
        batch_table.write_changes(spark.createDataFrame([(n % 3, n)], "k int, v int"), f"{folder}/t", n, ["k"], every=3)
    rows = batch_table.current_rows(spark, f"{folder}/t", ["k"])
    assert sorted(map(tuple, rows.collect())) == [(0, 6), (1, 7), (2, 5)]
    assert {f.split("/")[-2] for f in rows.inputFiles()} == {"upto=5", "batch_id=6", "batch_id=7"}
    assert sorted(map(tuple, batch_table.current_rows(spark, f"{folder}/t", ["k"], before=3).collect())) == [(0, 0), (1, 1), (2, 2)]


def _auc(rows):
    """Share of (fraud, other) pairs in the right order, ties counting half."""
    frauds, others = ([s for s, flag in rows if flag is f] for f in (True, False))
    return sum((a > b) + (a == b) / 2 for a in frauds for b in others) / (len(frauds) * len(others))


def test_fraud_scores_use_the_newest_model_and_survive_a_restart(spark, folder):
    tx = spark.read.parquet(f"{data('odd')}/transactions.parquet")
    first = tx.agg(F.min("landed_at").alias("t")).first().t.replace(tzinfo=timezone.utc)
    fraud_scores.train_models(tx, [first, *fraud_scores.TRAINING_TIMES], f"{folder}/models")  # nothing had landed before the first
    models = fraud_scores.trained_models(spark, f"{folder}/models")
    assert [t for t, _ in models] == list(fraud_scores.TRAINING_TIMES)
    messages, paths = _source(spark, folder, 3)
    live = f"{folder}/live"
    os.makedirs(live)
    for visible in (1, 3):
        _stage(spark, paths, live, visible)
        scored = fraud_scores.scored_messages(online.message_stream(spark, live), models)
        online.run_to_end(lambda: online.append_to(scored, f"{folder}/scores", f"{folder}/cp"))
    scores = {r.msg_id: r for r in spark.read.parquet(f"{folder}/scores").collect()}
    assert spark.read.parquet(f"{folder}/scores").count() == len(scores) == messages.count()
    typed = _typed_messages(spark, messages)
    for m in typed:
        due = [t for t in fraud_scores.TRAINING_TIMES if t <= m.received_at.replace(tzinfo=timezone.utc)]
        row = scores[m.msg_id]
        assert row.model_at == (due[-1].replace(tzinfo=None) if due else None)
        assert (row.fraud_score is None) == (m.corrupt or not due) and 0 <= (row.fraud_score or 0) <= 1
    flipped = messages.withColumn("body", F.regexp_replace("body", '"is_flagged": ?(true|false)', '"is_flagged": "?"'))
    assert flipped.exceptAll(messages).count() > 0
    assert {r.msg_id: r for r in fraud_scores.scored_messages(flipped, models).collect()} == scores
