"""Partner lines and online bodies at the edges of their formats."""

from __future__ import annotations

import datetime as dt

from ledgercheck.functions.parse import parse_double, parse_long
from ledgercheck.sources.json_messages import ingest_json

LONG = 100_000
SCHEMA = "msg_id long, received_at timestamp, body string, daily_accumulated_usd double"


def _messages(spark, bodies):
    at = dt.datetime(2026, 2, 9)
    return spark.createDataFrame([(k, at, b, None) for k, b in enumerate(bodies)], SCHEMA)


def test_only_one_whole_json_object_is_accepted(spark):
    good = ["{}", ' {"amount": 1}\n', '{"amount": NaN}', '{"memo": "Infinity ]}"}', '{"amount": {"a": [1]}}']
    bad = ["{'amount':1}", '{"amount":1}]', '{"amount":1}],[3', '{"amount":1}},{"b":2', '{"amount":Infinity}', '{"amount":-INF}', '{"amount":1', "[1]",
           '{"amount":1} {"amount":2}', '{"amount":01}', "", "null", "7"]
    got = {r.msg_id: r.corrupt for r in ingest_json(_messages(spark, good + bad)).collect()}
    assert [got[k] for k in range(len(good + bad))] == [False] * len(good) + [True] * len(bad)


def test_numbers_stay_as_written(spark):
    numbers = ["150.50", "1e3", "-0.0", "12345678901234567890.123456789012345678901", "7E-2", "0"]
    bodies = [f'{{"merchant_category": "a: 1, \\"2\\"", "device": {{"n": 1.50}}, "amount": {n}, "balance_before":{n}}}' for n in numbers]
    rows = sorted(ingest_json(_messages(spark, bodies)).collect(), key=lambda r: r.msg_id)
    assert [(r.amount, r.balance_before) for r in rows] == [(n, n) for n in numbers]
    assert {r.merchant_category for r in rows} == {'a: 1, "2"'}
