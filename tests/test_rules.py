"""The rules one at a time and the whole chain, on made-up records."""

from __future__ import annotations

import json

import pytest

from ledgercheck.operators.custom import column_rule, python_rule
from ledgercheck.operators.rules import CRITICA, REVIEW, RuleConfigError, build_rules
from ledgercheck.operators import fields as fd

from .rows import judge

# For each rule: what is changed in a good record (and its day total) so that it just holds, and just fails.
HOLDS = [
    ("RG-001", {"amount": "1e-9"}, None), ("RG-001", {"amount": "\u00a07.5\t"}, None), ("RG-001", {"amount": "Infinity"}, None),
    ("RG-002", {"amount": "50000"}, None), ("RG-002", {"amount": "1"}, 50000.0), ("RG-002", {"amount": "-1"}, None),
    ("RG-003", {"account_age_days": "29", "daily_tx_count": "20"}, None), ("RG-003", {"account_age_days": "30", "daily_tx_count": "21"}, None),
    ("RG-003", {"account_age_days": None, "daily_tx_count": "21"}, None),
    *(("RG-004", {"currency": c}, None) for c in ("gbp", "Cad", "\u2003DOP ")),
    *(("RG-005", {"country_code": c}, None) for c in ("FR", "I R", "AFG", "")),
    ("RG-006", {"transaction_type": " withdrawal", "amount": "77.7", "balance_before": "77.7"}, None),
    ("RG-006", {"transaction_type": "DEPOSIT", "amount": "77.7", "balance_before": "-1"}, None),
    ("RG-007", {"amount": "5000.01", "timestamp": "2026-02-09T01:59:59Z"}, None),
    ("RG-007", {"amount": "5000.01", "timestamp": "2026-02-09T05:00:00Z"}, None), ("RG-007", {"amount": "5000", "timestamp": "2026-02-09T02:00:00Z"}, None),
    ("RG-008", {"account_age_days": "0", "daily_tx_count": "0"}, None), ("RG-008", {"transaction_type": "deposit ", "is_flagged": None}, None),
]
FAILS = [
    *(("RG-001", {"amount": a}, None) for a in ("-1e-9", "0.0", "", "1,5", "NaN", None)),
    ("RG-002", {"amount": "50000.01"}, None), ("RG-002", {"amount": "1"}, 50000.01), ("RG-002", {"amount": "Infinity"}, None),
    ("RG-003", {"account_age_days": "29", "daily_tx_count": "21"}, None), ("RG-003", {"account_age_days": "0.0", "daily_tx_count": "21.0"}, None),
    *(("RG-004", {"currency": c}, None) for c in ("MXN", "US D", "\u00a0", None)),
    *(("RG-005", {"country_code": c}, None) for c in ("mm", " YE", "Af")),
    ("RG-006", {"transaction_type": "withdrawal", "amount": "77.71", "balance_before": "77.7"}, None),
    ("RG-006", {"transaction_type": "TRANSFER", "balance_before": "NaN"}, None),
    ("RG-007", {"amount": "5000.01", "timestamp": "2026-02-09T04:59:59.999Z"}, None), ("RG-007", {"amount": "5000.01", "timestamp": "2026-02-09T07:30+05:30"}, None),
    *(("RG-008", {f: None}, None) for f in ("transaction_id", "timestamp", "daily_tx_count", "balance_before")),
    ("RG-008", {"transaction_type": "REFUND"}, None), ("RG-008", {"account_age_days": "-1"}, None), ("RG-008", {"daily_tx_count": "-1"}, None),
]
ALONE = [(*case, False) for case in HOLDS] + [(*case, True) for case in FAILS]


def test_each_rule_alone(spark):
    results = judge(spark, [(o, t) for _, o, t, _ in ALONE])
    for i, (rule, overrides, total, fires) in enumerate(ALONE):
        got = results[i].alone[rule]
        assert got.fires is fires, (rule, overrides, total)
        if fires:
            assert got.field is not None and got.message


def test_messages_and_fields(spark):
    r = judge(spark, [({}, 61250.0), ({"account_id": None}, None), ({"transaction_type": "TRANSFER",
                                                                        "balance_before": None}, None)])
    assert "$61,250" in r[0].alone["RG-002"].message and "$50,000" in r[0].alone["RG-002"].message
    assert r[1].alone["RG-008"].field == "account_id" and "account_id" in r[1].alone["RG-008"].message
    assert r[2].alone["RG-006"].field == "balance_before"


def test_schema_message_lists_every_problem(spark):
    gone = ["transaction_id", "account_id", "transaction_type", "timestamp", "account_age_days", "daily_tx_count", "balance_before"]
    r = judge(spark, [({f: None for f in gone}, None)])[0].alone["RG-008"]
    assert r.field == "transaction_id"
    assert [f for f in gone if f"'{f}' is missing" in r.message] == gone


OFF = {"enabled": False}
LATE = {"timestamp": "2026-02-09T03:00:00Z", "amount": "5001"}
CHAIN = [
    # overrides, total, config, status, listed, evaluated
    ({"currency": "gbp"}, 1.0, None, "APPROVED", "", 8),
    # Each critical rule ends the chain at its place ...
    ({"amount": "0", "country_code": "KP"}, None, None, "REJECTED", "RG-001", 1),
    ({"currency": "MXN", "country_code": "KP"}, 50001.0, None, "REJECTED", "RG-002|RG-004", 4),
    ({**LATE, "transaction_type": "TRANSFER", "balance_before": "5000"}, None, None, "REJECTED", "RG-006", 6),
    ({**LATE, "daily_tx_count": "-1"}, None, None, "REJECTED", "RG-007|RG-008", 8),
    # ... others add up.
    (LATE, None, None, "REVIEW", "RG-007", 8),
    ({**LATE, "country_code": "mm"}, None, None, "REVIEW", "RG-005|RG-007", 8),
    ({**LATE, "account_age_days": "1", "daily_tx_count": "21"}, 50001.0, None, "REJECTED", "RG-002|RG-003|RG-007", 8),
    # Settings change thresholds and leave rules out.
    (LATE, None, {"RG-007": {"start_hour_utc": 4}}, "APPROVED", "", 8),
    ({"currency": "MXN", "country_code": "mm"}, None, {"RG-004": OFF}, "REVIEW", "RG-005", 7),
    ({"amount": "0"}, None, {f"RG-00{k}": OFF for k in range(1, 9)}, "APPROVED", "", 0),
]


@pytest.mark.parametrize("case", range(len(CHAIN)))
def test_chain(spark, case):
    overrides, total, config, status, listed, evaluated = CHAIN[case]
    got = judge(spark, [(overrides, total)], config)[0]
    assert (got.validation_status, got.violated_rules, got.rules_evaluated) == (status, listed, evaluated)
    violations = json.loads(got.violations_json)
    assert [v["rule_id"] for v in violations] == ([] if not listed else listed.split("|"))
    assert got.violation_count == len(violations)
    assert all(set(v) == {"rule_id", "severity", "message", "field"} for v in violations)


def test_night_window_is_refused():
    with pytest.raises(RuleConfigError):
        build_rules({"RG-007": {"start_hour_utc": 22, "end_hour_utc": 5}})
    with pytest.raises(RuleConfigError):
        build_rules({"RG-002": {"daily_limit_usd": "lots"}})


def test_custom_critical_review_rule_cuts_chain(spark):
    custom = column_rule("CX-001", CRITICA, REVIEW, fd.v("amount") > 100, "amount", "big")
    rules = [custom, *build_rules()]
    got = judge(spark, [({"currency": "BTC"}, None), ({"amount": "50", "currency": "BTC"}, None)], rules=rules)
    assert (got[0].validation_status, got[0].violated_rules, got[0].rules_evaluated) == ("REVIEW", "CX-001", 1)
    assert (got[1].validation_status, got[1].violated_rules, got[1].rules_evaluated) == ("REJECTED", "RG-004", 5)


def test_python_rule_failure_rejects_only_its_row(spark):
    def picky(currency):
        if currency == "GBP":
            raise RuntimeError("cannot screen")
        return currency == "EUR"

    rule = python_rule("PY-001", "BAJA", picky, [fd.v("currency")], action=REVIEW, field="currency")
    got = judge(spark, [({"currency": "GBP"}, None), ({"currency": "EUR"}, None), ({}, None)],
                rules=[*build_rules(), rule])
    first = json.loads(got[0].violations_json)
    assert got[0].validation_status == "REJECTED" and first[0]["field"] is None
    assert "cannot screen" in first[0]["message"]
    assert (got[1].validation_status, got[1].violated_rules) == ("REVIEW", "PY-001")
    assert got[2].validation_status == "APPROVED" and got[2].rules_evaluated == 9


def test_python_code_does_not_run_where_the_chain_has_ended(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(currency):
        calls.add(1)
        return True

    rule = python_rule("PY-001", "BAJA", counted, [fd.v("currency")], action=REVIEW)
    got = judge(spark, [({"amount": "0"}, None), ({"currency": "BTC"}, None), ({}, None), ({"country_code": "SY"}, None)], rules=[*build_rules(), rule])
    assert [got[k].violated_rules for k in range(4)] == ["RG-001", "RG-004", "PY-001", "RG-005|PY-001"]
    assert calls.value == 2


def test_timestamp_offsets_move_the_day(spark):
    df = judge(spark, [({"timestamp": "2025-01-10T23:30:00-04:00", "amount": "6000"}, None)])
    assert df[0].alone["RG-007"].fires
