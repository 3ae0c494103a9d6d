"""The eight compliance rules as data that produces Spark ``Column``s.

A rule has an id, a severity, an action and three expressions over the typed
field views (see ``fields``): when it fires, which field it blames and a
message. The same rule objects serve batch tables and streams.

Severity decides where the chain stops (the first fired CRITICA rule ends it);
action decides the status (any REJECT makes the row REJECTED). The two are
independent on purpose.
"""

from __future__ import annotations

import copy
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import fmt
from . import fields as fd
from .fields import invalid, missing, raw, v

CRITICA, ALTA, MEDIA, BAJA = "CRITICA", "ALTA", "MEDIA", "BAJA"
REJECT, REVIEW = "REJECT", "REVIEW"
SEVERITIES = (CRITICA, ALTA, MEDIA, BAJA)
ACTIONS = (REJECT, REVIEW)

RULE_IDS = ("RG-001", "RG-002", "RG-003", "RG-004", "RG-005", "RG-006", "RG-007", "RG-008")

# Severity and action of each built-in rule, in chain order.
RULE_META = {
    "RG-001": (CRITICA, REJECT),
    "RG-002": (ALTA, REJECT),
    "RG-003": (ALTA, REJECT),
    "RG-004": (CRITICA, REJECT),
    "RG-005": (MEDIA, REVIEW),
    "RG-006": (CRITICA, REJECT),
    "RG-007": (BAJA, REVIEW),
    "RG-008": (CRITICA, REJECT),
}

REQUIRED_FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "transaction_type",
    "timestamp",
    "account_age_days",
    "daily_tx_count",
    "balance_before",
)

# Default rule configuration: every rule enabled with these parameters.
DEFAULT_CONFIG: dict[str, dict] = {
    "RG-001": {"enabled": True},
    "RG-002": {"enabled": True, "daily_limit_usd": 50000},
    "RG-003": {"enabled": True, "max_daily_tx": 20, "new_account_max_age_days": 30},
    "RG-004": {"enabled": True, "allowed_currencies": ["USD", "DOP", "EUR", "CAD", "GBP"]},
    "RG-005": {"enabled": True, "high_risk_countries": ["IR", "KP", "SY", "CU", "VE", "MM", "AF", "YE"]},
    "RG-006": {"enabled": True, "debit_types": ["WITHDRAWAL", "TRANSFER"]},
    "RG-007": {"enabled": True, "start_hour_utc": 2, "end_hour_utc": 5, "amount_threshold_usd": 5000},
    "RG-008": {
        "enabled": True,
        "required_fields": list(REQUIRED_FIELDS),
        "valid_transaction_types": ["TRANSFER", "PAYMENT", "WITHDRAWAL", "DEPOSIT"],
    },
}

# Order in which the schema rule checks present values. Only these six can
# fail: the other present text fields are valid by definition.
SCHEMA_CHECK_ORDER = (
    "amount",
    "transaction_type",
    "timestamp",
    "account_age_days",
    "daily_tx_count",
    "balance_before",
)


class RuleConfigError(ValueError):
    """A rule configuration that cannot be applied; raised before any row is read."""


@dataclass(frozen=True)
class Rule:
    """One link of the chain.

    ``condition`` is a boolean Column (null reads as not fired); ``field``
    names the blamed field and ``message`` explains the violation. Both are
    read only where the rule fires.
    """

    rule_id: str
    severity: str
    action: str
    condition: Column
    field: Column
    message: Column

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise RuleConfigError(f"{self.rule_id}: unknown severity {self.severity!r}")
        if self.action not in ACTIONS:
            raise RuleConfigError(f"{self.rule_id}: unknown action {self.action!r}")


# ---------------------------------------------------------------------------
# Parameter checks
# ---------------------------------------------------------------------------


def _number(rule_id: str, params: Mapping, key: str) -> float:
    value = params.get(key)
    if isinstance(value, bool) or value is None:
        raise RuleConfigError(f"{rule_id}: {key} must be a number, got {value!r}")
    try:
        number = float(value)
    except (TypeError, ValueError):
        raise RuleConfigError(f"{rule_id}: {key} must be a number, got {value!r}") from None
    if math.isnan(number):
        raise RuleConfigError(f"{rule_id}: {key} must be a number, got {value!r}")
    return number


def _codes(rule_id: str, params: Mapping, key: str) -> list[str]:
    value = params.get(key)
    if isinstance(value, str) or not isinstance(value, Sequence):
        raise RuleConfigError(f"{rule_id}: {key} must be a list, got {value!r}")
    out = []
    for item in value:
        if not isinstance(item, str):
            raise RuleConfigError(f"{rule_id}: {key} holds a non-text entry {item!r}")
        out.append(item.strip().upper())
    return out


def merge_config(config: Mapping | None) -> dict[str, dict]:
    """Defaults overlaid with ``config`` (``{rule_id: {enabled, **params}}``)."""
    merged = copy.deepcopy(DEFAULT_CONFIG)
    for rule_id, overrides in (config or {}).items():
        if rule_id not in merged:
            raise RuleConfigError(f"unknown rule {rule_id!r}")
        if not isinstance(overrides, Mapping):
            raise RuleConfigError(f"{rule_id}: settings must be a mapping")
        merged[rule_id].update(overrides)
    for rule_id, params in merged.items():
        if not isinstance(params.get("enabled", True), bool):
            raise RuleConfigError(f"{rule_id}: enabled must be true or false")
    return merged


# ---------------------------------------------------------------------------
# The eight rules
# ---------------------------------------------------------------------------


def amount_rule(params: Mapping) -> Rule:
    """RG-001: the amount must be a number greater than zero."""
    amount = v("amount")
    message = F.when(amount.isNull(), F.lit("Amount is missing or not a number")).otherwise(
        F.concat(F.lit("Amount "), fmt.money(amount), F.lit(" must be greater than zero"))
    )
    return Rule("RG-001", *RULE_META["RG-001"], amount.isNull() | (amount <= 0), F.lit("amount"), message)


def daily_limit_rule(params: Mapping) -> Rule:
    """RG-002: the account's day total, this row included, must not exceed the limit.

    Without a total the row's own amount stands in; with neither it passes.
    """
    limit = _number("RG-002", params, "daily_limit_usd")
    total = F.col(fd.TOTAL)
    total = F.when(~F.isnan(total), total)
    used = F.coalesce(total, v("amount"))
    message = F.concat(
        F.lit("Daily total "), fmt.dollars(used), F.lit(" exceeds the daily limit of "),
        fmt.dollars(F.lit(limit)),
    )
    return Rule("RG-002", *RULE_META["RG-002"], used > F.lit(limit), F.lit("amount"), message)


def frequency_rule(params: Mapping) -> Rule:
    """RG-003: a young account must not make too many transactions in a day."""
    max_tx = _number("RG-003", params, "max_daily_tx")
    max_age = _number("RG-003", params, "new_account_max_age_days")
    age, count = v("account_age_days"), v("daily_tx_count")
    message = F.concat(
        F.lit("Account aged "), age.cast("string"), F.lit(" days made "), count.cast("string"),
        F.lit(" transactions today; at most "), F.lit(f"{max_tx:g}"), F.lit(" allowed for new accounts"),
    )
    return Rule(
        "RG-003", *RULE_META["RG-003"], (age < F.lit(max_age)) & (count > F.lit(max_tx)),
        F.lit("daily_tx_count"), message,
    )


def currency_rule(params: Mapping) -> Rule:
    """RG-004: the currency must be in the approved catalogue (case-insensitive)."""
    allowed = _codes("RG-004", params, "allowed_currencies")
    cur = v("currency")
    catalogue = ", ".join(sorted(set(allowed)))
    condition = cur.isNull() | ~F.upper(cur).isin(*allowed) if allowed else F.lit(True)
    message = F.when(cur.isNull(), F.lit("Currency is missing")).otherwise(
        F.concat(F.lit("Currency '"), cur, F.lit(f"' is not approved; allowed: {catalogue}"))
    )
    return Rule("RG-004", *RULE_META["RG-004"], condition, F.lit("currency"), message)


def country_risk_rule(params: Mapping) -> Rule:
    """RG-005: transactions from high-risk countries go to review."""
    risky = _codes("RG-005", params, "high_risk_countries")
    country = F.upper(v("country_code"))
    condition = country.isin(*risky) if risky else F.lit(False)
    message = F.concat(F.lit("Country "), country, F.lit(" is on the high-risk list"))
    return Rule("RG-005", *RULE_META["RG-005"], condition, F.lit("country_code"), message)


def funds_rule(params: Mapping) -> Rule:
    """RG-006: a debit must not exceed the balance before it.

    A debit whose balance is missing or unusable cannot be verified and fires.
    """
    debits = _codes("RG-006", params, "debit_types")
    amount, balance = v("amount"), v("balance_before")
    is_debit = F.upper(v("transaction_type")).isin(*debits) if debits else F.lit(False)
    condition = is_debit & (amount > 0) & (balance.isNull() | (amount > balance))
    field = F.when(balance.isNull(), F.lit("balance_before")).otherwise(F.lit("amount"))
    message = F.when(
        balance.isNull(), F.concat(F.lit("Cannot verify funds for a debit of "), fmt.money(amount),
                                   F.lit(": balance is missing"))
    ).otherwise(
        F.concat(F.lit("Debit of "), fmt.money(amount), F.lit(" exceeds the balance of "), fmt.money(balance))
    )
    return Rule("RG-006", *RULE_META["RG-006"], condition, field, message)


def unusual_hour_rule(params: Mapping) -> Rule:
    """RG-007: a large amount in the night window [start, end) UTC goes to review."""
    start = _number("RG-007", params, "start_hour_utc")
    end = _number("RG-007", params, "end_hour_utc")
    threshold = _number("RG-007", params, "amount_threshold_usd")
    if not (0 <= start <= 24 and 0 <= end <= 24):
        raise RuleConfigError("RG-007: hours must lie between 0 and 24")
    if start >= end:
        raise RuleConfigError(
            f"RG-007: start_hour_utc {start:g} must be before end_hour_utc {end:g}; "
            "a window across midnight is not supported"
        )
    hour = F.hour(v("timestamp"))
    amount = v("amount")
    condition = (hour >= F.lit(start)) & (hour < F.lit(end)) & (amount > F.lit(threshold))
    window = f"{int(start):02d}:00-{int(end):02d}:00 UTC" if start.is_integer() and end.is_integer() \
        else f"{start:g}h-{end:g}h UTC"
    message = F.concat(
        F.lit("Amount "), fmt.money(amount), F.lit(" at "), fmt.hhmm(v("timestamp")),
        F.lit(f" UTC falls in the unusual-hour window {window}"),
    )
    return Rule("RG-007", *RULE_META["RG-007"], condition, F.lit("timestamp"), message)


def schema_checks(params: Mapping) -> tuple[list[tuple[str, Column]], list[tuple[str, Column]]]:
    """(field, missing?) for required fields and (field, invalid?) in check order."""
    required = params.get("required_fields", list(REQUIRED_FIELDS))
    if isinstance(required, str) or not isinstance(required, Sequence):
        raise RuleConfigError("RG-008: required_fields must be a list")
    unknown = [f for f in required if f not in fd.FIELDS]
    if unknown:
        raise RuleConfigError(f"RG-008: unknown required fields {unknown}")
    valid_types = _codes("RG-008", params, "valid_transaction_types")
    ttype = v("transaction_type")
    domain = {
        "transaction_type": ttype.isNotNull() & ~F.upper(ttype).isin(*valid_types)
        if valid_types else ttype.isNotNull(),
        "account_age_days": v("account_age_days") < 0,
        "daily_tx_count": v("daily_tx_count") < 0,
    }
    missing_checks = [(f, missing(f)) for f in required]
    invalid_checks = []
    for f in SCHEMA_CHECK_ORDER:
        cond = invalid(f)
        if f in domain:
            cond = cond | F.coalesce(domain[f], F.lit(False))
        invalid_checks.append((f, cond))
    return missing_checks, invalid_checks


def _shown_value(f: str) -> Column:
    if f in fd.QUOTED_FIELDS:
        return F.coalesce(raw(f), v(f).cast("string"))
    return v(f).cast("string")


def schema_rule(params: Mapping) -> Rule:
    """RG-008: required fields present, present values inside their domains."""
    missing_checks, invalid_checks = schema_checks(params)
    fires = F.lit(False)
    for _, c in missing_checks + invalid_checks:
        fires = fires | c
    field = F.coalesce(*[F.when(c, F.lit(f)) for f, c in missing_checks + invalid_checks], F.lit(None).cast("string"))
    problems = F.array_compact(
        F.array(
            *[F.when(c, F.lit(f"'{f}' is missing")) for f, c in missing_checks],
            *[F.when(c, F.concat(F.lit(f"'{f}' has an invalid value: "), _shown_value(f))) for f, c in invalid_checks],
        )
    )
    message = F.concat(F.lit("Record unusable: "), F.array_join(problems, "; "))
    return Rule("RG-008", *RULE_META["RG-008"], fires, field, message)


FACTORIES = {
    "RG-001": amount_rule,
    "RG-002": daily_limit_rule,
    "RG-003": frequency_rule,
    "RG-004": currency_rule,
    "RG-005": country_risk_rule,
    "RG-006": funds_rule,
    "RG-007": unusual_hour_rule,
    "RG-008": schema_rule,
}


_BUILT: dict[tuple, tuple[Rule, ...]] = {}


def _context_key() -> object:
    sc = SparkContext._active_spark_context
    return None if sc is None else (id(sc), sc.applicationId)


def build_rules(config: Mapping | None = None) -> list[Rule]:
    """Enabled rules in chain order, with every parameter checked.

    Raises ``RuleConfigError`` for unusable settings, before any data is read.
    Rules are Column expressions, immutable and reusable across DataFrames, so
    the rules of one configuration are built once per Spark context.
    """
    merged = merge_config(config)
    key = (_context_key(), json.dumps(merged, sort_keys=True, default=str))
    if key not in _BUILT:
        _BUILT[key] = tuple(FACTORIES[r](merged[r]) for r in RULE_IDS if merged[r].get("enabled", True))
    return list(_BUILT[key])


def rule_by_id(rule_id: str, config: Mapping | None = None) -> Rule:
    """One built-in rule under ``config`` (judged alone, whether enabled or not)."""
    return FACTORIES[rule_id](merge_config(config)[rule_id])
