"""Validation under several named rule configurations in one pass.

Configurations come from a settings table (config_name, rule_id, enabled,
params JSON). Each is checked on the driver before any row is read; an
unusable one (for example an hour window across midnight) is refused and
logged. The accepted ones are evaluated side by side: one scan, one running
total, then each row carries one verdict per configuration and is exploded
into one row per configuration. Nothing is re-read per configuration.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import chain
from ..operators import fields as fd
from ..operators.rules import Rule, RuleConfigError, build_rules
from .effectiveness import confusion_columns, scores
from .validation import ROW_REF, with_landed_total

log = logging.getLogger("ledgercheck")

THRESHOLD_SWEEP = (5000.0, 10000.0, 20000.0, 50000.0, 100000.0, 200000.0)


def configs_from_settings(settings: DataFrame) -> dict[str, dict]:
    """{config_name: {rule_id: {"enabled": bool, **params}}} from a settings table."""
    # One row per configuration and, within it, one entry per rule: the highest setting of a repeated one.
    entries = settings.groupBy("config_name", "rule_id").agg(F.max(F.struct("enabled", "params")).alias("s"))
    named = entries.groupBy("config_name").agg(F.array_sort(F.collect_list(F.struct("rule_id", "s.enabled", "s.params"))).alias("rules"))
    configs: dict[str, dict] = {}
    for name, row in ((c.config_name, r) for c in sorted(named.collect(), key=lambda c: c.config_name) for r in c.rules):
        try:
            params = json.loads(row.params) if row.params else {}
        except json.JSONDecodeError:
            params = {"_unreadable": row.params}
        if not isinstance(params, dict):
            params = {"_unreadable": row.params}
        configs.setdefault(name, {})[row.rule_id] = {"enabled": bool(row.enabled), **params}
    return configs


def accepted_rules(configs: Mapping[str, Mapping]) -> dict[str, list[Rule]]:
    """Rules of each usable configuration; refused ones are logged and left out."""
    accepted: dict[str, list[Rule]] = {}
    for name, config in configs.items():
        try:
            if any("_unreadable" in p for p in config.values() if p.get("enabled", True)):
                raise RuleConfigError("params are not a JSON object")
            accepted[name] = build_rules(config)
        except RuleConfigError as exc:
            log.warning("configuration %s refused: %s", name, exc)
    return accepted


def _per_config(typed: DataFrame, accepted: Mapping[str, list[Rule]]) -> tuple[DataFrame, list[Column]]:
    verdicts = []
    for k, (name, rules) in enumerate(accepted.items()):
        prefix = f"_h_{k}_"
        typed = chain.with_hits(typed, rules, prefix)
        cols = chain.verdict_columns(rules, prefix)
        verdicts.append(
            F.struct(
                F.lit(name).alias("config_name"),
                cols["validation_status"].alias("validation_status"),
                cols["violated_rules"].alias("violated_rules"),
                cols["violation_count"].alias("violation_count"),
                cols["rules_evaluated"].alias("rules_evaluated"),
            )
        )
    return typed, verdicts


def configured_verdicts(transactions: DataFrame, accepted: Mapping[str, list[Rule]],
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (configuration, input row): ROW_REF, ``keep`` columns and the verdict."""
    typed = fd.with_typed_fields(with_landed_total(transactions))
    typed, verdicts = _per_config(typed, accepted)
    if not verdicts:
        empty = "array<struct<config_name:string,validation_status:string,violated_rules:string," \
                "violation_count:int,rules_evaluated:int>>"
        return typed.select(*ROW_REF, *keep, F.inline(F.array().cast(empty)))
    return typed.select(*ROW_REF, *keep, F.inline(F.array(*verdicts)))


def validate_configured(transactions: DataFrame, settings: DataFrame) -> DataFrame:
    """Verdicts of every input row under every accepted named configuration."""
    accepted = accepted_rules(configs_from_settings(settings))
    out = configured_verdicts(transactions, accepted)
    return out.select("config_name", *ROW_REF, "validation_status", "violated_rules", "violation_count",
                      "rules_evaluated")


def config_comparison(transactions: DataFrame, settings: DataFrame) -> DataFrame:
    """Verdict counts and strict fraud detection per accepted configuration."""
    accepted = accepted_rules(configs_from_settings(settings))
    out = configured_verdicts(transactions, accepted, keep=("is_flagged",))
    positive = F.col("validation_status") == "REJECTED"
    grouped = out.groupBy("config_name").agg(
        F.count_if(F.col("validation_status") == "APPROVED").alias("approved"),
        F.count_if(F.col("validation_status") == "REVIEW").alias("review"),
        F.count_if(positive).alias("rejected"),
        *confusion_columns(positive),
    )
    return scores(grouped).orderBy("config_name")


def config_verdict_diff(transactions: DataFrame, settings: DataFrame, baseline: str = "default") -> DataFrame:
    """How statuses move from the ``baseline`` configuration to each other one.

    Every row carries all configurations' verdicts before it is exploded, so
    the baseline status is read from the same row: no join is needed.
    """
    accepted = accepted_rules(configs_from_settings(settings))
    if baseline not in accepted:
        raise RuleConfigError(f"baseline configuration {baseline!r} is missing or refused")
    typed = fd.with_typed_fields(with_landed_total(transactions))
    typed, verdicts = _per_config(typed, accepted)
    names = list(accepted)
    base_status = verdicts[names.index(baseline)]["validation_status"]
    others = [v for n, v in zip(names, verdicts) if n != baseline]
    if not others:
        return typed.sparkSession.createDataFrame(
            [], "config_name string, default_status string, config_status string, rows bigint")
    moved = typed.select(base_status.alias("default_status"), F.inline(F.array(*others)))
    return (
        moved.where(F.col("validation_status") != F.col("default_status"))
        .groupBy("config_name", "default_status", F.col("validation_status").alias("config_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("config_name", "default_status", "config_status")
    )


def rule_threshold_sweep(transactions: DataFrame, limits: tuple[float, ...] = THRESHOLD_SWEEP,
                         base_config: Mapping | None = None) -> DataFrame:
    """Verdict counts and fraud detection for a range of daily limits, one pass."""
    typed = fd.with_typed_fields(with_landed_total(transactions))
    per_limit = []
    for k, limit in enumerate(limits):
        config = {key: dict(v) for key, v in (base_config or {}).items()}
        config.setdefault("RG-002", {})["daily_limit_usd"] = limit
        rules = build_rules(config)
        prefix = f"_h_{k}_"
        typed = chain.with_hits(typed, rules, prefix)
        cols = chain.verdict_columns(rules, prefix)
        rg2 = F.array_contains(F.split(cols["violated_rules"], r"\|"), F.lit("RG-002"))
        per_limit.append(
            F.struct(F.lit(float(limit)).alias("daily_limit_usd"),
                     cols["validation_status"].alias("validation_status"), rg2.alias("rg2"))
        )
    exploded = typed.select("is_flagged", F.inline(F.array(*per_limit)))
    positive = F.col("validation_status") == "REJECTED"
    grouped = exploded.groupBy("daily_limit_usd").agg(
        F.count_if(positive).alias("rejected"),
        F.count_if("rg2").alias("rg_002"),
        *confusion_columns(positive),
    )
    return scores(grouped).orderBy("daily_limit_usd")
