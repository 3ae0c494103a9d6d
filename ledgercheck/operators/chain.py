"""Folding an ordered rule chain into verdict columns.

With the enabled rules numbered 1..n in chain order:

* ``hit[i]`` is rule i's condition, null read as false;
* the chain ends at the first rule that is hit and CRITICA, else at n;
* the listed violations are the hits up to and including that rule;
* ``rules_evaluated`` is the position where the chain ended;
* the status is REJECTED if a listed violation acts REJECT, REVIEW if any is
  listed, APPROVED otherwise.

Status, ids and counts are derived from plain booleans so the projection stays
inside whole-stage code generation; only the JSON text builds structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rules import CRITICA, REJECT, Rule

HIT_PREFIX = "_h_"
VERDICT_COLUMNS = (
    "validation_status",
    "violated_rules",
    "violation_count",
    "violations_json",
    "rules_evaluated",
)
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _hit_name(i: int) -> str:
    return f"{HIT_PREFIX}{i}"


def with_hits(df: DataFrame, rules: Sequence[Rule], prefix: str = HIT_PREFIX) -> DataFrame:
    """Materialise each rule's condition once, as a non-null boolean.

    Rules with Python code come after the hits of those before them, for the
    code is not run where one of them has ended the chain.
    """
    hits: dict[str, Column] = {}
    for i, r in enumerate(rules):
        if hasattr(r, "code"):
            slot, evaluate = r.code
            ended = _any([F.col(f"{prefix}{k}") for k, before in enumerate(rules[:i]) if before.severity == CRITICA])
            df = (df.withColumns(hits) if hits else df).withColumn(slot, evaluate(~ended))
            hits = {}
        hits[f"{prefix}{i}"] = F.coalesce(r.condition, F.lit(False))
    return df.withColumns(hits) if hits else df


def listed_flags(rules: Sequence[Rule], prefix: str = HIT_PREFIX) -> list[Column]:
    """For each rule: fired and reached before the chain ended."""
    flags = []
    cut_before: Column | None = None
    for i, r in enumerate(rules):
        hit = F.col(f"{prefix}{i}")
        flags.append(hit if cut_before is None else hit & ~cut_before)
        if r.severity == CRITICA:
            cut_before = hit if cut_before is None else cut_before | hit
    return flags


def _any(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def violation_struct(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.severity).alias("severity"),
        rule.message.cast("string").alias("message"),
        rule.field.cast("string").alias("field"),
    )


_VERDICTS: dict[tuple, dict[str, Column]] = {}


def verdict_columns(rules: Sequence[Rule], prefix: str = HIT_PREFIX) -> dict[str, Column]:
    """Verdict columns over hit columns made by ``with_hits``.

    The expressions depend only on the rules, so they are built once per rule
    chain and reused by every DataFrame that chain validates.
    """
    key = (tuple(id(r) for r in rules), prefix)
    if key not in _VERDICTS:
        _VERDICTS[key] = _verdict_columns(rules, prefix)
        _VERDICTS[key + ("rules",)] = tuple(rules)
    return dict(_VERDICTS[key])


def _verdict_columns(rules: Sequence[Rule], prefix: str) -> dict[str, Column]:
    if not rules:
        return {
            "validation_status": F.lit("APPROVED"),
            "violated_rules": F.lit(""),
            "violation_count": F.lit(0),
            "violations_json": F.lit("[]"),
            "rules_evaluated": F.lit(0),
        }
    flags = listed_flags(rules, prefix)
    rejects = []
    for f, r in zip(flags, rules):
        if r.action == REJECT:
            rejects.append(f)
        elif getattr(r, "reject_when", None) is not None:
            rejects.append(f & r.reject_when)
    status = (
        F.when(_any(rejects), F.lit("REJECTED"))
        .when(_any(flags), F.lit("REVIEW"))
        .otherwise(F.lit("APPROVED"))
    )
    evaluated = None
    for i, r in enumerate(rules):
        if r.severity == CRITICA:
            hit = F.col(f"{prefix}{i}")
            evaluated = F.when(hit, F.lit(i + 1)) if evaluated is None else evaluated.when(hit, F.lit(i + 1))
    evaluated = F.lit(len(rules)) if evaluated is None else evaluated.otherwise(F.lit(len(rules)))
    count = sum((f.cast("int") for f in flags[1:]), flags[0].cast("int"))
    ids = F.concat_ws("|", *[F.when(f, F.lit(r.rule_id)) for f, r in zip(flags, rules)])
    json_parts = [F.when(f, F.to_json(violation_struct(r), _JSON_OPTIONS)) for f, r in zip(flags, rules)]
    return {
        "validation_status": status,
        "violated_rules": ids,
        "violation_count": count.cast("int"),
        "violations_json": F.concat(F.lit("["), F.concat_ws(",", *json_parts), F.lit("]")),
        "rules_evaluated": evaluated.cast("int"),
    }


def violated_array(rules: Sequence[Rule], prefix: str = HIT_PREFIX) -> Column:
    """Listed rule ids as an array, in chain order."""
    if not rules:
        return F.array().cast("array<string>")
    flags = listed_flags(rules, prefix)
    return F.array_compact(F.array(*[F.when(f, F.lit(r.rule_id)) for f, r in zip(flags, rules)]))


def violations_array(rules: Sequence[Rule], prefix: str = HIT_PREFIX) -> Column:
    """Listed violations as an array of {rule_id, severity, message, field}."""
    empty = F.array().cast("array<struct<rule_id:string,severity:string,message:string,field:string>>")
    if not rules:
        return empty
    flags = listed_flags(rules, prefix)
    return F.filter(F.array(*[F.when(f, violation_struct(r)) for f, r in zip(flags, rules)]), lambda x: x.isNotNull())


def drop_hits(df: DataFrame, prefix: str = HIT_PREFIX) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
