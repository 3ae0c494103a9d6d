"""How well the rules find labelled fraud, and how the rules relate.

Inputs are validation results. Rule flags are exact matches of rule ids in
the listed violations (after the short-circuit). Labelled rows are those with
a non-null ``is_flagged``; unlabelled rows are left out of fraud measures.
Every measure is one aggregate pass; pair statistics are formed from counts,
so constant flags never divide by zero.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import nan_to_null
from ..operators.rules import RULE_IDS, RULE_META


def _key(rule_id: str) -> str:
    return rule_id.lower().replace("-", "_")


def flag(rule_id: str) -> Column:
    """1 where the row lists ``rule_id``."""
    return F.array_contains(F.split(F.col("violated_rules"), r"\|"), F.lit(rule_id))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_columns(predicted: Column, truth: Column | None = None) -> list[Column]:
    """tp, fp, fn, tn counts over labelled rows (``truth`` defaults to is_flagged)."""
    truth = F.col("is_flagged") if truth is None else truth
    labelled = truth.isNotNull()
    return [
        F.count_if(labelled & predicted & truth).alias("tp"),
        F.count_if(labelled & predicted & ~truth).alias("fp"),
        F.count_if(labelled & ~predicted & truth).alias("fn"),
        F.count_if(labelled & ~predicted & ~truth).alias("tn"),
    ]


def scores(df: DataFrame) -> DataFrame:
    """precision, recall and f1 from tp, fp, fn; 0.0 on a zero denominator."""
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    with_pr = df.withColumns({"precision": p, "recall": r})
    return with_pr.withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def rule_violation_counts(results: DataFrame) -> DataFrame:
    """Rows listing each rule, with its severity; zero counts kept."""
    wide = results.agg(*[F.count_if(flag(r)).alias(_key(r)) for r in RULE_IDS])
    rows = F.array(
        *[F.struct(F.lit(r).alias("rule_id"), F.lit(RULE_META[r][0]).alias("severity"),
                   F.col(_key(r)).alias("violations")) for r in RULE_IDS]
    )
    return wide.select(F.inline(rows))


def _pair_counts(results: DataFrame) -> DataFrame:
    """One row: n, per-rule counts and per-pair counts."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(flag(r)).alias(f"c_{_key(r)}") for r in RULE_IDS]
    aggs += [
        F.count_if(flag(a) & flag(b)).alias(f"c_{_key(a)}_{_key(b)}")
        for a, b in itertools.combinations(RULE_IDS, 2)
    ]
    return results.agg(*aggs)


def _pair(a: str, b: str) -> Column:
    if a == b:
        return F.col(f"c_{_key(a)}")
    x, y = sorted((a, b))
    return F.col(f"c_{_key(x)}_{_key(y)}")


def rule_correlation(results: DataFrame) -> DataFrame:
    """Phi coefficient of every ordered pair of rules that fired at least once."""
    n = F.col("n").cast("double")
    entries = []
    for a, b in itertools.product(RULE_IDS, repeat=2):
        na, nb = F.col(f"c_{_key(a)}").cast("double"), F.col(f"c_{_key(b)}").cast("double")
        den = F.sqrt(na * (n - na) * nb * (n - nb))
        phi = F.when(den != 0, (n * _pair(a, b) - na * nb) / den)
        entries.append(
            F.struct(F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"), phi.alias("phi"),
                     (na > 0).alias("_a_on"), (nb > 0).alias("_b_on"))
        )
    long = _pair_counts(results).select(F.inline(F.array(*entries)))
    return long.where("_a_on AND _b_on").select("rule_a", "rule_b", "phi")


def rule_cooccurrence(results: DataFrame) -> DataFrame:
    """Rows flagged by both rules of each ordered pair, and the share of the first's hits."""
    entries = []
    for a, b in itertools.permutations(RULE_IDS, 2):
        hits_a = F.col(f"c_{_key(a)}")
        entries.append(
            F.struct(
                F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"), _pair(a, b).alias("both_rows"),
                hits_a.alias("hits_a"),
                F.try_divide(_pair(a, b).cast("double"), hits_a.cast("double")).alias("share_of_a"),
            )
        )
    return _pair_counts(results).select(F.inline(F.array(*entries)))


def account_risk_profile(results: DataFrame) -> DataFrame:
    """Per non-null account: volume, amounts, verdicts, frauds, age, rejection rate.

    A plain grouped aggregate: partial aggregation on the map side folds even
    the busiest account into one row per task before the shuffle.
    """
    amount = nan_to_null(F.col("amount"))
    grouped = results.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count("transaction_id").alias("n_tx"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.avg(amount).alias("mean_amount"),
        F.count_if(F.col("validation_status") == "REJECTED").alias("rejected"),
        F.count_if(F.col("validation_status") == "REVIEW").alias("in_review"),
        F.count_if(F.col("is_flagged")).alias("flagged_frauds"),
        F.max("account_age_days").alias("max_age"),
    )
    return grouped.withColumn(
        "rejection_rate", F.try_divide(F.col("rejected").cast("double"), F.col("n_tx").cast("double"))
    )


def top_risk_accounts(profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest accounts: rejection rate, then total amount, descending."""
    order = [F.desc_nulls_last("rejection_rate"), F.desc_nulls_last("total_amount"), F.asc_nulls_last("account_id")]
    top = profile.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "account_id", "n_tx", "total_amount", "rejection_rate", "rejected",
                         "flagged_frauds").orderBy("rank")


def detection_metrics(results: DataFrame) -> DataFrame:
    """Confusion counts and scores; strict (REJECTED) and loose (REJECTED or REVIEW)."""
    status = F.col("validation_status")
    strict = status == "REJECTED"
    loose = status.isin("REJECTED", "REVIEW")
    wide = results.agg(
        *[F.count_if(F.col("is_flagged").isNotNull() & p & F.col("is_flagged")).alias(f"{d}_tp") for d, p in
          (("strict", strict), ("loose", loose))],
        *[F.count_if(F.col("is_flagged").isNotNull() & p & ~F.col("is_flagged")).alias(f"{d}_fp") for d, p in
          (("strict", strict), ("loose", loose))],
        *[F.count_if(F.col("is_flagged").isNotNull() & ~p & F.col("is_flagged")).alias(f"{d}_fn") for d, p in
          (("strict", strict), ("loose", loose))],
        *[F.count_if(F.col("is_flagged").isNotNull() & ~p & ~F.col("is_flagged")).alias(f"{d}_tn") for d, p in
          (("strict", strict), ("loose", loose))],
    )
    rows = F.array(
        *[
            F.struct(F.lit(d).alias("definition"), *[F.col(f"{d}_{m}").alias(m) for m in ("tp", "fp", "fn", "tn")])
            for d in ("strict", "loose")
        ]
    )
    return scores(wide.select(F.inline(rows)))


def fraud_rate_by_status(results: DataFrame) -> DataFrame:
    """Labelled-fraud % per status and for all labelled rows ('ALL')."""
    labelled = results.where(F.col("is_flagged").isNotNull())
    grouped = labelled.rollup("validation_status").agg(
        F.grouping("validation_status").alias("_l_all"),
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("is_flagged")).alias("_l_fraud"),
    )
    return grouped.select(
        F.when(F.col("_l_all") == 1, F.lit("ALL")).otherwise(F.col("validation_status")).alias("validation_status"),
        "labelled",
        F.round(F.col("_l_fraud") * 100.0 / F.col("labelled"), 2).alias("fraud_pct"),
    )


def rule_fraud_lift(results: DataFrame) -> DataFrame:
    """Fraud rate among each rule's labelled hits, relative to the base rate."""
    labelled = results.where(F.col("is_flagged").isNotNull())
    fraud = F.col("is_flagged")
    wide = labelled.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(fraud).alias("_f"),
        *[F.count_if(flag(r)).alias(f"h_{_key(r)}") for r in RULE_IDS],
        *[F.count_if(flag(r) & fraud).alias(f"f_{_key(r)}") for r in RULE_IDS],
    )
    base = F.try_divide(F.col("_f").cast("double"), F.col("_n").cast("double"))
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule_id"),
                F.col(f"h_{_key(r)}").alias("hits"),
                F.try_divide(F.col(f"f_{_key(r)}").cast("double"), F.col(f"h_{_key(r)}").cast("double")).alias(
                    "fraud_rate"
                ),
            )
            for r in RULE_IDS
        ]
    )
    long = wide.select(base.alias("_base"), F.inline(rows))
    return long.where(F.col("hits") > 0).select(
        "rule_id", "hits", "fraud_rate",
        F.when(F.col("_base") != 0, F.col("fraud_rate") / F.col("_base")).alias("lift"),
    ).orderBy(F.desc_nulls_last("lift"), "rule_id")
