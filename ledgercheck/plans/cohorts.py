"""Groups of transactions in which labelled fraud concentrates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators.rules import DEFAULT_CONFIG

FREQUENCY = DEFAULT_CONFIG["RG-003"]
ATTRIBUTES = ("country", "currency", "new_account", "frequent", "hour")
MIN_FRAUDS = 20
RISE = (3, 2)


def _attributes() -> dict[str, Column]:
    age, count = F.col("account_age_days"), F.col("daily_tx_count")
    return {
        "country": F.upper(clean_text(F.col("country_code"))),
        "currency": F.upper(clean_text(F.col("currency"))),
        "new_account": F.when(age >= 0, age < FREQUENCY["new_account_max_age_days"]),
        "frequent": F.when(count >= 0, count > FREQUENCY["max_daily_tx"]),
        "hour": F.hour("timestamp"),
    }


def fraud_cohorts(tx: DataFrame, min_frauds: int = MIN_FRAUDS, rise: tuple[int, int] = RISE) -> DataFrame:
    """Combinations of attribute values whose fraud rate every one of their conditions raises.

    A cohort sets one to five attributes and holds the labelled rows with these
    values. It is returned if it has ``min_frauds`` frauds and if dropping any of its
    conditions leaves a cohort whose fraud rate, times the fraction ``rise``, is no
    higher. Attributes that are not set are null; a row that lacks a set attribute
    is outside.

    Rows are folded to their attribute values before the cube is built, so its
    size depends on how many different values there are and not on the rows.
    A cohort has no more frauds than the one without a condition, so those with
    enough frauds are all that has to be compared.
    """
    fraud = F.col("is_flagged")
    labelled = tx.where(fraud.isNotNull()).select(*[c.alias(a) for a, c in _attributes().items()], "is_flagged")
    folded = labelled.groupBy(*ATTRIBUTES).agg(F.count("*").alias("rows"), F.count_if(fraud).alias("flagged"))
    cube = folded.cube(*ATTRIBUTES).agg(
        F.sum("rows").alias("transactions"), F.sum("flagged").alias("frauds"),
        F.array_compact(F.array(*[F.when(F.grouping(a) == 0, F.lit(a)) for a in ATTRIBUTES])).alias("conditions"),
        # The cube also groups rows that lack an attribute; they belong to no cohort that sets it.
        F.greatest(*[(F.grouping(a) == 0) & F.col(a).isNull() for a in ATTRIBUTES]).alias("lacking"),
    )
    cohorts = cube.where(~F.col("lacking") & (F.col("frauds") >= min_frauds)).drop("lacking")

    wider = cohorts.select(F.struct(*ATTRIBUTES).alias("of"), F.col("transactions").alias("wider_rows"), F.col("frauds").alias("wider_frauds"))
    without = F.struct(*[F.when(F.col("dropped") != a, F.col(a)).alias(a) for a in ATTRIBUTES])
    compared = cohorts.withColumn("dropped", F.explode("conditions")).join(wider, without.eqNullSafe(F.col("of")))
    raised = _exact("frauds", "wider_rows") * rise[1] >= _exact("wider_frauds", "transactions") * rise[0]
    kept = compared.groupBy(*ATTRIBUTES, "transactions", "frauds").agg(F.bool_and(raised).alias("raised")).where("raised")

    everything = cohorts.where(F.size("conditions") == 0).select((F.col("frauds") / F.col("transactions")).alias("base_rate"))
    rate = F.col("frauds") / F.col("transactions")
    return kept.crossJoin(F.broadcast(everything)).select(  # one row
        *ATTRIBUTES, "transactions", "frauds", rate.alias("fraud_rate"), (rate / F.col("base_rate")).alias("lift")
    )


def _exact(a: str, b: str) -> Column:
    """The product of two counts, without overflow or rounding."""
    return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")
