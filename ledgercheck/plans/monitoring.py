"""Watching the rules and their inputs from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators import fields as fd
from ..operators.rules import DEFAULT_CONFIG
from .validation import LANDED_ORDER, validated

FREQUENCY_LIMIT = DEFAULT_CONFIG["RG-003"]["max_daily_tx"]


def supplied_count_check(tx: DataFrame) -> DataFrame:
    """Compare supplied daily counts with the transactions that landed.

    One row per account and UTC day. Records of one transaction id count once,
    records without an id once per file and line, so files landed twice change
    nothing. A count is doubtful where it and the landed transactions fall on
    different sides of the frequency rule's limit. Distinct transactions are
    folded first, which spreads an account that carries a large share of rows.
    """
    identity = clean_text(F.col("transaction_id"))
    supplied = F.when(F.col("daily_tx_count") >= 0, F.col("daily_tx_count"))
    transactions = (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(
            "account_id", F.to_date("timestamp").alias("day"), identity.alias("id"),
            F.when(identity.isNull(), F.struct("source_file", "line_no")).alias("place"),
        ).agg(F.min(supplied).alias("low"), F.max(supplied).alias("high"))
    )
    days = transactions.groupBy("account_id", "day").agg(
        F.count("*").alias("landed_tx"), F.min("low").alias("supplied_min"), F.max("high").alias("supplied_max")
    )
    claimed = F.coalesce(F.col("supplied_max") > FREQUENCY_LIMIT, F.lit(False))
    return days.withColumns({
        "difference": F.col("supplied_max") - F.col("landed_tx"),
        "rg_003_doubtful": claimed != (F.col("landed_tx") > FREQUENCY_LIMIT),
    })


def doubtful_rows_by_file(tx: DataFrame, checked: DataFrame) -> DataFrame:
    """Per landed file: rows with a timestamp, and those of doubtful account-days."""
    doubtful = checked.where("rg_003_doubtful").select(F.col("account_id").alias("of_account"), F.col("day").alias("of_day"))
    rows = tx.where(F.col("timestamp").isNotNull()).select("source_file", "account_id", F.to_date("timestamp").alias("day"))
    marked = rows.join(doubtful, rows["account_id"].eqNullSafe(F.col("of_account")) & (rows["day"] == F.col("of_day")), "left")
    return marked.groupBy("source_file").agg(F.count("*").alias("rows"), F.count("of_day").alias("doubtful_rows"))


def current_records(tx: DataFrame) -> DataFrame:
    """The latest-landed record of each transaction, copies counting as one.

    Records without an id are transactions of their own, one per file and line.
    """
    identity = clean_text(F.col("transaction_id"))
    place = F.when(identity.isNull(), F.struct("source_file", "line_no"))
    record = F.struct(*LANDED_ORDER, *(c for c in tx.columns if c not in LANDED_ORDER))
    latest = tx.groupBy(identity.alias("_l_id"), place.alias("_l_place")).agg(F.max(record).alias("_l_record"))
    return latest.select(*(F.col(f"_l_record.{c}").alias(c) for c in tx.columns))


def repeat_caused_rejections(tx: DataFrame) -> DataFrame:
    """Transactions rejected only because resent records and copied files were counted again.

    A current record appears if it passes when every transaction counts once,
    while it or a copy of it is rejected when all landed rows count.
    """
    line = ["source_file", "line_no"]
    status, total = F.col("validation_status"), F.col(fd.TOTAL)
    single = validated(current_records(tx)).where(status != "REJECTED").select(
        *line, "transaction_id", "account_id", total.alias("single_total_usd"), status.alias("single_status")
    )
    counted = validated(tx).groupBy(*line).agg(
        F.max(total).alias("counted_total_usd"), F.bool_or(status == "REJECTED").alias("_l_rejected")
    ).where("_l_rejected")
    return single.join(counted, line).select(
        *line, "transaction_id", "account_id", "single_total_usd", "counted_total_usd", "single_status"
    )


def rule_precision_by_day(results: DataFrame) -> DataFrame:
    """Daily precision and recall of rejections against the fraud label."""
    rejected, fraud = F.col("validation_status") == "REJECTED", F.col("is_flagged")
    labelled = results.where(F.col("timestamp").isNotNull() & fraud.isNotNull())
    days = labelled.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_if(rejected & fraud).alias("tp"), F.count_if(rejected & ~fraud).alias("fp"),
        F.count_if(~rejected & fraud).alias("fn"), F.count_if(~rejected & ~fraud).alias("tn"),
    )

    def share(of: Column) -> Column:
        return F.when(of == 0, 0.0).otherwise(F.col("tp") / of)

    return days.withColumns({"precision": share(F.col("tp") + F.col("fp")), "recall": share(F.col("tp") + F.col("fn"))})
