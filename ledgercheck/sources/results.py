"""The results table as headed CSV, read back with typed columns.

Written CSV uses a comma separator, double-quote quoting with doubled quotes
inside, null and empty text as an empty field, ISO 8601 UTC timestamps and
doubles printed so that they parse to the same value. Reading uses an explicit
schema (no inference) and multi-line records, since free text may hold line
breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc

RESULTS_SCHEMA = (
    "transaction_id string, account_id string, amount double, currency string, "
    "transaction_type string, timestamp timestamp, country_code string, merchant_category string, "
    "account_age_days bigint, daily_tx_count bigint, is_flagged boolean, balance_before double, "
    "memo string, source_file string, line_no bigint, landed_at timestamp, validation_status string, "
    "violated_rules string, violation_count int, violations_json string, rules_evaluated int, "
    "evaluated_at string"
)
RESULTS_VIEW = "validation_results"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
}


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of headed CSV files; an existing folder is an error by default."""
    use_utc(df.sparkSession)
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str = RESULTS_SCHEMA) -> DataFrame:
    """Read a headed CSV folder with ``schema``; empty fields are null."""
    use_utc(spark)
    return spark.read.options(**_CSV_OPTIONS).option("mode", "PERMISSIVE").schema(schema).csv(folder)


def load_results(spark: SparkSession, folder: str, view: str = RESULTS_VIEW) -> DataFrame:
    """Reload a saved results CSV folder and register it as ``view``."""
    df = read_csv(spark, folder)
    df.createOrReplaceTempView(view)
    return df
