"""Runnable jobs: each takes a SparkSession and the folder holding the
tables (``transactions``, ``csv_feed``, ``json_messages``, ``rule_settings``,
each as ``<name>.parquet``) and returns a DataFrame.

Jobs that write (results tables, quarantine, models, stream sinks) write
under a fresh run folder below the session's output root (see
``session.output_root``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import fields as fd
from .operators.custom import column_rule, python_rule, raised
from .operators.rules import ALTA, CRITICA, REVIEW, build_rules
from .plans import approx, capacity, channels, cohorts, configurations, effectiveness, fraud_model, incremental, limits, monitoring, profiling, reports
from .plans import validation as val
from .session import checkpoint_folder, run_folder, use_utc
from .sources import csv_lines, json_messages, results
from .sources.tables import table
from .streaming import alerts, day_totals, fraud_scores, online


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "transactions")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a report reads: the landed transactions, validated as far as the report needs.

    Without the count, a report's filter on the status would be pushed into the
    rules, and their whole expressions repeated in it.
    """
    return validate_batch_lazy(spark, data_dir).observe("validated", F.count(F.lit(1)).alias("rows"))


# -- batch validation ---------------------------------------------------------


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed transactions, write the results table, log the summary."""
    return val.run_batch(spark, _tx(spark, data_dir), run_folder(spark, "validate_batch"))


def validate_batch_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table as a lazy DataFrame, nothing written."""
    return val.validate_batch(_tx(spark, data_dir))


def violation_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.violation_chain(_tx(spark, data_dir))


def verdict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.verdict_status(_tx(spark, data_dir))


def daily_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.daily_running_total(_tx(spark, data_dir))


def _rule(rule_id: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return val.rule_alone(_tx(spark, data_dir), rule_id)

    job.__name__ = "rule_" + rule_id.lower().replace("-", "_")
    job.__doc__ = f"Rule {rule_id} judged alone on every landed transaction."
    return job


rule_amount = _rule("RG-001")
rule_daily_limit = _rule("RG-002")
rule_frequency = _rule("RG-003")
rule_currency = _rule("RG-004")
rule_country_risk = _rule("RG-005")
rule_funds = _rule("RG-006")
rule_unusual_hour = _rule("RG-007")
rule_schema = _rule("RG-008")


def validate_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.validate_with_context(_tx(spark, data_dir))


def validate_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    return configurations.validate_configured(_tx(spark, data_dir), table(spark, data_dir, "rule_settings"))


def config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return configurations.config_comparison(_tx(spark, data_dir), table(spark, data_dir, "rule_settings"))


def config_verdict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return configurations.config_verdict_diff(_tx(spark, data_dir), table(spark, data_dir, "rule_settings"))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return configurations.rule_threshold_sweep(_tx(spark, data_dir))


def crypto_exchange_rule():
    """Example user rule: large amounts at crypto exchanges go to review,
    and, being critical, end the chain."""
    category = F.lower(fd.v("merchant_category"))
    return column_rule(
        "CX-001", CRITICA, REVIEW,
        (category == "crypto_exchange") & (fd.v("amount") > 10000),
        "merchant_category",
        F.concat(F.lit("Crypto exchange payment of "), F.format_number(fd.v("amount"), 2)),
    )


def validate_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate with a user rule placed first in the chain."""
    rules = [crypto_exchange_rule(), *build_rules()]
    df = val.validated(_tx(spark, data_dir), rules=rules)
    return df.select(*val.ROW_REF, *val.SHORT_VERDICT)


def refund_memo(memo: str | None) -> bool:
    """Example user code: a memo mentioning a refund; overlong memos are refused."""
    if memo is None:
        return False
    if len(memo) > 1000:
        raise ValueError(f"memo of {len(memo)} characters is too long to screen")
    return "refund" in memo.lower()


def validate_python_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate with arbitrary Python code as a ninth rule; errors reject only their row."""
    rule = python_rule("PY-001", ALTA, refund_memo, ["memo"], message="memo mentions a refund")
    rules = [*build_rules(), rule]
    df = val.validated(_tx(spark, data_dir), rules=rules)
    reached = F.col("rules_evaluated") == len(rules)
    return df.select(*val.ROW_REF, *val.SHORT_VERDICT, F.coalesce(raised(rule) & reached, F.lit(False)).alias("py_error"))


def verdict_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.verdict_json(_tx(spark, data_dir))


def validate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records landed in one week, with totals over all earlier-landed ones."""
    folder = run_folder(spark, "validate_incremental")
    job = incremental.IncrementalValidator(f"{folder}/results", f"{folder}/ranges")
    return job.run(spark, _tx(spark, data_dir), upto="2026-02-23T00:00:00Z", after="2026-02-16T00:00:00Z")


def revise_late_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored verdicts for the records that landed in the following week.

    The results table is written before and after; the revised rows are returned.
    """
    tx, folder = _tx(spark, data_dir), run_folder(spark, "revise_late_verdicts")
    after, upto = "2026-02-16T00:00:00Z", "2026-02-23T00:00:00Z"
    incremental.verdicts_by_copy(tx.where(F.col("landed_at") <= F.lit(after).cast("timestamp"))).write.parquet(f"{folder}/results/v=0")
    stored = spark.read.parquet(f"{folder}/results/v=0")
    incremental.late_revisions(tx, stored, after, upto).write.parquet(f"{folder}/revisions")
    revisions = spark.read.parquet(f"{folder}/revisions")
    incremental.with_revisions(stored, revisions).write.parquet(f"{folder}/results/v=1")
    return revisions.drop("copy")


def upsert_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest verdict per transaction id into a results table."""
    return incremental.upsert_latest(spark, run_folder(spark, "latest_verdicts"), _tx(spark, data_dir))


# -- sources ------------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "csv_feed")


def _messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "json_messages")


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.ingest_csv(_feed(spark, data_dir))


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_messages.ingest_json(_messages_table(spark, data_dir))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.write_quarantine(_feed(spark, data_dir), run_folder(spark, "quarantine"))


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.normalize_transactions(_feed(spark, data_dir))


def write_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results as headed CSV and return the folder read back."""
    folder = run_folder(spark, "results_csv")
    results.write_csv(val.validate_batch(_tx(spark, data_dir)), folder)
    return results.read_csv(spark, folder)


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results CSV, then reload it as the ``validation_results`` view."""
    folder = run_folder(spark, "results_csv")
    results.write_csv(val.validate_batch(_tx(spark, data_dir)), folder)
    results.load_results(spark, folder)
    return spark.table(results.RESULTS_VIEW)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.run_csv_batch(_feed(spark, data_dir), run_folder(spark, "partner_results"))


def validate_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.validate_json_messages(_messages_table(spark, data_dir))


def validate_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.validate_all_channels(
        _tx(spark, data_dir), _feed(spark, data_dir), _messages_table(spark, data_dir), stage=True
    )


def validate_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.validate_corrupt_rows(_feed(spark, data_dir), _messages_table(spark, data_dir))


# -- reports --------------------------------------------------------------------


def top_rejected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rejected_accounts(_results(spark, data_dir))


def rejection_rate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rejection_rate_long(_results(spark, data_dir))


def rejection_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rejection_rate_pivot(_results(spark, data_dir))


def top_rule_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rule_by_country(_results(spark, data_dir))


def review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_alerts(_results(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a validation run, which also logs its summary."""
    return reports.batch_summary(validate_batch(spark, data_dir))


def review_bursts_any_window(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_folder(spark)
    reviews = _results(spark, data_dir).where("validation_status = 'REVIEW'")
    # The report reads them four times.
    return reports.review_bursts_any_window(reviews.select("account_id", "timestamp", "validation_status").checkpoint())


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_daily_totals(_results(spark, data_dir))


def daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = val.with_landed_total(_tx(spark, data_dir)).select(
        "source_file", "line_no", "transaction_id", "account_id", "timestamp",
        "landed_at", F.col(fd.TOTAL).alias("daily_accumulated_usd"),
    )
    return reports.daily_limit_breaches(totals)


def rules_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rules_by_day(_results(spark, data_dir))


def schema_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.schema_problem_counts(_tx(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_transaction_ids(_tx(spark, data_dir))


# -- profiles -------------------------------------------------------------------


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(_tx(spark, data_dir))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_quality(_tx(spark, data_dir))


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_distribution(_tx(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_outliers(_tx(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_histogram(_tx(spark, data_dir))


def amount_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_box_by_type(_tx(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.weekday_volume(_tx(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hourly_volume(_tx(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.status_distribution(_results(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.amount_quantiles_approx(_tx(spark, data_dir))


def account_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.account_count_approx(_tx(spark, data_dir))


def amount_box_by_type_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.amount_box_by_type_approx(_tx(spark, data_dir))


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_accounts(_tx(spark, data_dir))


# -- rule effectiveness ---------------------------------------------------------


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.rule_violation_counts(_results(spark, data_dir))


def rule_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.rule_correlation(_results(spark, data_dir))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.rule_cooccurrence(_results(spark, data_dir))


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.account_risk_profile(_results(spark, data_dir))


def top_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.top_risk_accounts(effectiveness.account_risk_profile(_results(spark, data_dir)))


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.detection_metrics(_results(spark, data_dir))


def fraud_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.fraud_rate_by_status(_results(spark, data_dir))


def rule_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return effectiveness.rule_fraud_lift(_results(spark, data_dir))


def rule_precision_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.rule_precision_by_day(_results(spark, data_dir))


def repeat_caused_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.repeat_caused_rejections(_tx(spark, data_dir))


def recalibrate_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a daily limit per account profile, save the limits and show their effect."""
    tx, folder = _tx(spark, data_dir), run_folder(spark, "daily_limits")
    limits.segment_limits(tx).write.parquet(folder)
    return limits.limit_effects(tx, spark.read.parquet(folder))


def daily_limit_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.daily_limit_escapes(_tx(spark, data_dir))


def fraud_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.fraud_cohorts(_tx(spark, data_dir))


def review_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.review_capacity(_results(spark, data_dir))


def supplied_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the supplied daily counts; the share of doubtful rows per file is written beside."""
    tx = _tx(spark, data_dir)
    folder = run_folder(spark, "supplied_count_check")
    monitoring.supplied_count_check(tx).write.parquet(f"{folder}/account_days")
    checked = spark.read.parquet(f"{folder}/account_days")
    monitoring.doubtful_rows_by_file(tx, checked).write.parquet(f"{folder}/files")
    return checked


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud score, save it with its features, score every row."""
    return fraud_model.train_fraud_score(_tx(spark, data_dir), run_folder(spark, "fraud_model")).scores


# -- streams --------------------------------------------------------------------


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return online.message_stream(spark, f"{data_dir.rstrip('/')}/json_messages.parquet")


def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    return folder, f"{checkpoint_folder(spark)}/{folder.rsplit('/', 2)[-2]}-{folder.rsplit('-', 1)[-1]}"


def _run_verdict_stream(spark: SparkSession, data_dir: str, job: str) -> str:
    folder, cp = _stream_folders(spark, job)
    sink = f"{folder}/verdicts"
    online.run_to_end(lambda: online.append_to(online.verdict_stream(_messages(spark, data_dir)), sink, f"{cp}/v"))
    return sink


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the online stream with caller totals; verdicts appended to a sink."""
    sink = _run_verdict_stream(spark, data_dir, "stream_validate")
    return spark.read.parquet(sink).select(*online.VERDICT_COLUMNS)


def stream_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the online stream with day totals that it keeps itself."""
    folder, cp = _stream_folders(spark, "stream_daily_limit")
    online.run_to_end(lambda: day_totals.keep_daily_limit(_messages(spark, data_dir), folder, cp))
    return day_totals.verdicts(spark, folder)


def stream_cross_channel_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the online stream with day totals that count core records landed by then."""
    folder, cp = _stream_folders(spark, "stream_cross_channel_limit")
    online.run_to_end(lambda: day_totals.keep_cross_channel_limit(
        _messages(spark, data_dir), lambda: _tx(spark, data_dir), folder, cp))
    return day_totals.verdicts(spark, folder)


def stream_trailing_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each message that gives its account more than three reviews in 24 hours."""
    folder, cp = _stream_folders(spark, "stream_trailing_review_alerts")
    found = alerts.trailing_review_alerts(online.verdict_stream(_messages(spark, data_dir)))
    online.run_to_end(lambda: online.append_to(found, f"{folder}/alerts", cp))
    return spark.read.schema(found.schema).parquet(f"{folder}/alerts")


def stream_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score online messages for fraud with models trained at set times; scores appended to a sink."""
    folder, cp = _stream_folders(spark, "stream_fraud_score")
    fraud_scores.train_models(_tx(spark, data_dir), fraud_scores.TRAINING_TIMES, f"{folder}/models")
    scored = fraud_scores.scored_messages(_messages(spark, data_dir), fraud_scores.trained_models(spark, f"{folder}/models"))
    online.run_to_end(lambda: online.append_to(scored, f"{folder}/scores", cp))
    return spark.read.schema(scored.schema).parquet(f"{folder}/scores")


def stream_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 24-hour review alerts, from further queries over the verdict sink.

    Alerts of closed windows are appended once, when the watermark passes their
    end; those of windows still open come from the table of current counts.
    """
    sink = _run_verdict_stream(spark, data_dir, "stream_review_alerts")
    folder, cp = _stream_folders(spark, "stream_review_alerts_counts")
    verdicts = spark.readStream.schema(spark.read.parquet(sink).schema).parquet(sink)
    keys = ["window_start", "window_end", "account_id"]
    ended = online.review_alert_counts(verdicts).where("reviews > 3")
    online.run_to_end(lambda: online.append_to(ended, f"{folder}/closed", f"{cp}/closed"))
    online.run_to_end(lambda: online.upsert_batches(online.review_alert_counts(verdicts), f"{folder}/counts", f"{cp}/open", keys))
    closed = spark.read.schema(ended.schema).parquet(f"{folder}/closed")
    current = online.latest_rows(spark, f"{folder}/counts", keys)
    return online.with_open_alerts(closed, current.where("reviews > 3"))


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live status counts per event hour, kept in a result table."""
    folder, cp = _stream_folders(spark, "stream_status_counts")
    verdicts = online.verdict_stream(_messages(spark, data_dir))
    online.run_to_end(lambda: online.upsert_batches(online.status_counts(verdicts), f"{folder}/counts", cp, ["hour_start"]))
    return online.latest_rows(spark, f"{folder}/counts", ["hour_start"])


def stream_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running violations per rule over the online stream."""
    folder, cp = _stream_folders(spark, "stream_rule_counts")
    verdicts = online.verdict_stream(_messages(spark, data_dir))
    online.run_to_end(lambda: online.upsert_batches(online.rule_counts(verdicts), f"{folder}/counts", cp, ["_key"]))
    return online.rule_counts_long(online.latest_rows(spark, f"{folder}/counts", ["_key"]))


def stream_quarantine_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter sink of unreadable online messages."""
    folder, cp = _stream_folders(spark, "stream_quarantine")
    sink = f"{folder}/dead_letters"
    online.run_to_end(lambda: online.append_to(online.corrupt_messages(_messages(spark, data_dir)), sink, cp))
    return spark.read.parquet(sink)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship batch validation as a lazy DataFrame."""
    use_utc(spark)
    return val.validate_batch(_tx(spark, data_dir))
