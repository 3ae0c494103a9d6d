"""Streaming validation of online JSON transaction messages.

* ``verdict_stream``: stateless; each message is validated with the caller's
  day total (or its own amount), like the batch of online requests.
* ``review_alert_counts``: reviews per account in 24-hour windows sliding by
  the hour, over the verdict sink, with a 24-hour watermark.
* ``status_counts`` / ``rule_counts``: live aggregates.
* ``corrupt_messages``: the dead-letter stream.

Sinks: verdicts and dead letters are appended to Parquet with a checkpoint,
so a restarted query emits each message exactly once. Aggregates are kept in a
:mod:`.batch_table`; ``latest_rows`` reads the current value per key. Streams that
keep day totals are in :mod:`.day_totals`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import fields as fd
from ..operators.rules import RULE_IDS
from ..plans.channels import validated_json
from ..plans.validation import SHORT_VERDICT
from ..session import use_utc
from ..sources.json_messages import corrupt_messages as _corrupt_messages
from .batch_table import current_rows, write_changes

MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp, body string, daily_accumulated_usd double"
VERDICT_COLUMNS = ("msg_id", "transaction_id", *SHORT_VERDICT, "verdict")


def batch_time() -> Column:
    """Evaluation time of the current micro-batch, to the second, UTC."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files: ``path`` is their folder, or a single file."""
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that only the path itself matches lets a stream read a file as well as a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def verdict_stream(messages: DataFrame, config: Mapping | None = None) -> DataFrame:
    """One verdict row per message, with the event fields alerts need."""
    judged = validated_json(messages, config, evaluated_at=batch_time())
    return judged.select(
        "msg_id", fd.v("transaction_id").alias("transaction_id"), *SHORT_VERDICT, "verdict",
        F.col("account_id"), fd.v("timestamp").alias("event_ts"), fd.v("amount").alias("amount"),
        "received_at",
    )


def append_to(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
              name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet sink with exactly-once file output."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def upsert_batches(df: DataFrame, table: str, checkpoint: str, keys: list[str], available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` up to date with the aggregate rows that each micro-batch changes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table, batch_id, keys)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current row per key of a table written by ``upsert_batches``."""
    return current_rows(spark, table, keys)


# ---------------------------------------------------------------------------
# Aggregates over the verdict stream
# ---------------------------------------------------------------------------


def review_alert_counts(verdicts: DataFrame, hours: int = 24, slide_hours: int = 1) -> DataFrame:
    """REVIEW verdicts per account in sliding windows, watermarked at ``hours``."""
    reviews = verdicts.where((F.col("validation_status") == "REVIEW") & F.col("event_ts").isNotNull())
    return (
        reviews.withWatermark("event_ts", f"{hours} hours")
        .groupBy(F.window("event_ts", f"{hours} hours", f"{slide_hours} hour"), "account_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("amount").alias("total_amount"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "account_id", "reviews", "total_amount")
    )


def with_open_alerts(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Alerts of closed windows as emitted, and current ones for all other windows."""
    key = (closed["window_start"] == current["window_start"]) & closed["account_id"].eqNullSafe(current["account_id"])
    return closed.unionByName(current.join(closed, key, "left_anti"))


def status_counts(verdicts: DataFrame) -> DataFrame:
    """Messages per status and event hour (null hour: no usable timestamp)."""
    status = F.col("validation_status")
    return verdicts.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        *[F.count_if(status == s).alias(s.lower()) for s in ("APPROVED", "REVIEW", "REJECTED", "ERROR")]
    )


def rule_counts(verdicts: DataFrame) -> DataFrame:
    """Messages listing each rule, one running row."""
    listed = F.split(F.col("violated_rules"), r"\|")
    return verdicts.agg(
        *[F.count_if(F.array_contains(listed, F.lit(r))).alias(r.lower().replace("-", "_")) for r in RULE_IDS]
    ).withColumn("_key", F.lit(1))


def rule_counts_long(wide: DataFrame) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(r).alias("rule_id"), F.col(r.lower().replace("-", "_")).alias("violations"))
                     for r in RULE_IDS])
    return wide.select(F.inline(rows))


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Dead letters: messages that are not one JSON object, with the reason."""
    return _corrupt_messages(messages)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed everything available."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
