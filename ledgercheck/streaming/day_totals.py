"""Online messages judged against day totals that the stream keeps itself.

Each micro-batch is one distributed job. What is known of an account's day so
far, the batch's messages and everything else that counts are rows of one
running sum, which cuts busy account-days into slices. The new totals go to a
table that the next batch reads, and the verdicts to a folder per batch, so a
batch that runs again after a failure replaces its own output.

Messages must arrive in the order of ``received_at``, ties by ``msg_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import fields as fd
from ..operators.rules import build_rules
from ..operators.running_total import SLICE_ROWS, contribution, with_running_sums
from ..plans.channels import error_verdict
from ..plans.validation import run_stamp, with_verdicts
from ..sources.json_messages import ingest_json
from .batch_table import SNAPSHOT_EVERY, current_rows, write_changes

KEPT_DAYS = 3
STALE_DAYS = 7
GROUP = ["account_id", "day"]
PLACE = ["at", "msg_id"]
VERDICT = ("validation_status", "violated_rules", "rules_evaluated")


def start(messages: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], available_now: bool = True) -> StreamingQuery:
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdicts that a stream of this module has written to ``folder``."""
    return spark.read.parquet(f"{folder}/verdicts").drop("batch_id")


def _typed(batch: DataFrame) -> DataFrame:
    """Messages with typed fields, their place in the order of arrival, and what they add to their day."""
    typed = fd.with_text_fields(ingest_json(batch.withColumn("daily_accumulated_usd", F.lit(None).cast("double"))))
    timed = ~F.col("corrupt") & fd.v("timestamp").isNotNull()
    return typed.drop("daily_accumulated_usd").withColumns({
        "at": F.col("received_at"), "day": F.when(timed, F.to_date(fd.v("timestamp"))), "own": contribution(fd.v("amount")),
    }).persist(StorageLevel.MEMORY_AND_DISK)


def _judged(rows: DataFrame, total: Column, rules: list) -> DataFrame:
    judged = with_verdicts(rows.withColumn(fd.TOTAL, total), rules, run_stamp())
    unread = {k: F.when(F.col("corrupt"), v).otherwise(F.col(k)) for k, v in error_verdict().items()}
    return judged.withColumns({**unread, "daily_accumulated_usd": F.when(~F.col("corrupt"), F.col(fd.TOTAL))})


# -- totals of the online messages alone ----------------------------------------


def keep_daily_limit(messages: DataFrame, folder: str, checkpoint: str, config: Mapping | None = None,
                     slice_rows: int = SLICE_ROWS, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Judge messages with their account's day total so far; caller totals are ignored.

    A message is late when its day is more than two days before the newest one
    that its account had sent by then. It counts alone, and such days are dropped.
    """
    rules, spark = build_rules(config), messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _typed(batch)
        known = current_rows(spark, f"{folder}/totals", GROUP, before=batch_id)
        events, changes = _with_stored(rows, known, slice_rows)
        late = F.col("closed") > 0
        total = F.when(F.col("day").isNull() | late, F.col("own")).otherwise(F.col("total"))
        _judged(events, total, rules).select(
            "msg_id", "account_id", "day", "daily_accumulated_usd", (F.col("day").isNotNull() & late).alias("late"), *VERDICT
        ).write.mode("overwrite").parquet(f"{folder}/verdicts/batch_id={batch_id}")
        write_changes(changes, f"{folder}/totals", batch_id, GROUP, snapshot_every, _newest_days)
        rows.unpersist()

    return start(messages, checkpoint, handle)


def _with_stored(rows: DataFrame, known: DataFrame | None, slice_rows: int) -> tuple[DataFrame, DataFrame]:
    """Messages with ``total`` and ``closed`` (above 0: late), and the totals that they change.

    A day is closed by the first message of a day at least ``KEPT_DAYS`` later. That
    closing is an event of the day's group like its stored total: whatever comes
    after it in the order is late.
    """
    place = F.struct(*PLACE)
    timed = rows.where(F.col("day").isNotNull())
    seen = timed.groupBy(*GROUP).agg(F.min(place).alias("first"))
    none = F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("msg_id"))
    stored = None
    if known is not None:
        seen = seen.unionByName(known.select(*GROUP, none.alias("first"))).groupBy(*GROUP).agg(F.min("first").alias("first"))
        stored = known.select(*GROUP, F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("msg_id"),
                              F.col("total").alias("adds"), F.lit(0).alias("closes"))
    newer = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(KEPT_DAYS, Window.unboundedFollowing)
    closings = seen.withColumn("closed_by", F.min("first").over(newer)).where(F.col("closed_by").isNotNull()).select(
        *GROUP, "closed_by.at", "closed_by.msg_id", F.lit(0.0).alias("adds"), F.lit(1).alias("closes"))
    events = rows.withColumns({"adds": F.when(F.col("day").isNull(), 0.0).otherwise(F.col("own")), "closes": F.lit(0), "message": F.lit(True)})
    for more in (closings, stored):
        events = events if more is None else events.unionByName(more, allowMissingColumns=True)
    # Messages without a day need no total; a hash spreads them.
    events = events.withColumn("spread", F.when(F.col("day").isNull(), F.xxhash64("msg_id")).otherwise(F.lit(0).cast("long")))
    summed = with_running_sums(events, [*GROUP, "spread"], PLACE, {"total": "adds", "closed": "closes"}, slice_rows).where("message")
    changes = summed.where(F.col("day").isNotNull() & (F.col("closed") == 0)).groupBy(*GROUP).agg(F.max("total").alias("total"))
    return summed, changes


def _newest_days(totals: DataFrame) -> DataFrame:
    newest = F.max("day").over(Window.partitionBy("account_id"))
    return totals.withColumn("newest", newest).where(F.datediff("newest", "day") < KEPT_DAYS).drop("newest")


# -- totals that count landed core records too ----------------------------------


def keep_cross_channel_limit(messages: DataFrame, landed: Callable[[], DataFrame], folder: str, checkpoint: str,
                             config: Mapping | None = None, slice_rows: int = SLICE_ROWS,
                             snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Judge messages with a day total over online messages and core records landed by then.

    ``landed`` reads the landed table anew for each batch, which takes the records
    landed since the last one. A message whose day is more than ``STALE_DAYS`` from
    the day of its arrival counts alone; older days are dropped.
    """
    rules, spark = build_rules(config), messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _typed(batch)
        known = current_rows(spark, f"{folder}/totals", GROUP, before=batch_id)
        first, last = rows.agg(F.min(F.unix_micros("at")), F.max(F.unix_micros("at"))).first()
        if last is not None:
            first, last = (F.timestamp_micros(F.lit(t)) for t in (first, last))
            events = _with_landed(rows, _landed_since(landed(), known, first, last), known)
            summed = with_running_sums(events, [*GROUP, "spread"], PLACE, {"core_usd": "core", "online_usd": "online"}, slice_rows).where("message")
            counted = F.col("day").isNotNull() & ~F.col("stale")
            core = F.when(counted, F.col("core_usd")).otherwise(F.when(~F.col("corrupt"), 0.0))
            total = F.when(counted, F.col("core_usd") + F.col("online_usd")).otherwise(F.col("own"))
            _judged(summed.withColumn("core_usd", core), total, rules).select(
                "msg_id", F.when(~F.col("corrupt"), F.col("account_id")).alias("account_id"), "day", "core_usd", "daily_accumulated_usd", "stale", *VERDICT
            ).write.mode("overwrite").parquet(f"{folder}/verdicts/batch_id={batch_id}")
            changes = events.where(~F.col("stale") & F.col("day").isNotNull()).groupBy(*GROUP).agg(
                F.sum("core").alias("core"), F.sum("online").alias("online"), F.max("at").alias("changed")
            ).where("changed is not null").select(*GROUP, "core", "online", last.alias("upto"))
            write_changes(changes, f"{folder}/totals", batch_id, GROUP, snapshot_every, _recent_days)
        rows.unpersist()

    return start(messages, checkpoint, handle)


def _landed_since(landed: DataFrame, known: DataFrame | None, first: Column, last: Column) -> DataFrame:
    """Core contributions by account, day and landing that the stored totals lack, up to ``last``."""
    since = known.agg(F.max(F.unix_micros("upto"))).first()[0] if known is not None else None
    if since is not None:
        landed = landed.where(F.col("landed_at") > F.timestamp_micros(F.lit(since)))
    needed = landed.where((F.col("landed_at") <= last) & (F.col("timestamp") >= F.date_trunc("day", first) - F.make_dt_interval(F.lit(STALE_DAYS))))
    return needed.groupBy("account_id", F.to_date("timestamp").alias("day"), F.col("landed_at").alias("at")).agg(
        F.sum(contribution(F.col("amount"))).alias("core"))


def _with_landed(rows: DataFrame, landed: DataFrame, known: DataFrame | None) -> DataFrame:
    """Messages, landings and stored totals as events; a landing comes before messages of its instant."""
    stale = F.coalesce(F.abs(F.datediff("day", F.to_date("at"))) > STALE_DAYS, F.lit(False))
    zero = F.lit(0.0)
    events = rows.withColumns({"message": F.lit(True), "stale": stale, "core": zero}).withColumn(
        "online", F.when(F.col("stale") | F.col("day").isNull(), zero).otherwise(F.col("own")))
    nobody = F.lit(None).cast("long").alias("msg_id")
    others = landed.select(*GROUP, "at", nobody, "core", zero.alias("online"), F.lit(False).alias("stale"))
    if known is not None:
        others = others.unionByName(known.select(*GROUP, F.lit(None).cast("timestamp").alias("at"), nobody, "core", "online", F.lit(False).alias("stale")))
    events = events.unionByName(others, allowMissingColumns=True)
    alone = F.col("day").isNull() | F.col("stale")
    return events.withColumn("spread", F.when(alone, F.xxhash64("msg_id")).otherwise(F.lit(0).cast("long")))


def _recent_days(totals: DataFrame) -> DataFrame:
    newest = totals.agg(F.max("upto").alias("newest"))  # one row
    return totals.crossJoin(F.broadcast(newest)).where(F.datediff(F.to_date("newest"), "day") <= STALE_DAYS).drop("newest")
