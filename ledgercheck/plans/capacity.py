"""How many manual reviews an hour a compliance team must be able to make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_folder

WITHIN_HOURS = 24
TRIALS = 64


def review_arrivals(results: DataFrame) -> DataFrame:
    """Cases per hour of landing: ``at``, in hours since 1970, and ``arrived``.

    A case is a landed record that is, or of which a copy is, sent to review.
    """
    cases = results.where("validation_status = 'REVIEW'").groupBy("source_file", "line_no").agg(F.min("landed_at").alias("landed_at"))
    hour = F.floor(F.unix_seconds("landed_at") / 3600)
    return cases.groupBy(hour.alias("at")).agg(F.count("*").alias("arrived"))


def least_capacity(arrivals: DataFrame, within: int = WITHIN_HOURS, trials: int = TRIALS) -> int | None:
    """The least number of cases an hour with which each is handled within ``within`` hours.

    Cases of the hours i to j take the hours i + 1 to j + ``within`` at most. A number
    is enough if, for every j, the cases that have come since any i exceed what
    is handled from i to j by no more than ``within`` hours of work. That takes one running
    minimum over the hours. ``trials`` numbers are tried at once, each in its own
    window, and the gap between the last too small one and the first large
    enough one is searched again.
    """
    most = arrivals.agg(F.max("arrived")).first()[0]
    if most is None:
        return None
    low, high = 0, most  # too small; enough, for an hour's cases then take one hour
    upto = Window.partitionBy("per_hour").orderBy("at")
    while high - low > 1:
        step = -(-(high - low) // trials)
        tried = arrivals.withColumn("per_hour", F.explode(F.sequence(F.lit(low + step), F.lit(high), F.lit(step)).cast("array<bigint>")))
        came = tried.withColumn("came", F.sum("arrived").over(upto))
        spare = F.col("came") - F.col("per_hour") * F.col("at")
        behind = spare - F.min(spare - F.col("arrived")).over(upto)
        enough = came.withColumn("behind", behind).groupBy("per_hour").agg(F.max("behind").alias("behind")).where(
            F.col("behind") <= F.col("per_hour") * within)
        high = enough.agg(F.min("per_hour")).first()[0] or high
        low = max(low, high - step)
    return high


def review_capacity(results: DataFrame, within: int = WITHIN_HOURS) -> DataFrame:
    """The least capacity, and hour by hour the queue that it leaves.

    One row per hour from the first arrival to the hour in which the last case is
    handled. A case can be handled from the hour after its arrival on, the longest-waiting
    first. The windows run over one row per hour, however many cases there are.
    """
    checkpoint_folder(results.sparkSession)
    arrivals = review_arrivals(results).checkpoint()
    per_hour = least_capacity(arrivals, within)
    hours = arrivals.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", F.col("last") + within)).alias("at"))
    rows = hours.join(arrivals, "at", "left").select(
        "at", F.coalesce("arrived", F.lit(0)).alias("arrived"), F.lit(per_hour).cast("bigint").alias("per_hour"))
    upto = Window.partitionBy("per_hour").orderBy("at")
    rows = rows.withColumn("spare", F.sum("arrived").over(upto) - F.col("per_hour") * F.col("at"))
    rows = rows.withColumn("waiting", F.col("spare") - F.min(F.col("spare") - F.col("arrived")).over(upto))
    rows = rows.withColumn("handled", F.coalesce(F.lag("waiting").over(upto), F.lit(0)) + F.col("arrived") - F.col("waiting"))
    to_come = F.sum("handled").over(upto.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.withColumn("to_come", to_come).where("to_come > 0").select(
        F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "arrived", "handled", "waiting", "per_hour")
