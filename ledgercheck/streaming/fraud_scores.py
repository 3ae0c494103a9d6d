"""Fraud scores for online messages, from models retrained at set times.

A model learns from the labelled transactions landed before its time and scores the
messages received from then until the next one. Models are rows of a table, each
with its training time and its features. A stream scores with the models that are in
the table when it starts; to take up a new one, train it, stop the stream and start
it again from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fields as fd
from ..operators.rules import build_rules
from ..plans.fraud_model import LinearScore, feature_columns, fitted
from ..plans.validation import with_verdicts, without_total
from ..session import checkpoint_folder
from ..sources.json_messages import ingest_json

# These look at an account's other transactions, which a single message does not show.
FROM_OTHER_ROWS = ("f_burst", "f_day_total")
TRAINING_TIMES = tuple(datetime(2026, 2, day, tzinfo=timezone.utc) for day in (9, 16, 23))
MODEL_SCHEMA = "trained_at timestamp, intercept double, features array<string>, means array<double>, weights array<double>"


def with_features(typed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Judge rows with typed fields one by one and add their features, which are named."""
    judged = with_verdicts(without_total(typed), build_rules())
    found = {name: c for name, c in feature_columns(judged).items() if name not in FROM_OTHER_ROWS}
    return judged.withColumns(found), list(found)


def train_models(transactions: DataFrame, times: Sequence[datetime], folder: str) -> None:
    """Append a model for each of ``times`` to the table ``folder``.

    A time before which no fraud, or nothing else, was labelled gets no model.
    """
    spark = transactions.sparkSession
    checkpoint_folder(spark)
    labelled = transactions.where(F.col("is_flagged").isNotNull() & (F.col("landed_at") < F.lit(max(times))))
    rows, names = with_features(fd.with_typed_fields(labelled))
    rows = rows.select("landed_at", F.col("is_flagged").cast("double").alias("label"), *names).checkpoint()
    for time in times:
        train = rows.where(F.col("landed_at") < F.lit(time))
        if train.agg(F.count_distinct("label")).first()[0] == 2:
            model = LinearScore.of(fitted(train, names), names)
            row = (time, model.intercept, model.features, model.means, model.weights)
            spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def trained_models(spark: SparkSession, folder: str) -> list[tuple[datetime, LinearScore]]:
    """The models of a table, oldest first."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(folder).withColumn("seconds", F.unix_micros("trained_at") / 1e6).orderBy("seconds")
    return [(datetime.fromtimestamp(r.seconds, timezone.utc), LinearScore(r.intercept, r.features, r.means, r.weights)) for r in rows.collect()]


def scored_messages(messages: DataFrame, models: Sequence[tuple[datetime, LinearScore]]) -> DataFrame:
    """``msg_id``, ``model_at`` and ``fraud_score`` of each message; works on streams.

    The newest model not after ``received_at`` scores a message. Without one, and for
    an unreadable body, the score is null. Missing and unusable fields have features
    of their own. The label that a message carries is removed before it is judged.
    """
    raw = ingest_json(messages).withColumn("is_flagged", F.lit(None).cast("string"))
    rows, _ = with_features(fd.with_text_fields(raw))
    # Past this count no filter on the score is pushed, which would repeat every feature's expression in it.
    rows = rows.observe("scored_messages", F.count(F.lit(1)).alias("messages"))
    model_at, score = F.lit(None).cast("timestamp"), F.lit(None).cast("double")
    for time, model in models:
        since = F.col("received_at") >= F.lit(time)
        model_at = F.when(since, F.lit(time)).otherwise(model_at)
        score = F.when(since, model.column()).otherwise(score)
    return rows.select("msg_id", model_at.alias("model_at"), F.when(~F.col("corrupt"), score).alias("fraud_score"))
