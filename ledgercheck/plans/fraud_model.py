"""A supervised fraud score learned from the ``is_flagged`` label.

It complements the rules: a regularised logistic regression (Spark ML, on
standardised features) over the validated transactions' numeric fields, day
totals, hourly bursts, rule flags and verdict gives every transaction a
probability-like score. Labelled rows whose stripped
transaction id falls in a fixed fifth by a stable hash are held out and never
trained on; the held-out area under the ROC curve is reported beside that of
the strict verdict. The memo text is not a feature.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators import fields as fd
from ..operators.rules import DEFAULT_CONFIG, RULE_IDS
from ..session import checkpoint_folder
from .effectiveness import flag
from .validation import ROW_REF, validated

log = logging.getLogger("ledgercheck")

HOLDOUT_BUCKETS = 5


def held_out(transaction_id: Column) -> Column:
    """The fixed fifth of ids (stripped) kept out of training."""
    return F.pmod(F.xxhash64(clean_text(transaction_id)), F.lit(HOLDOUT_BUCKETS)) == 0


def _finite(c: Column) -> Column:
    """Signed log scale; null and infinite values become fixed sentinels."""
    x = c.cast("double")
    scaled = F.signum(x) * F.log1p(F.abs(x))
    return F.when(x.isNull(), F.lit(-1.0)).when(F.abs(x) == float("inf"), F.lit(50.0)).otherwise(scaled)


def with_burst_counts(df: DataFrame) -> DataFrame:
    """Transactions of the same account in the same UTC hour (bursts).

    ``df`` is a landed table. Hours are counted first, so no task holds all rows
    of one; rows without a timestamp have no count and are spread by their line.
    """
    hour = F.unix_micros(F.date_trunc("hour", "timestamp"))
    nowhere = -1 - F.pmod(F.xxhash64("source_file", "line_no"), F.lit(1 << 40))
    counts = df.where(F.col("timestamp").isNotNull()).groupBy(
        F.col("account_id").alias("_l_account"), hour.alias("_l_hour")
    ).agg(F.count(F.lit(1)).alias("_l_count"))
    same = F.col("account_id").eqNullSafe(F.col("_l_account")) & (F.coalesce(hour, nowhere) == F.col("_l_hour"))
    found = F.when(F.col("timestamp").isNotNull(), F.col("_l_count"))
    return df.join(counts, same, "left").withColumn("_l_burst", found).drop("_l_account", "_l_hour", "_l_count")


def feature_columns(df: DataFrame) -> dict[str, Column]:
    """Feature name -> expression over validated rows."""
    ts = fd.v("timestamp")
    risky = DEFAULT_CONFIG["RG-005"]["high_risk_countries"]
    feats = {
        "f_high_risk_country": F.upper(fd.v("country_code")).isin(*risky).cast("double"),
        "f_young_account": (fd.v("account_age_days") < 30).cast("double"),
        "f_burst": F.coalesce(F.col("_l_burst").cast("double"), F.lit(0.0)),
        "f_amount": _finite(fd.v("amount")),
        "f_balance": _finite(fd.v("balance_before")),
        "f_amount_over_balance": F.coalesce(
            F.try_divide(fd.v("amount"), F.greatest(F.abs(fd.v("balance_before")), F.lit(1.0))), F.lit(-1.0)),
        "f_day_total": _finite(F.col(fd.TOTAL)),
        "f_age": F.coalesce(fd.v("account_age_days").cast("double"), F.lit(-1.0)),
        "f_count": F.coalesce(fd.v("daily_tx_count").cast("double"), F.lit(-1.0)),
        "f_hour": F.coalesce(F.hour(ts).cast("double"), F.lit(-1.0)),
        "f_weekday": F.coalesce(F.weekday(ts).cast("double"), F.lit(-1.0)),
        "f_debit": F.upper(fd.v("transaction_type")).isin("WITHDRAWAL", "TRANSFER").cast("double"),
        "f_rejected": (F.col("validation_status") == "REJECTED").cast("double"),
        "f_review": (F.col("validation_status") == "REVIEW").cast("double"),
        "f_rules_evaluated": F.col("rules_evaluated").cast("double"),
    }
    for r in RULE_IDS:
        feats["f_" + r.lower().replace("-", "_")] = flag(r).cast("double")
    return {k: _bounded(F.coalesce(v, F.lit(0.0))) for k, v in feats.items()}


def _bounded(x: Column) -> Column:
    """NaN and infinities become fixed finite values, as the learner needs."""
    inf = float("inf")
    return F.when(F.isnan(x), F.lit(-1.0)).when(x == inf, F.lit(50.0)).when(x == -inf, F.lit(-50.0)).otherwise(x)


def fitted(train: DataFrame, names: list[str], max_iter: int = 100, reg_param: float = 0.01) -> PipelineModel:
    """A logistic regression of ``label`` on the standardised features ``names``."""
    assembler = VectorAssembler(inputCols=names, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    learner = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[assembler, scaler, learner]).fit(train)


@dataclass(frozen=True)
class LinearScore:
    """A fitted model as numbers: each feature less its mean, times its weight."""

    intercept: float
    features: list[str]
    means: list[float]
    weights: list[float]

    @staticmethod
    def of(model: PipelineModel, names: list[str]) -> LinearScore:
        scaler, learner = model.stages[1], model.stages[2]
        deviations = scaler.std.toArray()
        weights = [float(w / sd) if sd > 0 else 0.0 for w, sd in zip(learner.coefficients.toArray(), deviations)]
        return LinearScore(float(learner.intercept), names, [float(m) for m in scaler.mean.toArray()], weights)

    def column(self) -> Column:
        """The probability as a Column expression.

        Scoring stays inside the JVM's generated code and needs no model object
        in the plan.
        """
        z = F.lit(self.intercept)
        for name, mean, weight in zip(self.features, self.means, self.weights):
            if weight != 0:
                z = z + F.lit(weight) * (F.col(name) - F.lit(mean))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


@dataclass
class FraudScore:
    scores: DataFrame
    model: PipelineModel
    features: list[str]
    holdout_auc: float
    rules_auc: float


def train_fraud_score(transactions: DataFrame, model_folder: str | None = None,
                      config: Mapping | None = None, max_iter: int = 100, reg_param: float = 0.01) -> FraudScore:
    """Train on labelled, non-held-out rows; score every row.

    The model and its feature list are saved to ``model_folder`` when given.
    """
    checkpoint_folder(transactions.sparkSession)
    base = validated(with_burst_counts(transactions), config)
    feats = feature_columns(base)
    rows = base.withColumns(feats).withColumns(
        {"_l_holdout": held_out(F.col("transaction_id")),
         "label": F.col("is_flagged").cast("double")}
    )
    names = list(feats)
    # Fitting, two evaluations and scoring all read these rows.
    rows = rows.select(*ROW_REF, *names, "_l_holdout", "label").checkpoint()
    train = rows.where(F.col("label").isNotNull() & ~F.col("_l_holdout"))
    model = fitted(train, names, max_iter, reg_param)
    scored = rows.withColumn("fraud_score", LinearScore.of(model, names).column())
    test = scored.where(F.col("label").isNotNull() & F.col("_l_holdout"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score",
                                              metricName="areaUnderROC")
    auc = evaluator.evaluate(test)
    rules_auc = evaluator.setRawPredictionCol("f_rejected").evaluate(test)
    log.info("fraud score: held-out AUC %.4f, strict verdict AUC %.4f", auc, rules_auc)
    if model_folder:
        model.write().save(f"{model_folder}/model")
        spark = transactions.sparkSession
        meta = json.dumps({"features": names, "holdout_auc": auc, "rules_auc": rules_auc})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").text(
            f"{model_folder}/features")
    out = scored.select(*ROW_REF, F.col("fraud_score").cast("double").alias("fraud_score"))
    return FraudScore(out, model, names, auc, rules_auc)
