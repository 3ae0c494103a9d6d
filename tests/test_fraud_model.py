"""The fraud score beats the strict verdict on held-out labelled rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgercheck.plans import fraud_model

from .conftest import data


@pytest.mark.parametrize("data_set", ["odd", "sf0.001"])
def test_score_beats_strict_verdict(spark, data_set, folder):
    tx = spark.read.parquet(f"{data(data_set)}/transactions.parquet")
    result = fraud_model.train_fraud_score(tx, model_folder=folder)
    assert result.holdout_auc >= result.rules_auc
    scores = result.scores
    assert scores.count() == tx.count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1) | F.col("fraud_score").isNull()).count() == 0
    assert spark.read.text(f"{folder}/features").count() == 1
