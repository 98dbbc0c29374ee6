"""Predictive scores: held-out accuracy and output shape."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart import jobs


def _auc(df, score, label):
    data = df.select(F.col(score).alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator().evaluate(data)


def test_late_delivery_scores(spark, sf001):
    scored = jobs.late_delivery_model(spark, sf001)
    truth = jobs.order_delivery_times(spark, sf001).select("order_id", "is_late")
    joined = scored.join(truth, "order_id")
    assert scored.count() == truth.count() == joined.count()
    assert joined.where("p_late < 0 or p_late > 1").count() == 0
    held = joined.where("in_holdout and is_late is not null")
    assert held.count() > 0
    assert _auc(held, "p_late", "is_late") >= 0.80


def test_low_review_scores(spark, sf001):
    scored = jobs.low_review_model(spark, sf001)
    assert scored.select("order_id", "review_score").distinct().count() == scored.count()
    held = scored.where("in_holdout").withColumn("low", F.col("review_score") <= 2)
    assert _auc(held, "p_low", "low") >= 0.58
