"""Shared pieces of the learning jobs: labels, smoothed rates and model fitting.

Features are built with ordinary grouped aggregations and joins, and the
models are Spark ML pipelines, so fitting runs as distributed passes over the
training rows (logistic regression aggregates its gradients over the
partitions); nothing is gathered on the driver but the fitted coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.feedback_text import feedback_status

ENGAGED = ("opened", "clicked")
NOT_ENGAGED = ("ignored", "unsubscribed")

# Weight of the overall rate in a smoothed per-key rate, in pseudo-observations.
PRIOR_WEIGHT = 10.0


def engagement_label(feedback: Column) -> Column:
    """1 for opened/clicked, 0 for ignored/unsubscribed, null for comments and no answer."""
    status = feedback_status(feedback)
    return F.when(status.isin(*ENGAGED), F.lit(1.0)).when(status.isin(*NOT_ENGAGED), F.lit(0.0))


def held_out(key: Column, share: float = 0.2, seed: int = 7) -> Column:
    """Deterministic split: true for about ``share`` of the keys, the same on every run."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1000)) < F.lit(int(share * 1000))


def smoothed_rate(hits: Column, trials: Column, prior: Column, weight: float = PRIOR_WEIGHT) -> Column:
    """(hits + weight * prior) / (trials + weight): a rate pulled towards the prior when trials are few."""
    return (hits + F.lit(weight) * prior) / (trials + F.lit(weight))


def fit_classifier(train: DataFrame, features: Sequence[str], label: str = "label") -> PipelineModel:
    """Standardised logistic regression over the named numeric columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    model = LogisticRegression(
        featuresCol="_features", labelCol=label, predictionCol="_prediction", probabilityCol="_probability",
        rawPredictionCol="_raw_prediction", maxIter=50, regParam=0.01,
    )
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def positive_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """The frame with the model's probability of the positive class as column ``name``."""
    scored = model.transform(df)
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop(
        "_raw", "_features", "_raw_prediction", "_probability", "_prediction"
    )


def area_under_roc(model: PipelineModel, df: DataFrame, label: str = "label") -> float:
    """Area under the ROC curve of the model on labelled rows."""
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="_raw_prediction")
    return evaluator.evaluate(model.transform(df))
