"""Logistic regression on named columns, shared by the models that predict probabilities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.operators.joins import union_by_name
from plantlake.session import materialize


def fit_logistic(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: str,
    weight: Column,
    ridge: float,
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts a boolean ``label`` from non-null ``features``.

    One pseudo-observation of weight 0.5 is added per class as a prior, so a model can be fitted
    even for a plant with little or no history.
    """
    observed = examples.select(
        F.array(*(feature.cast("double") for feature in features.values())).alias(
            "features"
        ),
        F.col(label).cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)).alias("features"),
        F.col("id").cast("double").alias("label"),
        F.lit(0.5).alias("weight"),
    )
    # Materialize because fit() evaluates its input repeatedly, including for the training summary.
    train_df = materialize(union_by_name(observed, prior), "examples")
    regression = LogisticRegression(
        weightCol="weight", regParam=ridge, maxIter=25, tol=1e-5
    )
    return regression.fit(train_df.withColumn("features", array_to_vector("features")))


def predict_probability(
    model: LogisticRegressionModel, features: Mapping[str, Column]
) -> Column:
    """Return the predicted probability as a native expression that stays in whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * weight
        for feature, weight in zip(features.values(), weights)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
