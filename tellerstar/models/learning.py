"""Shared model helpers: feature vectors, client behaviour features and binary classification."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, log1p

from tellerstar.functions.measures import zero_if_null
from tellerstar.schema import CHANNELS


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
    )


def log_amount() -> Column:
    """Return ``log1p`` of the absolute transaction amount, to compress its long tail."""
    return log1p(F.abs(col("montant").cast("double")))


def channel_shares() -> list[Column]:
    """Return aggregate expressions for each channel's share of a group's transactions."""
    return [count_if(col("canal") == channel) / count("*") for channel in CHANNELS]


def predict_probability(
    training_df: DataFrame, scoring_df: DataFrame, l2_penalty: float
) -> DataFrame:
    """Fit a logistic regression on ``(features, label, weight)`` rows and add ``probabilite`` to ``scoring_df``.

    ``l2_penalty`` is the precision of a normal prior on the coefficients, so its effect decreases with more data.
    If the training set is empty or has only one class, every row gets the smoothed positive rate.
    """
    weight = col("weight")
    total, positive = training_df.agg(
        zero_if_null(F.sum(weight)), zero_if_null(F.sum(weight * col("label")))
    ).first()
    if positive in (0, total):
        return scoring_df.withColumn("probabilite", lit((positive + 0.5) / (total + 1)))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    return (
        estimator.fit(training_df)
        .transform(scoring_df)
        .withColumn("probabilite", vector_to_array("probability")[1])
    )
