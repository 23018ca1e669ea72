"""Predict the probability that a transaction fails."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor

from tellerstar.functions.measures import has_failed
from tellerstar.models.learning import log_amount, predict_probability
from tellerstar.operators.sizing import materialise
from tellerstar.star import Star

CATEGORICAL_FEATURES = [
    "canal",
    "type_transaction",
    "agence_id",
    "region",
    "amount_band",
    "est_weekend",
]
NUM_HASHED_FEATURES = 2**14
L2_PENALTY = 10.0


def predict_failure_risk(
    star: Star, first_scored_day: date = date(2023, 7, 1)
) -> DataFrame:
    """Train on transactions before ``first_scored_day`` and score the rest, alongside their actual outcomes.

    All features are categorical, so the regression iterates over counts per feature combination instead of
    the full fact table. With feature hashing, unseen categories get no weight.
    """
    facts = star.with_calendar(
        star.with_branch(star.facts, "region", how="left"),
        "date_complete",
        "est_weekend",
    )
    features_df = facts.withColumns(
        {"amount_band": floor(log_amount()), "est_echec": has_failed()}
    )
    is_training = col("date_complete") < first_scored_day
    training_groups = features_df.filter(is_training).groupBy(
        *CATEGORICAL_FEATURES, col("est_echec").cast("int").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    scored = predict_probability(
        hasher.transform(materialise(training_groups.agg(count("*").alias("weight")))),
        hasher.transform(features_df.filter(~is_training)),
        L2_PENALTY,
    )
    return scored.select("transaction_id", "est_echec", "probabilite")
