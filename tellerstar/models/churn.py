"""Predict churn: the probability that a client makes no transactions in the next quarter."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tellerstar.models.learning import feature_vector, predict_probability
from tellerstar.operators.sizing import materialise
from tellerstar.star import Star

L2_PENALTY = 1.0

# Days added to every client's active span, so that a new client's rate is not overestimated.
_SETTLING_DAYS = 30


def predict_churn_risk(
    star: Star, first_day: date = date(2023, 7, 1), last_day: date = date(2023, 9, 30)
) -> DataFrame:
    """Return the churn probability and actual outcome for each client active before ``first_day``.

    Churn means no transactions from ``first_day`` to ``last_day``. To avoid data leakage, the model is trained
    on the period of equal length that ends just before ``first_day``. The training and scoring snapshots are
    computed in a single pass over the fact table.
    """
    horizon = last_day - first_day + timedelta(days=1)
    snapshots = star.dated_facts.groupBy("client_id").agg(
        _aggregate_activity(first_day - horizon, horizon).alias("then"),
        _aggregate_activity(first_day, horizon).alias("now"),
    )
    clients = materialise(snapshots.join(star.clients, "client_id", "left_semi"))
    training_df = _build_features(clients, "then").withColumns(
        {"label": col("est_parti").cast("int"), "weight": lit(1)}
    )
    scored = predict_probability(
        training_df, _build_features(clients, "now"), L2_PENALTY
    )
    return scored.select("client_id", "jours_inactif", "est_parti", "probabilite")


def _aggregate_activity(cutoff: date, horizon: timedelta) -> Column:
    day = col("date_complete")
    days_ago = when(day < cutoff, datediff(lit(cutoff), day))
    return struct(
        F.min(days_ago).alias("jours_inactif"),
        F.max(days_ago).alias("days_known"),
        count(days_ago).alias("facts"),
        count_if(days_ago <= horizon.days).alias("recent_facts"),
        (~bool_or((day >= cutoff) & (day < cutoff + horizon))).alias("est_parti"),
    )


def _build_features(clients: DataFrame, snapshot_col: str) -> DataFrame:
    days_inactive = col("jours_inactif")
    txn_count = col("facts")
    rate = txn_count / (col("days_known") - days_inactive + _SETTLING_DAYS)
    features = [
        log1p(days_inactive),
        days_inactive / 365,
        log(txn_count),
        log1p("recent_facts"),
        log1p("days_known"),
        log(rate),
        log1p(rate * days_inactive),
    ]
    return (
        clients.select("client_id", f"{snapshot_col}.*")
        .filter(txn_count > 0)
        .withColumn("features", feature_vector(features))
    )
