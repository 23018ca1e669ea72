"""Queries that train and apply models on the star schema at ``location``. Each docstring lists its ``options``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerstar.models import anomalies, churn, failure_risk, fees, forecast, segments
from tellerstar.sources.tables import open_star


def failure_risk_model(spark: SparkSession, location: str, **options) -> DataFrame:
    """Predict the failure probability of transactions from ``first_scored_day`` on, training on earlier ones."""
    return failure_risk.predict_failure_risk(open_star(spark, location), **options)


def client_churn_model(spark: SparkSession, location: str, **options) -> DataFrame:
    """Predict each client's probability of making no transactions from ``first_day`` to ``last_day``."""
    return churn.predict_churn_risk(open_star(spark, location), **options)


def client_segment_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict each client's segment from age and behaviour, to identify potentially misclassified clients."""
    return segments.predict_segments(open_star(spark, location))


def client_behaviour_clusters(
    spark: SparkSession, location: str, **options
) -> DataFrame:
    """Assign clients to ``groups`` clusters (default 5) by transaction frequency, amount and channel mix."""
    return segments.cluster_by_behaviour(open_star(spark, location), **options)


def branch_volume_forecast(spark: SparkSession, location: str, **options) -> DataFrame:
    """Forecast each branch's daily transaction count for ``days`` days starting at ``first_day``."""
    return forecast.forecast_branch_volume(open_star(spark, location), **options)


def missing_fee_estimates(spark: SparkSession, location: str) -> DataFrame:
    """Estimate missing fees from the amount, per transaction type and channel."""
    return fees.estimate_missing_fees(open_star(spark, location))


def transaction_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score how anomalous each transaction is for its client by amount, channel, branch and timing."""
    return anomalies.compute_anomaly_scores(open_star(spark, location))
