"""Aggregation of the additive fact measures: ``nb_transactions``, ``montant_total`` and ``frais_total``.

Totals are partially aggregated map-side, so a downstream shuffle or join sees at most one row per key and task,
regardless of skew in the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tellerstar.schema import AMOUNT_TOTAL_TYPE, FEE_TOTAL_TYPE


def as_totals(facts: DataFrame) -> DataFrame:
    """Convert fact rows to the totals schema, each with a transaction count of 1."""
    renamed = facts.withColumnsRenamed(
        {"montant": "montant_total", "frais": "frais_total"}
    )
    return renamed.withColumn("nb_transactions", lit(1))


def summed_measures() -> list[Column]:
    """Return the aggregate expressions that sum each measure. The fee total is null if all fees are null."""
    return [
        F.sum("nb_transactions").alias("nb_transactions"),
        F.sum("montant_total").cast(AMOUNT_TOTAL_TYPE).alias("montant_total"),
        F.sum("frais_total").cast(FEE_TOTAL_TYPE).alias("frais_total"),
    ]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*summed_measures())


def totals_by(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the transaction count, total amount and total fees per key."""
    return roll_up(as_totals(facts), *keys)
