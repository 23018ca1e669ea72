"""Impute missing transaction fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, regr_slope, when

from tellerstar.functions.measures import zero_if_null
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise_if_large
from tellerstar.star import Star

FEE_GROUP_COLUMNS = ["type_transaction", "canal"]


def fit_fee_regressions(facts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fee on amount per type and channel. The slope is 0 for constant amounts."""
    amount = col("montant").cast("double")
    fee = col("frais").cast("double")
    return (
        facts.dropna(subset="frais")
        .groupBy(*FEE_GROUP_COLUMNS)
        .agg(
            count("*").alias("nb_exemples"),
            avg(amount).alias("mean_amount"),
            avg(fee).alias("mean_fee"),
            when(F.min(amount) < F.max(amount), regr_slope(fee, amount))
            .otherwise(0.0)
            .alias("slope"),
        )
    )


def estimate_missing_fees(star: Star) -> DataFrame:
    """Return a regression estimate for each missing fee, or null if its type and channel have no recorded fees."""
    estimate = col("mean_fee") + col("slope") * (col("montant") - col("mean_amount"))
    return (
        lookup_join(
            star.facts.filter(isnull("frais")),
            materialise_if_large(fit_fee_regressions(star.facts)),
            FEE_GROUP_COLUMNS,
            "left",
        )
        .withColumns(
            {"nb_exemples": zero_if_null("nb_exemples"), "frais_estime": estimate}
        )
        .select(
            "transaction_id",
            *FEE_GROUP_COLUMNS,
            "montant",
            "nb_exemples",
            "frais_estime",
        )
    )
