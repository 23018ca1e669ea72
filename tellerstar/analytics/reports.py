"""The ten standard reports.

Facts are pre-aggregated per client before joining the client dimension, so that join has one row per client
regardless of data skew. All transaction statuses are included. Each report excludes facts that have no
matching row in a dimension it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat,
    count_distinct,
    count_if,
    desc,
    lit,
    rank,
    when,
)

from tellerstar.functions.dates import age_in_years
from tellerstar.functions.measures import has_failed, mean_amount, percentage
from tellerstar.operators.sizing import is_small, materialise
from tellerstar.operators.totals import roll_up, summed_measures
from tellerstar.star import Star

# Default reference date for computing ages: the day after the default calendar ends.
DEFAULT_AS_OF = date(2026, 1, 1)

# Maps each age band to its exclusive upper bound. Minors fall in the first band.
AGE_BANDS = {"18-24": 25, "25-34": 35, "35-49": 50, "50-64": 65}
OLDEST_BAND = "65+"

MONTH_COLUMNS = ["annee", "mois", "nom_mois"]
FACT_DETAIL_COLUMNS = ["montant", "type_transaction", "canal", "statut", "frais"]
_VOLUME_COLUMNS = ["nb_transactions", "montant_total"]

# Oversampling factor for the first sampling attempt, to allow for facts dropped by the dimension joins.
_SAMPLE_MARGIN = 3


def segment_totals(star: Star) -> DataFrame:
    """Return transaction counts, amounts and fees per client segment, by descending total amount."""
    client_totals = star.totals("client_id").join(star.clients, "client_id")
    return (
        roll_up(client_totals, "segment")
        .select("segment", *_VOLUME_COLUMNS, _mean_amount(), "frais_total")
        .orderBy(desc("montant_total"))
    )


def branch_performance(star: Star) -> DataFrame:
    """Return volume, amounts and distinct clients per region and branch name, sorted alphabetically by region."""
    return (
        star.with_branch(
            star.partial_totals("agence_id", "client_id"), "region", "nom_agence"
        )
        .groupBy("region", "nom_agence")
        .agg(
            *summed_measures(), count_distinct("client_id").alias("nb_clients_uniques")
        )
        .select(
            "region",
            "nom_agence",
            *_VOLUME_COLUMNS,
            _mean_amount(),
            "nb_clients_uniques",
        )
        .orderBy(collate("region", "UNICODE"), "region", desc("montant_total"))
    )


def monthly_trend(star: Star) -> DataFrame:
    """Return volume and amounts per month, in chronological order."""
    daily_totals = star.totals("date_id").join(star.calendar, "date_id")
    return (
        roll_up(daily_totals, *MONTH_COLUMNS)
        .select(*MONTH_COLUMNS, *_VOLUME_COLUMNS, _mean_amount())
        .orderBy("annee", "mois")
    )


def type_channel_share(star: Star) -> DataFrame:
    """Return volume, amount and percentage of total volume per type and channel, by descending volume."""
    volume_pct = percentage(
        col("nb_transactions"), F.sum("nb_transactions").over(Window.partitionBy())
    )
    return (
        star.totals("type_transaction", "canal")
        .select(
            "type_transaction",
            "canal",
            *_VOLUME_COLUMNS,
            volume_pct.alias("pourcentage"),
        )
        .orderBy(desc("nb_transactions"))
    )


def top_clients(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` clients by total amount, breaking ties by smallest client id."""
    return (
        star.totals("client_id")
        .join(star.clients, "client_id")
        .select(
            "client_id",
            _client_name(),
            "segment",
            "ville",
            *_VOLUME_COLUMNS,
            "frais_total",
        )
        .orderBy(desc("montant_total"), "client_id")
        .limit(count)
    )


def weekday_weekend(star: Star) -> DataFrame:
    """Return volume and amounts for weekdays (``Semaine``) and weekends, in that order."""
    daily_totals = star.totals("date_id").join(star.calendar, "date_id")
    period = when(col("est_weekend"), "Weekend").otherwise("Semaine").alias("periode")
    return (
        roll_up(daily_totals, period)
        .select("periode", *_VOLUME_COLUMNS, _mean_amount())
        .orderBy("periode")
    )


def quarterly_region(star: Star) -> DataFrame:
    """Return volume and amount per quarter and region, sorted by quarter, then by descending amount."""
    with_quarter = star.with_calendar(
        star.partial_totals("date_id", "agence_id"), "annee", "trimestre"
    )
    return (
        roll_up(
            star.with_branch(with_quarter, "region"), "annee", "trimestre", "region"
        )
        .select("annee", "trimestre", "region", *_VOLUME_COLUMNS)
        .orderBy("annee", "trimestre", desc("montant_total"))
    )


def channel_failure_rate(star: Star) -> DataFrame:
    """Return the transaction failure rate per channel, highest first."""
    return compute_failure_rates(star.facts, "canal").orderBy(desc("taux_echec_pct"))


def age_bands(
    star: Star,
    as_of: date = DEFAULT_AS_OF,
    bands: Mapping[str, int] = AGE_BANDS,
    oldest: str = OLDEST_BAND,
) -> DataFrame:
    """Return volume and amounts per client age band on ``as_of``, excluding clients without a birth date."""
    age = age_in_years(col("date_naissance"), as_of)
    band = coalesce(
        *(when(age < upper_bound, label) for label, upper_bound in bands.items()),
        lit(oldest),
    )
    client_bands = star.clients.dropna(subset="date_naissance").select(
        "client_id", band.alias("tranche_age")
    )
    return (
        roll_up(star.totals("client_id").join(client_bands, "client_id"), "tranche_age")
        .select("tranche_age", "nb_transactions", _mean_amount(), "montant_total")
        .orderBy("tranche_age")
    )


def branch_ranking(star: Star) -> DataFrame:
    """Rank branches by amount and by volume. The window runs over only one row per branch name and region."""

    def rank_by(measure: str) -> Column:
        return rank().over(Window.orderBy(desc(measure))).cast("long")

    branch_totals = star.totals("agence_id").join(star.branches, "agence_id")
    return (
        roll_up(branch_totals, "nom_agence", "region")
        .select("nom_agence", "region", "montant_total", "nb_transactions")
        .withColumns(
            {
                "rang_montant": rank_by("montant_total"),
                "rang_volume": rank_by("nb_transactions"),
            }
        )
        .orderBy("rang_montant")
    )


def get_standard_reports(
    as_of: date = DEFAULT_AS_OF,
) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the standard report functions, keyed by name."""
    return {
        "segment_totals": segment_totals,
        "branch_performance": branch_performance,
        "monthly_trend": monthly_trend,
        "type_channel_share": type_channel_share,
        "top_clients": top_clients,
        "weekday_weekend": weekday_weekend,
        "quarterly_region": quarterly_region,
        "channel_failure_rate": channel_failure_rate,
        "age_bands": partial(age_bands, as_of=as_of),
        "branch_ranking": branch_ranking,
    }


def count_failures(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total and failed transactions per grouping key."""
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("total"), count_if(has_failed()).alias("nb_echecs")
    )


def compute_failure_rates(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the counts from :func:`count_failures` along with the failure rate as a percentage."""
    rate = percentage(col("nb_echecs"), col("total"))
    return count_failures(transactions, *keys).withColumn("taux_echec_pct", rate)


def join_dimensions(star: Star) -> DataFrame:
    """Enrich facts with client, branch and date attributes, keeping only those that match all three dimensions."""
    with_client = star.with_client(star.facts, _client_name(), "segment")
    with_branch = star.with_branch(with_client, "nom_agence", "ville", "region")
    return star.with_calendar(with_branch, "date_complete", "trimestre", *MONTH_COLUMNS)


def star_sample(star: Star, count: int = 10) -> DataFrame:
    """Return the first ``count`` facts by id that match all three dimensions, to spot-check a load.

    For a large table, join only the lowest ids first and fall back to the full table if too few of them match.
    """

    def build_sample(facts: DataFrame) -> DataFrame:
        dimension_columns = [
            "client",
            "segment",
            "nom_agence",
            "region",
            "date_complete",
            "nom_mois",
            "trimestre",
        ]
        enriched = join_dimensions(star.with_facts(facts)).select(
            "transaction_id", *dimension_columns, *FACT_DETAIL_COLUMNS
        )
        return enriched.orderBy("transaction_id").limit(count)

    if not is_small(star.facts):
        candidate_ids = (
            star.facts.select("transaction_id")
            .orderBy("transaction_id")
            .limit(_SAMPLE_MARGIN * count)
        )
        max_id = candidate_ids.agg(F.max("transaction_id")).first()[0]
        sample = build_sample(
            materialise(star.facts.filter(col("transaction_id") <= max_id))
        )
        if sample.count() == count:
            return sample
    return build_sample(star.facts)


def _mean_amount() -> Column:
    return mean_amount("montant_total", "nb_transactions").alias("montant_moyen")


def _client_name() -> Column:
    return concat("nom", lit(" "), "prenom").alias("client")
