"""Client-level analytics: activity, running totals, value ranking and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    mode,
    month,
    size,
    trunc,
    try_divide,
    year,
)

from tellerstar.functions.measures import (
    sum_amount,
    has_failed,
    percentage,
    integer_divide,
)
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.ordered import (
    group_sum,
    with_window_measures,
    row_number,
    previous_non_null,
    running_sum,
)
from tellerstar.operators.sizing import materialise_if_large
from tellerstar.operators.totals import summed_measures, totals_by
from tellerstar.star import Star


def summarise_clients(star: Star) -> DataFrame:
    """Return one activity summary per client, including clients with no transactions.

    Uses a single aggregation. The only collections in a client's aggregation state are its set of branches and
    its counts per channel, neither of which scales with the number of transactions.
    """
    activity = star.dated_facts.groupBy("client_id").agg(
        count("*").alias("nb_transactions"),
        count_if(has_failed()).alias("nb_echecs"),
        size(collect_set("agence_id")).cast("long").alias("nb_agences"),
        F.sum("montant").alias("montant_total"),
        F.sum("frais").alias("frais_total"),
        F.min("date_complete").alias("premiere_date"),
        F.max("date_complete").alias("derniere_date"),
        mode("canal", deterministic=True).alias("canal_prefere"),
    )
    return (
        star.clients.select("client_id", "segment")
        .join(activity, "client_id", "left")
        .fillna(0)
    )


def compute_client_running_totals(star: Star) -> DataFrame:
    """Compute each client's running total and days since the previous transaction, in date and id order."""
    transactions = star.dated_facts.select(
        "transaction_id", "client_id", "date_complete", "montant"
    )
    running_totals = with_window_measures(
        transactions,
        by=["client_id"],
        order=["date_complete", "transaction_id"],
        numero=row_number(),
        montant_cumule=running_sum(col("montant")),
        day_before=previous_non_null(col("date_complete")),
    )
    return running_totals.withColumn(
        "jours_ecoules", datediff("date_complete", "day_before")
    ).drop("day_before")


def rank_clients_by_value(star: Star) -> DataFrame:
    """Rank active clients by total amount, with their decile and the cumulative share of the overall amount.

    The ranking runs over distinct totals rather than clients, so tied clients get identical results.
    """
    client_totals = materialise_if_large(
        star.totals("client_id").select("client_id", "montant_total")
    )
    tied_count = col("tied")
    tied_amount = col("money")
    distinct_totals = client_totals.groupBy("montant_total").agg(
        count("*").alias("tied"), sum_amount("montant_total").alias("money")
    )
    ranked = with_window_measures(
        materialise_if_large(distinct_totals).withColumn(
            "descending", -col("montant_total")
        ),
        by=[],
        order=["descending"],
        clients_so_far=running_sum(tied_count),
        money_so_far=running_sum(tied_amount),
        all_clients=group_sum(tied_count),
        all_money=group_sum(tied_amount),
    )
    higher_ranked_count = col("clients_so_far") - tied_count
    rank_metrics = ranked.select(
        "montant_total",
        (higher_ranked_count + 1).alias("rang"),
        (integer_divide(10 * higher_ranked_count, col("all_clients")) + 1)
        .cast("int")
        .alias("decile"),
        try_divide(
            col("money_so_far").cast("double"), col("all_money").cast("double")
        ).alias("part_cumulee"),
    )
    return lookup_join(client_totals, rank_metrics, "montant_total").select(
        "client_id", *rank_metrics.columns
    )


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for client cohorts defined by their first active month."""
    active_counts = (
        star.dated_facts.groupBy("client_id")
        .agg(collect_set(trunc("date_complete", "month")).alias("months"))
        .select(array_min("months").alias("cohorte"), explode("months").alias("month"))
        .groupBy("cohorte", "month")
        .agg(count("*").alias("nb_clients"))
    )
    # Every client is active in the cohort's first month, so the maximum monthly count equals the cohort size.
    cohort_size = F.max("nb_clients").over(Window.partitionBy("cohorte"))
    months_elapsed = (
        12 * (year("month") - year("cohorte")) + month("month") - month("cohorte")
    )
    cohorts = active_counts.select(
        "cohorte",
        months_elapsed.alias("mois_ecoules"),
        "nb_clients",
        cohort_size.alias("taille_cohorte"),
    )
    return cohorts.withColumn(
        "retention_pct", percentage(col("nb_clients"), col("taille_cohorte"))
    )


def build_activity_cube(star: Star) -> DataFrame:
    """Build a cube of activity and distinct clients by region, segment and channel. Null marks a subtotal.

    Each client belongs to one segment, so distinct counts are additive across segments. Only region and
    channel need the expensive cube expansion, which halves the expanded row count.
    """
    dimensions = ["region", "segment", "canal"]
    client_totals = totals_by(
        star.with_branch(star.facts, "region"), "client_id", "region", "canal"
    )
    return (
        client_totals.join(star.clients, "client_id")
        .groupingSets(
            [dimensions, ["region", "segment"], ["segment", "canal"], ["segment"]],
            *dimensions,
        )
        .agg(
            *summed_measures(), count_distinct("client_id").alias("nb_clients_uniques")
        )
        .groupingSets([dimensions, ["region", "canal"]], *dimensions)
        .agg(
            *summed_measures(), F.sum("nb_clients_uniques").alias("nb_clients_uniques")
        )
        .drop("frais_total")
    )
