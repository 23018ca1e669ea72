"""Branch-level analytics. Windows run over days or months, so their size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from tellerstar.functions.measures import sum_amount
from tellerstar.operators.graphs import page_rank
from tellerstar.operators.ordered import with_window_measures, previous_non_null
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.operators.totals import totals_by
from tellerstar.schema import AMOUNT_TOTAL_TYPE
from tellerstar.star import Star


def get_top_clients_per_branch(star: Star, count: int = 10) -> DataFrame:
    """Return the top clients by amount per branch and year. Each task keeps only its local top N before the final shuffle."""
    totals = totals_by(
        star.with_calendar(star.facts, "annee"), "agence_id", "annee", "client_id"
    )
    rank = row_number().over(
        Window.partitionBy("agence_id", "annee").orderBy(
            desc("montant_total"), "client_id"
        )
    )
    return (
        totals.withColumn("rang", rank)
        .filter(col("rang") <= count)
        .select(
            "agence_id",
            "annee",
            "client_id",
            "rang",
            "nb_transactions",
            "montant_total",
        )
    )


def compute_branch_monthly_growth(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year changes in amount per branch, including months with no activity."""
    monthly_totals = materialise_if_large(
        totals_by(
            star.dated_facts,
            "agence_id",
            trunc("date_complete", "month").alias("debut_mois"),
        )
    )
    months = monthly_totals.agg(
        sequence(F.min("debut_mois"), F.max("debut_mois"), expr("INTERVAL 1 MONTH"))
    ).scalar()
    month_spine = star.branches.withColumn("months", months).select(
        "agence_id", explode("months").alias("debut_mois")
    )
    branch_window = Window.partitionBy("agence_id").orderBy("debut_mois")
    ytd_window = Window.partitionBy("agence_id", year("debut_mois")).orderBy(
        "debut_mois"
    )

    def compute_growth(lag_months: int) -> Column:
        return (
            col("montant_total") - lag("montant_total", lag_months).over(branch_window)
        ).cast(AMOUNT_TOTAL_TYPE)

    return (
        month_spine.join(monthly_totals, ["agence_id", "debut_mois"], "left")
        .fillna(0)
        .select(
            *month_spine.columns,
            "nb_transactions",
            "montant_total",
            compute_growth(1).alias("ecart_mois"),
            compute_growth(12).alias("ecart_annee"),
            F.sum("montant_total")
            .over(ytd_window)
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("cumul_annee"),
        )
    )


def compute_branch_rolling_activity(star: Star, days: int = 30) -> DataFrame:
    """Compute transaction count, amount and exact distinct clients over the last ``days`` days, per branch and active day.

    Instead of replicating each visit into every window that contains it, the visit is added to the running
    totals on its date and subtracted ``days`` days later.
    """
    visits = totals_by(star.dated_facts, "agence_id", "client_id", "date_complete")
    daily_deltas = (
        _build_window_deltas(visits, days)
        .groupBy("agence_id", "date_complete")
        .agg(
            F.sum(greatest("transactions", lit(0))).alias("nb_transactions"),
            F.sum("transactions").alias("transactions"),
            sum_amount("amount").alias("amount"),
            F.sum("clients").alias("clients"),
        )
    )
    cumulative_window = Window.partitionBy("agence_id").orderBy("date_complete")
    return daily_deltas.select(
        "agence_id",
        "date_complete",
        "nb_transactions",
        F.sum("transactions").over(cumulative_window).alias(f"nb_transactions_{days}j"),
        F.sum("amount")
        .over(cumulative_window)
        .cast(AMOUNT_TOTAL_TYPE)
        .alias(f"montant_{days}j"),
        F.sum("clients").over(cumulative_window).alias(f"nb_clients_{days}j"),
    ).filter(col("nb_transactions") > 0)


def _build_window_deltas(visits: DataFrame, days: int) -> DataFrame:
    """Emit a positive and a negative delta per visit. The client delta is 0 if the adjacent visit is under ``days`` days away."""
    visit_date = col("date_complete")
    client_window = Window.partitionBy("agence_id", "client_id").orderBy(visit_date)

    def build_delta(
        effective_date: Column, sign: int, adjacent_visit_date: Column
    ) -> Column:
        windows_overlap = F.abs(datediff(visit_date, adjacent_visit_date)) < days
        return struct(
            effective_date.alias("date_complete"),
            (col("nb_transactions") * sign).alias("transactions"),
            (col("montant_total") * sign).alias("amount"),
            when(windows_overlap, 0).otherwise(sign).alias("clients"),
        )

    entry_delta = build_delta(visit_date, 1, lag(visit_date).over(client_window))
    exit_delta = build_delta(
        date_add(visit_date, days), -1, lead(visit_date).over(client_window)
    )
    return visits.select(
        "agence_id", array(entry_delta, exit_delta).alias("events")
    ).select("agence_id", inline("events"))


def compute_branch_client_overlap(star: Star) -> DataFrame:
    """Compute the shared client count and Jaccard index for each pair of branches with clients in common.

    Avoids a self-join on facts or clients. Clients are grouped by the set of branches they use, and each
    distinct set adds its client count to the corresponding cells of the branch co-occurrence matrix.
    """
    branch_set_counts = (
        star.facts.groupBy("client_id")
        .agg(sort_array(collect_set("agence_id")).alias("branches"))
        .groupBy("branches")
        .count()
    )
    remaining_branches = F.slice("branches", col("place") + 1, size("branches"))
    cooccurrence = materialise(
        branch_set_counts.select(
            "*", posexplode("branches").alias("place", "agence_id_a")
        )
        .select(
            "agence_id_a", explode(remaining_branches).alias("agence_id_b"), "count"
        )
        .groupBy("agence_id_a", "agence_id_b")
        .agg(F.sum("count").alias("nb_clients_communs"))
    )
    is_diagonal = col("agence_id_a") == col("agence_id_b")
    shared_count = col("nb_clients_communs")
    client_counts = cooccurrence.filter(is_diagonal)
    return (
        cooccurrence.filter(~is_diagonal)
        .join(
            client_counts.select("agence_id_a", shared_count.alias("size_a")),
            "agence_id_a",
        )
        .join(
            client_counts.select("agence_id_b", shared_count.alias("size_b")),
            "agence_id_b",
        )
        .select(
            *cooccurrence.columns,
            (shared_count / (col("size_a") + col("size_b") - shared_count)).alias(
                "jaccard"
            ),
        )
    )


def count_branch_transitions(star: Star) -> DataFrame:
    """Return ``(source, target, weight)`` edges counting how often a client's next transaction is at another branch."""
    visits = star.with_branch(star.dated_facts).select(
        "client_id", "date_complete", "transaction_id", "agence_id"
    )
    with_previous_branch = with_window_measures(
        visits,
        by=["client_id"],
        order=["date_complete", "transaction_id"],
        source=previous_non_null(col("agence_id")),
    )
    transitions = with_previous_branch.filter(col("source") != col("agence_id"))
    return transitions.groupBy("source", col("agence_id").alias("target")).agg(
        F.count("*").alias("weight")
    )


def compute_branch_hub_scores(star: Star) -> DataFrame:
    """Compute each branch's inbound and outbound client transition counts and its PageRank in the transition graph."""
    transitions = materialise(count_branch_transitions(star))
    scores = page_rank(
        star.branches.select(col("agence_id").alias("node")), transitions
    )
    inbound_counts = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("nb_entrees")
    )
    outbound_counts = transitions.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("nb_sorties")
    )
    return (
        scores.join(inbound_counts, "node", "left")
        .join(outbound_counts, "node", "left")
        .fillna(0)
        .select(col("node").alias("agence_id"), "nb_entrees", "nb_sorties", "score")
    )
