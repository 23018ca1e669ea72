"""Source-to-target reconciliation: each staged transaction is either loaded or excluded for exactly one reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tellerstar.functions.measures import sum_amount
from tellerstar.functions.parsing import parse_id
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import flag_matched
from tellerstar.operators.screening import VIOLATION_COLUMN, get_valid_rows
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.plans import cleaning, star_load
from tellerstar.plans.star_load import Period
from tellerstar.schema import AMOUNT_TOTAL_TYPE
from tellerstar.sources.warehouse import Release, rejects_table_name


def reconcile_transactions(
    staged_clients: DataFrame, staged_transactions: DataFrame, period: Period = Period()
) -> DataFrame:
    """Return ``(motif, nb_lignes, montant_total)`` per outcome, using the pipeline's own cleaning and load rules.

    Every row that reaches the fact load is initially counted as ``refused``. Signed adjustments then
    reclassify one source row per fact as ``loaded`` and its duplicates as ``repeat``.
    """
    clients = materialise(cleaning.clean_clients(staged_clients))
    client_ids = cleaning.distinct_client_ids(clients)
    validated = materialise(
        cleaning.validate_transactions(staged_transactions, client_ids).drop(
            cleaning.SOURCE
        )
    )
    facts = star_load.star_from_clean(clients, get_valid_rows(validated), period).facts
    return (
        union_by_name(
            [
                _pre_load_outcomes(validated, staged_clients, period),
                _load_adjustments(facts),
            ]
        )
        .groupBy("motif")
        .agg(
            F.sum("rows").alias("nb_lignes"),
            sum_amount("amount").alias("montant_total"),
        )
        .filter(col("nb_lignes") > 0)
    )


def quarantine_summary(release: Release) -> DataFrame:
    """Count the rows in each of a release's quarantine tables, by reason and column."""
    suffix = rejects_table_name("")
    reasons = union_by_name(
        release.read(name).select(
            lit(name.removesuffix(suffix)).alias("table_name"), "motif", "colonne"
        )
        for name in release.tables
        if name.endswith(suffix)
    )
    return reasons.groupBy(reasons.columns).agg(count("*").alias("nb_lignes"))


def _pre_load_outcomes(
    validated: DataFrame, staged_clients: DataFrame, period: Period
) -> DataFrame:
    """Aggregate by pre-load outcome. A staged client that is missing after cleaning was removed as a duplicate."""
    reason = col(VIOLATION_COLUMN)["motif"]
    in_period = col("date_transaction").between(period.first_day, period.last_day)
    outcome = coalesce(reason, when(in_period, "refused").otherwise("outside_calendar"))
    unknown_id = when(reason == "unknown_client", col("client_id"))
    totals = validated.groupBy(
        outcome.alias("motif"), unknown_id.alias("client_id")
    ).agg(count("*").alias("rows"), sum_amount("montant").alias("amount"))
    staged_ids = staged_clients.select(
        parse_id(col("client_id")).alias("client_id")
    ).distinct()
    resolved_outcome = when(col("was_staged"), "duplicate_client").otherwise(
        col("motif")
    )
    return flag_matched(materialise_if_large(totals), staged_ids, "was_staged").select(
        resolved_outcome.alias("motif"), "rows", "amount"
    )


def _load_adjustments(facts: DataFrame) -> DataFrame:
    def build_adjustment(outcome: str, row_delta: Column) -> Column:
        amount = F.sum(row_delta * col("montant")).cast(AMOUNT_TOTAL_TYPE)
        return struct(
            lit(outcome).alias("motif"),
            F.sum(row_delta).alias("rows"),
            amount.alias("amount"),
        )

    copies = col("copies")
    adjustments = array(
        build_adjustment("loaded", lit(1)),
        build_adjustment("repeat", copies - 1),
        build_adjustment("refused", -copies),
    )
    return facts.agg(adjustments.alias("entries")).select(inline("entries"))
