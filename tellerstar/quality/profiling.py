"""Data profiling for raw staging tables before cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from tellerstar.functions.measures import sum_amount, zero_if_null
from tellerstar.functions.parsing import is_negative_number, parse_id
from tellerstar.functions.standardise import (
    EMAIL_LIKE_PATTERN,
    clean_amount,
    empty_to_null,
    plain_letters,
)
from tellerstar.operators.frames import aggregate_rows, union_by_name
from tellerstar.operators.joins import count_unmatched, flag_matched, lookup_join
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.plans import cleaning
from tellerstar.schema import (
    BRANCH_COLUMN_MAPPING,
    INVALID_DATE,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
)

# Staging columns that reports use as grouping keys, matched by exact string value.
LABEL_COLUMNS = {
    STAGING_CLIENTS: ["segment"],
    STAGING_TRANSACTIONS: [
        "nom_agence",
        "region_agence",
        "type_transaction",
        "canal",
        "statut",
    ],
}


def _count_if_or_null(condition: Column) -> Column:
    """Like ``count_if``, but return null for an empty table to distinguish no data from no violations."""
    return F.sum(when(condition, 1).otherwise(0))


def email_profile(clients: DataFrame) -> DataFrame:
    """Return one row counting all clients, missing emails and emails truncated after the @."""
    email = col("email")
    return clients.agg(
        count("*").alias("total_clients"),
        _count_if_or_null(empty_to_null(email).isNull()).alias("emails_vides"),
        _count_if_or_null(email.endswith("@") & ~email.like(EMAIL_LIKE_PATTERN)).alias(
            "emails_invalides"
        ),
    )


def transaction_profile(
    transactions: DataFrame, invalid_date: str = INVALID_DATE
) -> DataFrame:
    """Return one row counting all transactions, the payment system's missing-date sentinels and negative amounts."""
    return transactions.agg(
        count("*").alias("total_transactions"),
        _count_if_or_null(col("date_transaction") == invalid_date).alias(
            "dates_invalides"
        ),
        _count_if_or_null(is_negative_number(col("montant"))).alias(
            "montants_negatifs"
        ),
    )


def raw_profile(clients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row with the email and transaction profiles and the orphan count, matching on raw client id."""
    email_metrics = email_profile(clients).select(struct("*")).scalar()
    orphan_count = count_unmatched(transactions, clients.select("client_id"))
    profile = transaction_profile(transactions)
    return profile.withColumns(
        {"emails": email_metrics, "transactions_orphelines": orphan_count}
    ).select("emails.*", *profile.columns, "transactions_orphelines")


def gender_profile(staged_clients: DataFrame) -> DataFrame:
    """Count each gender value before and after cleaning, most frequent first."""
    stages = {"raw": staged_clients, "clean": cleaning.clean_clients(staged_clients)}
    genders = union_by_name(
        clients.select(lit(stage).alias("etape"), "genre")
        for stage, clients in stages.items()
    )
    counts = genders.groupBy("etape", "genre").agg(count("*").alias("nb_occurences"))
    return counts.orderBy(col("etape") != "raw", desc("nb_occurences"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null, blank, space-padded and distinct counts and the mode of each string column.

    Each table is scanned once, and all metrics are derived from its exact value counts.
    """

    def count_values(name: str, df: DataFrame) -> DataFrame:
        counts = (
            df.unpivot([], df.columns, "colonne", "value")
            .groupBy("colonne", "value")
            .count()
        )
        # Add a placeholder row with a null count per column so that empty tables still appear in the profile.
        placeholders = df.sparkSession.tvf.explode(lit(df.columns)).toDF("colonne")
        return union_by_name([counts, placeholders]).withColumn("table_name", lit(name))

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("count"))))

    value, trimmed = col("value"), trim("value")
    mode_sort_key = when(
        value.isNotNull(), struct((-col("count")).alias("rarity"), value)
    )
    return (
        union_by_name(count_values(name, df) for name, df in tables.items())
        .groupBy("table_name", "colonne")
        .agg(
            zero_if_null(F.sum("count")).alias("nb_lignes"),
            count_rows_where(value.isNull()).alias("nb_nuls"),
            count_rows_where(trimmed == "").alias("nb_blancs"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "nb_avec_espaces"
            ),
            count(value).alias("nb_distincts"),
            F.min(mode_sort_key)["value"].alias("valeur_frequente"),
            zero_if_null(-F.min(mode_sort_key)["rarity"]).alias("nb_occurences"),
        )
    )


def rule_impact(staged_clients: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Count the values in each staging column that cleaning leaves unchanged, modifies, sets to null or fills in."""

    def build_impact_metrics(table_name: str, column: str, cleaned: Column) -> dict:
        raw = col(cleaning.SOURCE)[column]
        return {
            "table_name": table_name,
            "colonne": column,
            "nb_inchangees": count_if(raw.eqNullSafe(cleaned)),
            "nb_reecrites": count_if(raw != cleaned),
            "nb_annulees": count_if(raw.isNotNull() & cleaned.isNull()),
            "nb_completees": count_if(raw.isNull() & cleaned.isNotNull()),
        }

    parsed_tables = {
        STAGING_CLIENTS: cleaning.parse_clients(staged_clients),
        STAGING_TRANSACTIONS: cleaning.parse_transactions(staged_transactions),
    }
    return union_by_name(
        aggregate_rows(
            df,
            (
                build_impact_metrics(table.name, column, col(column).cast("string"))
                for column in table.columns
            ),
        )
        for table, df in parsed_tables.items()
    )


def find_label_variants(
    staged_clients: DataFrame, staged_transactions: DataFrame
) -> DataFrame:
    """Find labels that differ from their most frequent form (``valeur_usuelle``) only in case, accents or punctuation.

    Cleaning only trims labels, so each variant would form a separate group in the reports.
    """
    tables = {
        STAGING_CLIENTS: staged_clients,
        STAGING_TRANSACTIONS: staged_transactions,
    }
    labels = union_by_name(
        df.unpivot([], LABEL_COLUMNS[table], "colonne", "valeur")
        for table, df in tables.items()
    )
    label_counts = materialise(
        labels.groupBy("colonne", trim("valeur").alias("valeur"))
        .agg(count("*").alias("nb_lignes"))
        .withColumn("letters", plain_letters(col("valeur")))
    )
    most_frequent = F.min(struct((-col("nb_lignes")).alias("rarity"), "valeur"))[
        "valeur"
    ]
    canonical_labels = label_counts.groupBy("colonne", "letters").agg(
        most_frequent.alias("valeur_usuelle")
    )
    return (
        lookup_join(label_counts, canonical_labels, ["colonne", "letters"])
        .filter(col("valeur") != col("valeur_usuelle"))
        .select("colonne", "valeur", "valeur_usuelle", "nb_lignes")
    )


def find_orphan_client_ids(clients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per client id with no exact string match in ``clients``.

    ``connu_en_nombre`` flags ids such as ``005`` that will match once cleaning parses them as numbers.
    """
    client_ids = clients.select("client_id").distinct()
    parsed_client_ids = client_ids.select(
        parse_id(col("client_id")).alias("number")
    ).distinct()
    orphans = (
        transactions.groupBy("client_id")
        .agg(
            count("*").alias("nb_transactions"),
            sum_amount(clean_amount(col("montant"))).alias("montant_total"),
        )
        .join(client_ids, "client_id", "left_anti")
    )
    parsed_orphans = materialise_if_large(orphans).withColumn(
        "number", parse_id(col("client_id"))
    )
    return flag_matched(parsed_orphans, parsed_client_ids, "connu_en_nombre").drop(
        "number"
    )


def find_branch_conflicts(transactions: DataFrame) -> DataFrame:
    """List the regions of each branch staged with more than one. The fact load rejects these branches' rows."""
    region_counts = (
        transactions.dropna(subset=list(BRANCH_COLUMN_MAPPING))
        .groupBy(*(trim(column).alias(column) for column in BRANCH_COLUMN_MAPPING))
        .agg(count("*").alias("nb_lignes"))
    )
    branch_window = Window.partitionBy("nom_agence", "ville_agence")
    region_rank = row_number().over(
        branch_window.orderBy(desc("nb_lignes"), "region_agence")
    )
    return (
        region_counts.withColumns(
            {
                "est_majoritaire": region_rank == 1,
                "nb_regions": count("*").over(branch_window),
            }
        )
        .filter(col("nb_regions") > 1)
        .drop("nb_regions")
    )


def calendar_coverage(calendar: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``nb_lignes_brutes`` to the calendar: the count of staged transactions whose raw date matches exactly."""
    daily_counts = transactions.groupBy("date_transaction").count()
    joined = calendar.join(
        daily_counts,
        col("date_complete").cast("string") == col("date_transaction"),
        "left",
    )
    return joined.select(
        *calendar.columns, zero_if_null("count").alias("nb_lignes_brutes")
    )
