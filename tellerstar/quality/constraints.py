"""Pre-load checks for staged, clean or incoming rows that would violate a star schema constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    trim,
    when,
)

from tellerstar.functions.parsing import parse_amount, parse_date, parse_id
from tellerstar.functions.standardise import clean_fee
from tellerstar.operators.frames import aggregate_rows, union_by_name
from tellerstar.operators.joins import flag_matched
from tellerstar.operators.sizing import materialise_if_large
from tellerstar.schema import (
    BRANCH_COLUMN_MAPPING,
    CLEAN_CLIENTS,
    CLEAN_TRANSACTIONS,
    DIM_BRANCH,
    DIM_CLIENT,
    DIM_DATE,
    FACT,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
    TRANSACTION_FEED,
)
from tellerstar.sources.tables import STAR_FILES
from tellerstar.star import Star

# Label for each dimension in the output of the foreign key check.
DIMENSION_LABELS = {DIM_CLIENT: "client", DIM_BRANCH: "agence", DIM_DATE: "date"}


def null_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total row count and the null count for each of ``columns``."""

    def build_null_metrics(column: str) -> dict:
        null_count = count_if(isnull(column))
        return {
            "table_name": table_name,
            "colonne": column,
            "nb_lignes": count("*"),
            "violations": null_count,
        }

    return aggregate_rows(df, map(build_null_metrics, columns))


def check_not_null(
    clean_clients: DataFrame, clean_transactions: DataFrame
) -> DataFrame:
    """Count nulls in the clean columns that map to required star schema columns."""
    required_columns = [
        column for column in STAGING_TRANSACTIONS.columns if column != "frais"
    ]
    client_null_counts = null_counts(CLEAN_CLIENTS, clean_clients, DIM_CLIENT.required)
    return client_null_counts.unionByName(
        null_counts(CLEAN_TRANSACTIONS, clean_transactions, required_columns)
    )


def find_key_violations(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate keys. ``nb_versions`` is 1 for exact duplicates and higher for conflicting rows."""
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(lit(table_name).alias("table_name"), col(key).alias("cle"))
        .agg(F.sum("count").alias("nb_lignes"), count("*").alias("nb_versions"))
        .filter((col("nb_lignes") > 1) | isnull("cle"))
    )


def check_unique(clean_clients: DataFrame, clean_transactions: DataFrame) -> DataFrame:
    """Return the clean client and transaction ids that would violate a primary key constraint."""
    client_violations = find_key_violations(
        CLEAN_CLIENTS, clean_clients, DIM_CLIENT.key
    )
    return client_violations.unionByName(
        find_key_violations(CLEAN_TRANSACTIONS, clean_transactions, FACT.key)
    )


def check_widths(
    staged_clients: DataFrame, staged_transactions: DataFrame
) -> DataFrame:
    """Report length or numeric format violations and the maximum length per staged column copied to the star schema."""
    numeric_parsers = {
        "client_id": parse_id,
        "transaction_id": parse_id,
        "montant": parse_amount,
        "frais": clean_fee,
    }
    branch_widths = {
        staged_column: DIM_BRANCH.widths[column]
        for staged_column, column in BRANCH_COLUMN_MAPPING.items()
    }
    widths = {**DIM_CLIENT.widths, **FACT.widths, **branch_widths}
    # Gender is mapped to a standard label, so its staged length does not matter.
    columns_to_check = (numeric_parsers.keys() | widths.keys()) - {"genre"}

    def build_width_metrics(table_name: str, column: str) -> dict:
        value = col(column)
        length = F.length(trim(column))
        is_violation = (
            value.isNotNull() & numeric_parsers[column](value).isNull()
            if column in numeric_parsers
            else length > widths[column]
        )
        return {
            "table_name": table_name,
            "colonne": column,
            "violations": count_if(is_violation),
            "longueur_max": F.max(length),
        }

    return union_by_name(
        aggregate_rows(
            df,
            (
                build_width_metrics(table.name, column)
                for column in table.columns
                if column in columns_to_check
            ),
        )
        for table, df in {
            STAGING_CLIENTS: staged_clients,
            STAGING_TRANSACTIONS: staged_transactions,
        }.items()
    )


def check_foreign_keys(star: Star, feed: DataFrame) -> DataFrame:
    """Return one row per unmatched dimension for each stored fact or incoming message."""
    return find_orphan_facts(star).unionByName(find_orphan_messages(star, feed))


def find_orphan_facts(star: Star) -> DataFrame:
    """Find facts with no matching client, branch or date.

    Orphan keys are computed first. There are usually few of them, so the fact rows do not need to be shuffled.
    """
    facts = star.facts
    for dimension, label in DIMENSION_LABELS.items():
        referenced_keys = star.facts.select(dimension.key).distinct()
        orphan_keys = materialise_if_large(
            referenced_keys.join(star.table(dimension), dimension.key, "left_anti")
        )
        facts = flag_matched(facts, orphan_keys, label)
    return _explode_missing_dimensions(facts, STAR_FILES[FACT], FACT.key)


def find_orphan_messages(star: Star, feed: DataFrame) -> DataFrame:
    """Find transaction messages with no matching client, branch or date in the star schema."""
    messages = feed.select(
        "message_id",
        "client_id",
        trim("nom_agence").alias("nom_agence"),
        trim("ville_agence").alias("ville"),
        parse_date(col("date_transaction")).alias("date_complete"),
    )
    dimension_keys = {
        DIM_CLIENT: star.clients.select("client_id"),
        DIM_BRANCH: star.branches.select("nom_agence", "ville").distinct(),
        DIM_DATE: star.calendar.select("date_complete"),
    }
    for dimension, label in DIMENSION_LABELS.items():
        messages = flag_matched(messages, dimension_keys[dimension], label).withColumn(
            label, ~col(label)
        )
    return _explode_missing_dimensions(
        messages, TRANSACTION_FEED.name, "message_id"
    ).distinct()


def _explode_missing_dimensions(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Explode each row into one row per unmatched dimension.

    ``df`` must have one boolean column per dimension label, true where the row has no match in that dimension.
    """
    labels = DIMENSION_LABELS.values()
    missing_dimension = explode(
        array_compact(array(*(when(col(label), label) for label in labels)))
    )
    orphans = df.filter(greatest(*labels))
    return orphans.select(
        lit(table_name).alias("table_name"),
        col(key).alias("cle"),
        missing_dimension.alias("dimension"),
    )
