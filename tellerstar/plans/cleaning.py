"""Clean staged data: parse and standardise columns, deduplicate clients and drop orphan transactions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, struct, trim

from tellerstar.functions.parsing import parse_date, parse_id
from tellerstar.functions.standardise import (
    clean_amount,
    clean_email,
    clean_fee,
    clean_gender,
    clean_name,
)
from tellerstar.operators.joins import flag_matched
from tellerstar.operators.ordered import first_per_key
from tellerstar.operators.screening import (
    Rule,
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
)
from tellerstar.schema import (
    CLEAN_CLIENTS,
    CLEAN_TRANSACTIONS,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
)
from tellerstar.session import run_concurrently
from tellerstar.sources.warehouse import Draft, rejects_table_name

# Cleaning function for each column.
CLIENT_CLEANERS = {
    "client_id": parse_id,
    "nom": clean_name,
    "prenom": clean_name,
    "date_naissance": parse_date,
    "genre": clean_gender,
    "email": clean_email,
    "telephone": trim,
    "ville": clean_name,
    "segment": trim,
}
TRANSACTION_CLEANERS = {
    "transaction_id": parse_id,
    "client_id": parse_id,
    "nom_agence": trim,
    "ville_agence": trim,
    "region_agence": trim,
    "date_transaction": parse_date,
    "type_transaction": trim,
    "montant": clean_amount,
    "canal": trim,
    "statut": trim,
    "frais": clean_fee,
}

# Struct column that preserves the raw record alongside the cleaned values.
SOURCE = "source"

# Validation rules. The first matching rule determines the rejection reason.
CLIENT_RULES = [
    Rule("missing_value", "client_id", "source.client_id IS NULL"),
    Rule("malformed", "client_id", "client_id IS NULL"),
]
TRANSACTION_RULES = [
    Rule("bad_date", "date_transaction", "date_transaction IS NULL"),
    Rule("no_amount", "montant", "source.montant IS NULL"),
    Rule("unknown_client", "client_id", "NOT client_is_known"),
    Rule(
        "malformed",
        "transaction_id",
        "transaction_id IS NULL AND source.transaction_id IS NOT NULL",
    ),
    Rule("malformed", "montant", "montant IS NULL"),
    Rule("malformed", "frais", "frais IS NULL"),
]

# Deduplication key: records that match on these cleaned columns (null-safe) are the same person.
PERSON_KEY = ["nom", "prenom", "date_naissance"]


def parse_clients(df: DataFrame) -> DataFrame:
    """Parse and standardise staged clients or CRM messages. Malformed values become null."""
    return df.withColumns(_cleaned_columns(df, CLIENT_CLEANERS))


def standardise_clients(staged_clients: DataFrame) -> DataFrame:
    """Return the staged clients with a valid id, cleaned but not deduplicated."""
    return (
        parse_clients(staged_clients)
        .filter(isnotnull("client_id"))
        .select(STAGING_CLIENTS.columns)
    )


def clean_clients(staged_clients: DataFrame) -> DataFrame:
    """Deduplicate clients, keeping each person's record with the lowest id. Nulls are not filled from duplicates."""
    sort_order = [
        asc_nulls_last(name)
        for name in STAGING_CLIENTS.columns
        if name not in PERSON_KEY
    ]
    return first_per_key(standardise_clients(staged_clients), PERSON_KEY, sort_order)


def distinct_client_ids(clients: DataFrame) -> DataFrame:
    """Return the distinct client ids. Two people may share an id even after cleaning."""
    return clients.select("client_id").distinct()


def surviving_client_ids(staged_clients: DataFrame) -> DataFrame:
    """Return the distinct ids that :func:`clean_clients` retains, without sorting full records."""
    return distinct_client_ids(
        standardise_clients(staged_clients)
        .groupBy(PERSON_KEY)
        .agg(F.min("client_id").alias("client_id"))
    )


def parse_transactions(df: DataFrame) -> DataFrame:
    """Parse and standardise staged transactions or transaction messages. Malformed values become null."""
    return df.withColumns(_cleaned_columns(df, TRANSACTION_CLEANERS))


def validate_transactions(df: DataFrame, client_ids: DataFrame) -> DataFrame:
    """Parse as in :func:`parse_transactions` and tag rows using ``TRANSACTION_RULES``, given distinct known client ids.

    The client join runs before cleaning, so a shuffle carries only the raw columns rather than both raw and cleaned.
    """
    cleaned_columns = _cleaned_columns(df, TRANSACTION_CLEANERS)
    flagged_df = flag_matched(
        df.withColumn("_id", cleaned_columns["client_id"]),
        client_ids.toDF("_id"),
        "client_is_known",
    )
    return validate_rows(
        flagged_df.withColumns(cleaned_columns), TRANSACTION_RULES
    ).drop("_id", "client_is_known")


def clean_transactions(
    staged_transactions: DataFrame, client_ids: DataFrame
) -> DataFrame:
    """Return the valid transactions for the given distinct client ids. Deduplication is left to the fact load.

    Cleaning runs before the join here. Otherwise Spark would evaluate it twice, in the filter and in the projection.
    """
    flagged_df = flag_matched(
        parse_transactions(staged_transactions), client_ids, "client_is_known"
    )
    return get_valid_rows(validate_rows(flagged_df, TRANSACTION_RULES)).select(
        STAGING_TRANSACTIONS.columns
    )


def write_clean_clients(draft: Draft, staged_clients: DataFrame) -> DataFrame:
    """Overwrite the clean client table and return it. Records without a valid id are quarantined in raw form."""
    rejected_df = get_rejected_rows(
        validate_rows(parse_clients(staged_clients), CLIENT_RULES), [SOURCE]
    )
    clients, _ = run_concurrently(
        draft.spark,
        lambda: draft.write(CLEAN_CLIENTS, clean_clients(staged_clients)),
        lambda: draft.write(rejects_table_name(CLEAN_CLIENTS), rejected_df),
    )
    return clients


def write_clean_transactions(
    draft: Draft, staged_transactions: DataFrame, client_ids: DataFrame
) -> DataFrame:
    """Overwrite the clean transaction table and return it. Rejected rows are quarantined in raw form."""
    validated_df = validate_transactions(staged_transactions, client_ids)
    draft.write_screened(
        CLEAN_TRANSACTIONS,
        validated_df,
        STAGING_TRANSACTIONS.columns,
        evidence=[SOURCE],
    )
    return draft.read(CLEAN_TRANSACTIONS)


def write_clean_tables(
    draft: Draft, staged_clients: DataFrame, staged_transactions: DataFrame
) -> None:
    """Overwrite both clean tables and their quarantine tables."""
    clients = write_clean_clients(draft, staged_clients)
    write_clean_transactions(draft, staged_transactions, distinct_client_ids(clients))


def _cleaned_columns(
    df: DataFrame, cleaners: Mapping[str, Callable[[Column], Column]]
) -> dict[str, Column]:
    """Build the cleaning expressions and the raw ``source`` struct. Non-string columns (e.g. feed ids) pass through."""
    is_string = {name: dtype == "string" for name, dtype in df.dtypes}
    cleaned_columns = {
        name: cleaner(col(name)) if is_string[name] else col(name)
        for name, cleaner in cleaners.items()
    }
    return {**cleaned_columns, SOURCE: struct(*df.columns)}
