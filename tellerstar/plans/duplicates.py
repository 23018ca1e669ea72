"""Recover data dropped by client deduplication: the removed ids, their transactions and their contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tellerstar.functions.parsing import parse_id
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.screening import get_valid_rows, validate_rows
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.plans.cleaning import (
    PERSON_KEY,
    TRANSACTION_RULES,
    standardise_clients,
    parse_transactions,
)
from tellerstar.schema import DIM_CLIENT, STAGING_TRANSACTIONS


def build_duplicate_map(staged_clients: DataFrame) -> DataFrame:
    """Map each ``client_id`` removed by deduplication to its surviving id, ``client_id_conserve``.

    An id shared by several people is retained if it is the lowest id for any of them.
    """
    clients = materialise(
        standardise_clients(staged_clients).select(
            "client_id", struct(*PERSON_KEY).alias("person")
        )
    )
    surviving_ids = clients.groupBy("person").agg(F.min("client_id").alias("survivor"))
    return (
        lookup_join(clients, surviving_ids, "person")
        .groupBy("client_id")
        .agg(
            F.min("survivor").alias("client_id_conserve"),
            F.max("survivor").alias("largest_survivor"),
        )
        .filter(col("largest_survivor") < col("client_id"))
        .drop("largest_survivor")
    )


def recover_lost_transactions(
    staged_clients: DataFrame, staged_transactions: DataFrame
) -> DataFrame:
    """Return otherwise valid transactions orphaned by deduplication, remapped to the surviving client id.

    The join on client id runs first, so only the few matching rows are cleaned.
    """
    id_mapping = materialise_if_large(build_duplicate_map(staged_clients)).toDF(
        "client_id_origine", "survivor"
    )
    keyed_df = staged_transactions.withColumn(
        "client_id_origine", parse_id(col("client_id"))
    )
    orphaned_df = parse_transactions(
        lookup_join(keyed_df, id_mapping, "client_id_origine")
    )
    remapped_df = orphaned_df.withColumns(
        {"client_id": col("survivor"), "client_is_known": isnotnull("survivor")}
    )
    return get_valid_rows(validate_rows(remapped_df, TRANSACTION_RULES)).select(
        *STAGING_TRANSACTIONS.columns, "client_id_origine"
    )


def merge_duplicate_clients(staged_clients: DataFrame) -> DataFrame:
    """Merge duplicates into one record per person under the surviving id, with the record count in ``nb_fiches``.

    Each attribute takes the first non-empty value in id order, so duplicates fill the survivor's missing values.
    """

    def first_non_empty(name: str) -> Column:
        return F.min(when(col(name) != "", struct("client_id", name)))[name].alias(name)

    merged_attributes = [
        first_non_empty(name)
        for name in DIM_CLIENT.attributes
        if name not in PERSON_KEY
    ]
    return (
        standardise_clients(staged_clients)
        .groupBy(PERSON_KEY)
        .agg(
            F.min("client_id").alias("client_id"),
            *merged_attributes,
            count("*").alias("nb_fiches"),
        )
        .select(*DIM_CLIENT.columns, "nb_fiches")
    )
