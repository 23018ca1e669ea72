"""Streaming jobs that track orphan transactions until their client arrives, and pending ones until they settle.

State is unbounded per key, so it is stored in tables rather than in a single state store entry. The tables
are sorted by client or transaction, so each micro-batch reads only the files whose key ranges cover its keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.merging import upsert
from tellerstar.operators.sizing import materialise, materialise_if_large
from tellerstar.schema import STATUS_COMPLETED, STATUS_FAILED, STATUS_PENDING
from tellerstar.sources.warehouse import Draft
from tellerstar.streaming.job import StreamJob

CLIENT_ARRIVALS = "client_arrivals"
ORPHANS = "orphan_transactions"
STATUS_MESSAGES = "status_messages"
SETTLEMENTS = "pending_settlements"


def build_orphan_release_job(
    transaction_feed: DataFrame, crm_feed: DataFrame, clients: DataFrame
) -> StreamJob:
    """Keep in ``orphan_transactions`` the messages of clients that the star lacks, until the CRM delivers them.

    ``etat`` is ``held`` until then, ``released`` if the client came after the message, and ``known`` otherwise.
    """
    message_columns = ["message_id", "client_id", "recu_le"]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        unmatched = materialise(
            lookup_join(batch, clients.select("client_id"), "client_id", "left_anti")
        )
        changed_arrivals = _upsert_client_arrivals(draft, unmatched.filter("from_crm"))
        new_orphans = unmatched.filter(~col("from_crm")).select(message_columns)
        existing_orphans = _read_rows_by_key(
            draft, ORPHANS, changed_arrivals.select("client_id"), like=new_orphans
        )
        arrivals = draft.read_around(CLIENT_ARRIVALS, unmatched.select("client_id"))
        affected = lookup_join(
            new_orphans.unionByName(existing_orphans), arrivals, "client_id", "left"
        ).distinct()
        client_arrived_late = col("connu_le") > col("recu_le")
        state = (
            when(isnull("connu_le"), "held")
            .when(client_arrived_late, "released")
            .otherwise("known")
        )
        updates = materialise(
            affected.select(*message_columns, "connu_le", state.alias("etat"))
        )
        upsert(draft, ORPHANS, updates, ["client_id", "message_id"])

    feeds = {False: transaction_feed, True: crm_feed}
    combined_feed = union_by_name(
        feed.select(*message_columns, lit(from_crm).alias("from_crm"))
        for from_crm, feed in feeds.items()
    )
    return StreamJob(
        "orphan_release", combined_feed.dropna(subset="client_id"), process_batch
    )


def _read_rows_by_key(
    draft: Draft, table_name: str, keys: DataFrame, like: DataFrame
) -> DataFrame:
    """Read the table rows matching ``keys``, which must be distinct, and select the columns of ``like``."""
    stored = (
        draft.read_around(table_name, keys) if table_name in draft else like.limit(0)
    )
    return lookup_join(stored, keys, keys.columns, "left_semi").select(like.columns)


def _upsert_client_arrivals(draft: Draft, crm_messages: DataFrame) -> DataFrame:
    """Upsert each client's earliest arrival time, and return the inserted or updated rows."""
    arrivals = crm_messages.groupBy("client_id").agg(F.min("recu_le").alias("connu_le"))
    existing_arrivals = _read_rows_by_key(
        draft, CLIENT_ARRIVALS, arrivals.select("client_id"), like=arrivals
    )
    stored = existing_arrivals.withColumnRenamed("connu_le", "stored")
    is_new_or_earlier = isnull("stored") | (col("connu_le") < col("stored"))
    changed_arrivals = materialise(
        arrivals.join(stored, "client_id", "left")
        .filter(is_new_or_earlier)
        .drop("stored")
    )
    upsert(draft, CLIENT_ARRIVALS, changed_arrivals, ["client_id"])
    return changed_arrivals


def build_pending_settlement_job(
    feed: DataFrame, deadline: timedelta = timedelta(hours=168)
) -> StreamJob:
    """Build a job that maintains ``pending_settlements``: every transaction ever pending, and any outcome within ``deadline``."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        appended = draft.write_sorted(
            STATUS_MESSAGES,
            batch.distinct(),
            ["transaction_id", "message_id"],
            append=True,
        )
        history = materialise_if_large(
            _read_rows_by_key(
                draft,
                STATUS_MESSAGES,
                appended.select("transaction_id").distinct(),
                like=batch,
            )
        )
        upsert(
            draft,
            SETTLEMENTS,
            materialise(match_settlements(history, deadline)),
            ["transaction_id"],
        )

    statuses = feed.select(
        "transaction_id", "recu_le", "message_id", trim("statut").alias("statut")
    )
    valid_statuses = statuses.filter(
        isnotnull("transaction_id")
        & col("statut").isin(STATUS_PENDING, STATUS_COMPLETED, STATUS_FAILED)
    )
    return StreamJob("pending_settlement", valid_statuses, process_batch)


def match_settlements(statuses: DataFrame, deadline: timedelta) -> DataFrame:
    """Match each transaction's first pending message to the first non-pending one within ``deadline`` after it, if any."""
    is_pending = col("statut") == STATUS_PENDING
    pending_since = col("en_cours_le")
    pending = (
        statuses.filter(is_pending)
        .groupBy("transaction_id")
        .agg(F.min("recu_le").alias("en_cours_le"))
    )
    outcomes = (
        lookup_join(statuses.filter(~is_pending), pending, "transaction_id")
        .filter(col("recu_le").between(pending_since, pending_since + lit(deadline)))
        .groupBy("transaction_id")
        .agg(F.min(struct("recu_le", "message_id", "statut")).alias("outcome"))
    )
    return pending.join(outcomes, "transaction_id", "left").select(
        *pending.columns,
        col("outcome.recu_le").alias("regle_le"),
        coalesce("outcome.statut", lit(STATUS_PENDING)).alias("statut_final"),
    )
