"""Client history: a type 2 slowly changing dimension (SCD) and point-in-time segment lookups for transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, trim

from tellerstar.functions.standardise import clean_name
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.merging import latest_per_key
from tellerstar.operators.ordered import (
    next_non_null,
    with_window_measures,
    row_number,
    previous_non_null,
)
from tellerstar.operators.sizing import materialise_if_large
from tellerstar.sources.warehouse import Release, Warehouse

CLIENT_HISTORY = "dim_client_history"


def build_client_history(clients: DataFrame, crm_feed: DataFrame) -> DataFrame:
    """Build the SCD type 2 client history, with a new version whenever the segment or city changes.

    The existing dimension row is the first version and has a null ``valide_du``. Each version ends when the next starts.
    """
    initial_states = clients.select(
        "client_id", struct("segment", "ville").alias("state")
    )
    updates = latest_per_key(
        _filter_messages_with_segment(crm_feed), ["client_id", "recu_le"]
    ).select(
        "client_id",
        col("recu_le").alias("valide_du"),
        struct(
            trim("segment").alias("segment"), clean_name(col("ville")).alias("ville")
        ).alias("state"),
    )
    window_args = {"by": ["client_id"], "order": ["valide_du"]}
    states = with_window_measures(
        union_by_name([initial_states, materialise_if_large(updates)]),
        **window_args,
        before=previous_non_null(col("state")),
    )
    state_changes = materialise_if_large(
        states.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    versions = with_window_measures(
        state_changes,
        **window_args,
        number=row_number(),
        valide_au=next_non_null(col("valide_du")),
    )
    return versions.select(
        "client_id",
        col("number").cast("int").alias("numero_version"),
        "state.*",
        "valide_du",
        "valide_au",
        isnull("valide_au").alias("est_actuelle"),
    )


def publish_client_history(
    warehouse: Warehouse, clients: DataFrame, crm_feed: DataFrame
) -> Release:
    """Overwrite and publish the history table. ``clients`` must be the snapshot from before the feed's first message."""
    draft = warehouse.draft()
    draft.write(CLIENT_HISTORY, build_client_history(clients, crm_feed))
    return draft.publish()


def segment_at_transaction_time(
    transaction_feed: DataFrame, crm_feed: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return each transaction message with its client's segment as of receipt, and the source of that segment.

    The as-of join is a window per client over the union of dimension rows, CRM messages and transactions. Each
    transaction takes the latest preceding segment, which avoids joining it to all of its client's messages.
    """

    def build_segment_struct(segment: Column, origin: str) -> Column:
        return struct(segment.alias("segment"), lit(origin).alias("origine")).alias(
            "known"
        )

    message_columns = ["message_id", "client_id", "recu_le"]
    initial_segments = clients.select(
        "client_id", build_segment_struct(col("segment"), "star")
    )
    updates = materialise_if_large(
        _filter_messages_with_segment(crm_feed)
        .select(*message_columns, build_segment_struct(trim("segment"), "crm"))
        .distinct()
    )
    transactions = materialise_if_large(
        transaction_feed.select(message_columns).distinct()
    ).withColumn("is_transaction", lit(True))

    # Nulls sort first, so the dimension row precedes all messages and CRM messages precede transactions on timestamp ties.
    timeline = with_window_measures(
        union_by_name([initial_segments, updates, transactions]),
        by=["client_id"],
        order=["recu_le", "is_transaction", "message_id"],
        then=previous_non_null(col("known")),
    )
    origin = coalesce("then.origine", lit("none")).alias("origine")
    return timeline.filter("is_transaction").select(
        *message_columns, "then.segment", origin
    )


def _filter_messages_with_segment(crm_feed: DataFrame) -> DataFrame:
    return crm_feed.dropna(subset=["client_id", "segment"])
