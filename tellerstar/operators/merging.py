"""Upserts and merges into warehouse tables. Tables are sorted by key, so only the few affected files are touched."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tellerstar.operators.joins import null_safe_join, full_outer_join
from tellerstar.operators.ordered import first_per_key
from tellerstar.operators.sizing import is_small
from tellerstar.schema import ENVELOPE_FIELDS
from tellerstar.sources.warehouse import Draft

# Per-row merge outcomes.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Messages are ordered by received timestamp, with the id as a tie-breaker.
MESSAGE_ORDER = ["recu_le", "message_id"]


def upsert(
    draft: Draft, table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert the materialised ``df``: replace rows with a matching key (null-safe) and insert the rest."""
    if table_name in draft:
        keys = df.select(*key_columns)
        unchanged = null_safe_join(
            draft.detach(table_name, keys), keys, key_columns, "left_anti"
        )
        df = unchanged.unionByName(df)
    draft.write_sorted(table_name, df, key_columns, append=True)


def insert_new(draft: Draft, table_name: str, df: DataFrame, key: str) -> None:
    """Insert the rows whose key is not already in the table."""
    if table_name in draft:
        keys = df.select(key)
        existing_keys = (
            draft.read_around(table_name, keys).select(key).join(keys, key, "left_semi")
        )
        df = df.join(existing_keys, key, "left_anti").select(df.columns)
    draft.write_sorted(table_name, df, [key], append=True)


def add_to_totals(
    draft: Draft, table_name: str, deltas: DataFrame, key_columns: Sequence[str]
) -> None:
    """Add ``deltas``, column by column, to an aggregate table with one row per key."""
    combined = draft.read_or(table_name, deltas.limit(0)).unionByName(deltas)
    sums = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in deltas.dtypes
        if column not in key_columns
    ]
    draft.write(table_name, combined.groupBy(*key_columns).agg(*sums))


def latest_per_key(messages: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the most recently received message for each key, breaking ties by highest id."""
    return first_per_key(
        messages, key_columns, [desc(column) for column in MESSAGE_ORDER]
    )


def merge_latest(
    draft: Draft,
    table_name: str,
    updates: DataFrame,
    key: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Upsert each message by key, unless the existing row came from a later message.

    ``updates`` is a materialised DataFrame with one message per key: the table's columns, ``message_id`` and
    ``recu_le``. The last two are stored with the row, so the merge is idempotent and independent of message
    order and batching. A table that does not exist yet starts empty, or is bootstrapped from
    ``initial`` in the same pass as the merge.

    Returns every written row, read back from storage, with its merge outcome in ``effet`` and, if it was
    updated, the previous row in ``avant``.
    """
    value_columns = [
        column for column in updates.columns if column not in (key, *MESSAGE_ORDER)
    ]
    is_bootstrap = table_name not in draft and initial is not None
    target = (
        draft.detach(table_name, updates.select(key))
        if table_name in draft
        else initial if is_bootstrap else updates.limit(0)
    )

    def nest_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, struct(*value_columns, *MESSAGE_ORDER).alias(alias))

    def select_fields(alias: str, columns: Sequence[str]) -> Column:
        return struct(*(f"{alias}.{column}" for column in columns))

    # Nulls sort first within a struct, so any message is newer than a missing row or one without message metadata.
    is_newer = select_fields("new", MESSAGE_ORDER) > select_fields("old", MESSAGE_ORDER)
    is_unchanged = select_fields("row", value_columns) == select_fields(
        "old", value_columns
    )
    merged = (
        full_outer_join(
            nest_columns(_with_message_metadata(target), "old"),
            nest_columns(updates, "new"),
            key,
        )
        .withColumn("row", when(is_newer, col("new")).otherwise(col("old")))
        .withColumn(
            "effet",
            when(isnull("old"), INSERTED)
            .when(is_unchanged, UNCHANGED)
            .otherwise(UPDATED),
        )
        .select(
            key,
            "row.*",
            "effet",
            when(col("effet") == UPDATED, col("old")).alias("avant"),
        )
    )
    # A small batch is broadcast, so a bootstrapped table keeps the order of its source without a shuffle.
    preserves_order = is_bootstrap and is_small(updates)
    return draft.write_sorted(
        table_name,
        merged,
        [key],
        columns=updates.columns,
        append=True,
        as_it_is=preserves_order,
    )


def changed_rows(merged: DataFrame) -> DataFrame:
    """Return the rows that :func:`merge_latest` inserted or updated."""
    return merged.filter(col("effet") != UNCHANGED)


def signed_changes(merged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the changelog of :func:`merge_latest`: new row versions with ``sign`` 1, replaced ones with -1."""
    added = changed_rows(merged).select(*columns)
    replaced = merged.filter(col("effet") == UPDATED).select(
        [f"avant.{column}" for column in columns]
    )
    return added.withColumn("sign", lit(1)).unionByName(
        replaced.withColumn("sign", lit(-1))
    )


def _with_message_metadata(df: DataFrame) -> DataFrame:
    """Add ``message_id`` and ``recu_le`` if missing. They are null for rows that did not come from a message."""
    missing_fields = [
        field for field in ENVELOPE_FIELDS if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.type) for field in missing_fields}
    )
