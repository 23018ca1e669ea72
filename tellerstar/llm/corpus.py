"""Helpers for reading corpus tables and for filtering or flagging documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, call_function, coalesce, col, lit, shiftright

from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import input_bytes, materialise
from tellerstar.session import set_defaults

BATCH_BYTES = 4 << 20
# Larger tables have enough row groups to use the whole cluster without repartitioning.
REPARTITION_THRESHOLD_BYTES = 64 << 20
MIN_BYTES_PER_TASK = 256 << 10

_NULL_ID_BLOCK = 2**62


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since executors hold several copies of each batch."""
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (nulls as empty strings) and ``extra_cols`` to avoid column name collisions."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table too small for Spark to split its scan, since processing text costs far more than reading it."""
    size_bytes = input_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(n_partitions)
        if size_bytes < REPARTITION_THRESHOLD_BYTES
        and len(df.inputFiles()) < n_partitions
        else df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, unchanged. Matching is null-safe."""
    return _filter_by_membership(documents, ids, True)


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, unchanged. Matching is null-safe."""
    return _filter_by_membership(documents, ids, False)


def flag_ids(documents: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each document's ``doc_id`` is in ``ids``. Matching is null-safe.

    Ids are packed into 64-bit bitmaps, so a much larger id set can be broadcast to avoid shuffling the texts.
    """
    doc_id = col("doc_id").cast("long")
    block = coalesce(shiftright(doc_id, 6), lit(_NULL_ID_BLOCK))
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        coalesce(doc_id.bitwiseAND(63), lit(0)).cast("int"),
    )
    join_key = unique_column_name(documents, "id_key")
    bitmap_col = unique_column_name(documents, "id_bits")
    bitmaps = materialise(
        ids.groupBy(block.alias(join_key)).agg(bit_or(bit_mask).alias(bitmap_col))
    )
    joined = lookup_join(
        documents.withColumn(join_key, block), bitmaps, join_key, "left"
    )
    return joined.withColumn(
        flag_col, col(bitmap_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    ).drop(join_key, bitmap_col)


def _filter_by_membership(
    documents: DataFrame, ids: DataFrame, keep_matches: bool
) -> DataFrame:
    flag_col = unique_column_name(documents, "is_listed")
    return (
        flag_ids(documents, ids, flag_col)
        .filter(col(flag_col) == keep_matches)
        .drop(flag_col)
    )
