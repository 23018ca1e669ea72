"""Join helpers for lookup tables of any size and heavily skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tellerstar.functions.measures import zero_if_null
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.sizing import fits_broadcast, input_bytes, is_small
from tellerstar.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the result.
SAMPLE_FRACTION = 0.01
SALTS_PER_TASK = 4
# A shuffle hash join cannot spill its hash table, so cap the on-disk size of the build side per task.
HASHED_BYTES_PER_TASK = 32 << 20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    strategy: str | None = None,
) -> DataFrame:
    """Run a skew-aware equivalent of ``rows.join(table, on, how)`` for inner, left, semi and anti joins.

    ``table`` is broadcast if it is known to be small. Otherwise both sides are shuffled, and hot keys found
    in a sample of ``rows`` are salted: their rows are spread over all tasks, and the matching rows of
    ``table`` are replicated to each. ``strategy`` is a join hint for a ``table`` that is shuffled with large ``rows``.
    """

    def with_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    if is_small(rows):
        return rows.join(table, keys, how)

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_types = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(key_types[key]) for key in keys))
    hot_hashes = _find_hot_values(rows, key_hash, min_share=0.5 / num_partitions)
    if not hot_hashes:
        return rows.join(with_hint(table), keys, how)

    # There are at most twice as many hot keys as shuffle partitions, which bounds this broadcast.
    hash_array = from_json(lit(str(hot_hashes)), "array<long>")
    hot_keys = rows.sparkSession.range(1, numPartitions=1).select(
        explode(hash_array).alias("_hot")
    )
    num_salts = when(isnull("_hot"), 1).otherwise(SALTS_PER_TASK * num_partitions)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot")
        )

    # Salting by input partition id spreads even identical rows and is stable across task retries.
    salted = with_salt(rows, spark_partition_id() % num_salts)
    replicated = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(with_hint(replicated), [*keys, "_salt"], how).drop("_salt")


def _find_hot_values(rows: DataFrame, value: Column, min_share: float) -> list[int]:
    """Return the values of a non-null column with a sample frequency >= ``min_share`` (at most ``1 / min_share``)."""
    counts = (
        rows.select(value.alias("value"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("value")
        .count()
    )
    top_counts = dict(
        counts.orderBy(desc("count"), "value")
        .limit(math.ceil(1 / min_share) + 1)
        .collect()
    )
    sample_size = top_counts.pop(None, 0)
    return [
        value for value, count in top_counts.items() if count >= min_share * sample_size
    ]


def has_hot_key(rows: DataFrame, key: Column) -> bool:
    """Return whether any value of the non-null ``key`` is frequent enough for :func:`lookup_join` to salt it."""
    return not is_small(rows) and bool(
        _find_hot_values(
            rows, key, min_share=0.5 / get_shuffle_partitions(rows.sparkSession)
        )
    )


def flag_matched(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys``, whose rows must be distinct.

    Distinct keys partition evenly. If they are too large to broadcast but fit the per-task limit, a shuffle
    hash join avoids sorting ``rows``, which is far larger and wider.
    """
    fits_hash_join = input_bytes(
        keys
    ) <= HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    flagged_keys = keys.withColumn(flag_column, lit(True))
    joined = lookup_join(
        rows,
        flagged_keys,
        keys.columns,
        "left",
        strategy="shuffle_hash" if fits_hash_join else None,
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))


def filter_matched(rows: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` expression is in ``lookup_keys``, a single, uniquely named column of distinct values.

    As in :func:`flag_matched`, rows are sorted only if the keys are too large for a hash join. The computed key is
    not shuffled with the rows and is not salted: see :func:`has_hot_key`.
    """
    if fits_broadcast(lookup_keys):
        lookup_keys = broadcast(lookup_keys)
    elif input_bytes(lookup_keys) <= HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        rows.sparkSession
    ):
        lookup_keys = lookup_keys.hint("shuffle_hash")
    (key_column,) = lookup_keys.columns
    return rows.join(lookup_keys, key == col(key_column)).drop(key_column)


def count_unmatched(rows: DataFrame, keys: DataFrame) -> Column:
    """Return a scalar subquery counting the rows with no match in ``keys``. Null keys never match.

    Both sides are unioned and aggregated by key. With an anti join, Spark may push the join below the
    aggregation, which shuffles and sorts every row.
    """
    key_columns = keys.columns
    row_keys = rows.select(*key_columns, lit(False).alias("_is_key"))
    lookup_keys = keys.withColumn("_is_key", lit(True))
    for column in key_columns:
        lookup_keys = lookup_keys.filter(isnotnull(column))
    unmatched = when(~bool_or("_is_key"), F.count("*")).alias("_unmatched")
    return (
        union_by_name([row_keys, lookup_keys])
        .groupBy(key_columns)
        .agg(unmatched)
        .agg(zero_if_null(F.sum("_unmatched")))
        .scalar()
    )


def full_outer_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the full outer join on a key that is unique on both sides.

    Spark shuffles both sides of a full outer join regardless of size. If ``other`` is small, this uses a
    broadcast left join instead and appends the unmatched rows of ``other``.
    """
    if not is_small(other):
        return rows.join(other, key, "full")
    matched_keys = rows.select(key).join(broadcast(other), key, "left_semi")
    return union_by_name(
        [
            rows.join(broadcast(other), key, "left"),
            other.join(matched_keys, key, "left_anti"),
        ]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run ``left.join(right, on, how)`` with null-safe key equality, for inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
