"""Skew-tolerant window functions over groups of any size.

Spark's ``Window`` processes each group in a single task, which becomes a straggler when one client holds a
third of the fact table or when the window is unpartitioned. :func:`with_window_measures` gives the same results
by splitting the ordered rows into chunks of about equal size, running the window within each chunk, and
carrying a one-row partial aggregate across the few chunk boundaries that fall inside a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tellerstar.operators.joins import null_safe_join
from tellerstar.operators.sizing import is_small, materialise
from tellerstar.session import get_shuffle_partitions

# Fraction of rows sampled to choose chunk boundaries. It affects partitioning only, never the result.
SAMPLE_FRACTION = 0.01
CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed chunk by chunk.

    ``fold`` aggregates ``value`` from the start of the group up to ``last_row``, relative to the current
    row. ``summary`` aggregates a whole chunk, given the sort key. ``merge`` combines the chunk-local result
    with the ``fold`` of the chunk summaries up to ``last_chunk``.
    """

    value: Column
    fold: Callable[[Column], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int
    last_chunk: int = -1
    backwards: bool = False

    def over(
        self, value: Column, by: Sequence[str], order: Sequence[str], frame_end: int
    ) -> Column:
        """Apply ``fold`` to ``value`` over a window frame ending at row offset ``frame_end``."""
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` up to and including the current row."""
    return WindowMeasure(
        value,
        fold=F.sum,
        summary=lambda order: F.sum(value),
        merge=lambda local, carry: coalesce(local + carry, local, carry),
        last_row=Window.currentRow,
    )


def running_min(value: Column) -> WindowMeasure:
    """Return a measure for the minimum non-null ``value`` up to and including the current row."""
    return WindowMeasure(
        value,
        fold=F.min,
        summary=lambda order: F.min(value),
        merge=least,
        last_row=Window.currentRow,
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the whole group."""
    return WindowMeasure(
        value,
        fold=F.sum,
        summary=lambda order: F.sum(value),
        merge=lambda local, carry: coalesce(carry, local),
        last_row=Window.unboundedFollowing,
        last_chunk=Window.unboundedFollowing,
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` before the current row."""
    return _nearest_non_null(value, max_by, backwards=False)


def next_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null ``value`` after the current row."""
    return _nearest_non_null(value, min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backwards: bool
) -> WindowMeasure:
    return WindowMeasure(
        value,
        fold=partial(last, ignorenulls=True),
        summary=lambda order: agg_func(value, when(value.isNotNull(), order)),
        merge=coalesce,
        last_row=-1,
        backwards=backwards,
    )


def with_window_measures(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed per group of ``by`` in ascending ``order``, nulls first.

    ``order`` must be unique within each group. An empty ``by`` treats the whole table as one group. A large
    ``df`` is shuffled once but scanned several times, so materialise it first if it is expensive to compute.
    """
    if is_small(df):
        return _within(df, by, order, measures)

    key = struct(*by, *order)
    num_chunks = CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    boundaries = _cut_points(df, key, num_chunks)
    local_df = _within(
        _with_chunk_id(df, by, key, boundaries, num_chunks, "left"),
        [*by, "_chunk"],
        order,
        measures,
    )
    carry_df = _compute_chunk_carry(
        _with_chunk_id(df, by, key, boundaries, num_chunks, "inner"),
        by,
        order,
        measures,
    )
    merged_columns = [
        measure.merge(col(name), col(f"_carried_{name}"))
        .cast(local_df.schema[name].dataType)
        .alias(name)
        for name, measure in measures.items()
    ]
    # Like the boundary index, this broadcast is bounded by the number of chunks regardless of data size.
    return local_df.join(broadcast(carry_df), "_chunk", "left").select(
        *df.columns, *merged_columns
    )


def _within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    return df.withColumns(
        {name: m.over(m.value, by, order, m.last_row) for name, m in measures.items()}
    )


def _compute_chunk_carry(
    chunked: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute, for each chunk and measure, the value carried in from the other chunks of its group."""
    summaries = chunked.groupBy(*by, "_chunk").agg(
        *(m.summary(struct(*order)).alias(name) for name, m in measures.items())
    )
    carry_columns = [
        m.over(col(name), by, ["_chunk"], m.last_chunk).alias(f"_carried_{name}")
        for name, m in measures.items()
    ]
    return summaries.select("_chunk", *carry_columns)


def _cut_points(df: DataFrame, key: Column, num_chunks: int) -> DataFrame:
    """Return one row with a sorted array of up to ``num_chunks`` evenly spaced keys, materialised so it is stable."""
    # Range partitioning reads its input twice. After ``distinct``, it rereads the shuffled sample, not the table.
    sample = df.select(key.alias("key")).sample(SAMPLE_FRACTION, seed=0).distinct()
    upper_bounds = (
        sample.repartitionByRange(num_chunks, "key")
        .groupBy(spark_partition_id())
        .agg(F.max("key").alias("key"))
    )
    return materialise(upper_bounds.agg(sort_array(collect_list("key")).alias("cuts")))


def _with_chunk_id(
    df: DataFrame,
    by: Sequence[str],
    key: Column,
    boundaries: DataFrame,
    num_chunks: int,
    how: str,
) -> DataFrame:
    """Add ``_chunk``, an id that increases at each boundary within a group and is never shared between groups.

    Rows in a group without a boundary get null if ``how`` is "left" and are dropped if it is "inner". Other rows
    binary search their group's boundaries in one ``F.aggregate``. Spark interprets it without codegen, so each step
    is expensive, but the optimiser would inline chained columns into an expression exponential in the step count.
    """

    def advance_search(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(get("_cuts", next_index - 1) < col("_key"), next_index).otherwise(
            index
        )

    steps = lit([2**power for power in reversed(range(num_chunks.bit_length()))])
    keyed = df.withColumn("_key", key)
    if by:
        indexed = null_safe_join(
            keyed, broadcast(_index_boundaries_by_group(boundaries, by, steps)), by, how
        )
    else:
        indexed = keyed.withColumns({"_first_cut": lit(0), "_steps": steps})
    # A group's last chunk and the next group's first share a boundary index. Adding the start index keeps ids unique.
    chunk_id = aggregate("_steps", "_first_cut", advance_search) + col("_first_cut")
    return indexed.withColumn("_cuts", boundaries.scalar()).select(
        *df.columns, chunk_id.alias("_chunk")
    )


def _index_boundaries_by_group(
    boundaries: DataFrame, by: Sequence[str], steps: Column
) -> DataFrame:
    """Return the first boundary index and the required binary search ``steps`` for each group with boundaries."""
    exploded = boundaries.select(posexplode("cuts").alias("_index", "_cut")).select(
        "_index", "_cut.*"
    )
    groups = exploded.groupBy(*by).agg(
        F.min("_index").alias("_first_cut"), count("*").alias("_held")
    )
    return groups.select(
        *by,
        "_first_cut",
        F.filter(steps, lambda step: step <= col("_held")).alias("_steps"),
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key. Spark also applies the limit before the shuffle, so hot keys are cheap."""
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
