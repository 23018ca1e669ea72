"""DataFrame size estimation and materialisation of intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerstar.session import (
    short_lived_shuffles,
    get_shuffle_partitions,
    new_scratch_path,
    work_scope,
)

_UNKNOWN_BYTES = 2**62


def is_small(df: DataFrame) -> bool:
    """Whether everything ``df`` reads fits within ``spark.sql.autoBroadcastJoinThreshold``.

    Such data may be copied to every executor, and no group of it can overload a task. The answer comes
    from the sizes of the input files, not from a guess at how much a filter or an aggregation removes.
    A source of unknown size is not small.
    """
    return input_bytes(df) <= _broadcast_threshold(df.sparkSession)


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of all inputs of ``df``. Spark reports a very large value when a size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def estimate_num_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks needed to use every core with at most ``bytes_per_task`` of input each."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / bytes_per_task)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold, either by input size or after column pruning."""
    return is_small(df) or _plan_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(df.sparkSession)


def materialise(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, in its own session unless another is given.

    The result has no lineage, survives executor loss, and has a known size.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialise_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df``, then clean up its intermediate scratch directories and shuffle files."""
    path = new_scratch_path(spark, "step")
    with work_scope(spark), short_lived_shuffles(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialise ``df`` unless it is small, so that it is cheap to scan repeatedly."""
    return df if is_small(df) else materialise(df)


def _plan_size_bytes(plan) -> int:
    """Return the size estimate shown by ``explain("cost")``, for which PySpark has no accessor."""
    return int(plan.stats().sizeInBytes())


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
