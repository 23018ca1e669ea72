"""Random sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tellerstar.functions.draws import uniform
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.ordered import with_window_measures, row_number
from tellerstar.operators.sizing import materialise_if_large

BUCKETS = 1024


def exact_stratified_sample(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    sample_size: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample ``sample_size(n)`` rows from each stratum of n rows, taking the lowest random draws on the unique ``key``.

    Adds ``stratum_size`` and ``draw_no``, the 1-based rank of a sampled row within its stratum. A histogram of the
    draws prunes buckets that cannot contain a sampled row, so little more than the sample itself is shuffled.
    The ``strata`` columns must not be null.
    """
    draw = uniform(key, "sample", seed)
    bucketed = df.withColumns({"_draw": draw, "_bucket": floor(draw * BUCKETS)})
    stratum_window = Window.partitionBy(*strata)
    needed_buckets = (
        bucketed.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "lower_draws",
            F.sum("count").over(stratum_window.orderBy("_bucket")) - col("count"),
        )
        .filter(col("lower_draws") < sample_size(col("stratum_size")))
        .select(*strata, "_bucket", "stratum_size")
    )
    candidates = materialise_if_large(
        lookup_join(
            bucketed, materialise_if_large(needed_buckets), [*strata, "_bucket"]
        )
    )
    return (
        with_window_measures(candidates, strata, ["_draw", key], draw_no=row_number())
        .filter(col("draw_no") <= sample_size(col("stratum_size")))
        .select(*df.columns, "stratum_size", "draw_no")
    )
