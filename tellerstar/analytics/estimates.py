"""Approximate aggregations using sketches: fixed-size summaries that merge without shuffling the underlying rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trim,
    trunc,
)

from tellerstar.sources.warehouse import Release, Warehouse
from tellerstar.star import Star

CLIENT_SKETCHES = "active_client_sketches"

# 2**12 registers estimate a distinct count with a standard error of 1.6%.
HLL_LG_CONFIG_K = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Tracking this many ids bounds the error of each estimated count to 0.022% of the total row count.
MAX_TRACKED_IDS = 10_000
SKETCH_GROUPS = 256


def publish_client_sketches(warehouse: Warehouse, star: Star) -> Release:
    """Publish the transaction count and a HyperLogLog sketch of client ids per branch and month."""
    sketches = star.dated_facts.groupBy(
        "agence_id", trunc("date_complete", "month").alias("debut_mois")
    ).agg(
        count("*").alias("nb_transactions"),
        hll_sketch_agg("client_id", HLL_LG_CONFIG_K).alias("clients"),
    )
    draft = warehouse.draft()
    draft.write(CLIENT_SKETCHES, sketches)
    return draft.publish()


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per branch and month, per branch, per month and overall, using only stored sketches."""
    return sketches.cube("agence_id", "debut_mois").agg(
        F.sum("nb_transactions").alias("nb_transactions"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("nb_clients_estimes"),
    )


def estimate_amount_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per segment and type, along with the exact min and max."""
    percentiles = percentile_approx(
        "montant", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.with_client(star.facts, "segment")
        .groupBy("segment", "type_transaction")
        .agg(
            count("*").alias("nb_transactions"),
            F.min("montant").alias("montant_min"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("montant").alias("montant_max"),
        )
    )


def estimate_frequent_clients(
    staged_transactions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the client ids that appear in at least ``min_share`` of the rows, as trimmed strings.

    Less frequent ids may also be returned, but none below half of ``min_share``.
    Per-task frequent-item sketches are merged in groups first, so that no single task receives them all.
    """
    share_threshold = 0.75 * min_share
    max_tracked = max(MAX_TRACKED_IDS, int(10 / min_share))
    client_ids = staged_transactions.dropna(subset="client_id").select(
        trim("client_id").alias("client_id"),
        (spark_partition_id() % SKETCH_GROUPS).alias("group"),
    )
    sketches = client_ids.groupBy("group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(client_id, {max_tracked})").alias("sketch"),
    )
    # Spark fails when combining zero sketches. A constant grouping key makes tasks with no input skip the combine.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    return (
        merged.select(
            "rows", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
        )
        .filter(col("count") >= share_threshold * col("rows"))
        .select(
            col("item").alias("client_id"), col("count").alias("nb_lignes_estimees")
        )
    )
