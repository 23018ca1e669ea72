"""Connected components and PageRank over edge tables with 64-bit node ids, using joins regardless of graph size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise, materialise_if_large

CHECKPOINT_INTERVAL = 8
# Nodes with a higher out-degree than this have their edges salted across several join keys.
EDGES_PER_KEY = 100_000


def link_by_shared_key(memberships: DataFrame, node: str) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that match on all other columns, which must be non-null.

    Each node is linked to the minimum node of its group, giving n - 1 edges for n members instead of all pairs.
    """
    keys = [column for column in memberships.columns if column != node]
    groups = memberships.groupBy(keys).agg(
        F.min(node).alias("a"), F.max(node).alias("largest")
    )
    roots = materialise(groups.filter(col("a") < col("largest")).drop("largest"))
    return (
        lookup_join(memberships, roots, keys)
        .select("a", col(node).alias("b"))
        .filter(col("a") != col("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node on an edge ``(a, b)``; the component id is its minimum node id.

    Alternates the small-star and large-star steps of Kiveris et al. (2014) until every component is a star
    rooted at its minimum node. The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    non_loops = edges.filter(col("a") != col("b"))
    edges = materialise(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialise(
            _large_star(materialise_if_large(_small_star(edges))).distinct()
        )
    roots = edges.select("a", col("a").alias("b")).distinct()
    return union_by_name([edges, roots]).select(
        col("b").alias("node"), col("a").alias("component")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute PageRank as ``(node, score)`` over weighted edges ``(source, target, weight)`` between ``nodes``.

    Dangling nodes distribute their score uniformly to all nodes. The scores sum to 1, and their
    L1 error is at most ``tolerance``.

    Teleportation goes through a virtual node with a null id, so an iteration is one join and sum with no global
    total. Several iterations then fit in one job, and scores are checkpointed every ``CHECKPOINT_INTERVAL`` iterations.
    """
    transitions = materialise(
        _with_slices(materialise(_build_transitions(nodes, edges, damping)))
    )
    in_weights = transitions.groupBy(col("target").alias("node"), "slices").agg(
        F.sum("share").alias("score")
    )
    scores = materialise(_normalise_scores(in_weights))

    # Dropping the virtual node at the end amplifies the error by at most 4 / damping.
    max_error = tolerance * damping / 4
    contraction = damping**CHECKPOINT_INTERVAL
    for _ in range(math.ceil(math.log(max_error / 2, contraction))):
        previous_scores = scores
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores, transitions)
        scores = materialise(scores)
        if (
            _l1_distance(previous_scores, scores) * contraction / (1 - contraction)
            <= max_error
        ):
            break
    return _normalise_scores(scores.filter(isnotnull("node"))).select("node", "score")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("is_larger", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).isEmpty()


def _with_parent(edges: DataFrame, end: str) -> DataFrame:
    """Add ``parent``, the minimum of the endpoint in column ``end`` and its neighbours."""
    parents = edges.groupBy(col("b").alias("child")).agg(F.min("a").alias("parent"))
    joined = lookup_join(edges, parents.withColumnRenamed("child", end), end, "left")
    return joined.withColumn("parent", coalesce("parent", end))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    child = when(col("a") == col("parent"), col("b")).otherwise(col("a"))
    return _with_parent(edges, "b").select(col("parent").alias("a"), child.alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its parent."""
    return _with_parent(edges, "a").select(col("parent").alias("a"), "b")


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build transition probabilities ``(source, target, share)`` that sum to 1 per source, virtual node included."""
    edges = edges.filter(col("weight") > 0)
    virtual_node = lit(None).cast("long")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    sources = nodes.select(col("node").alias("source")).join(
        out_weights, "source", "left"
    )
    parts = [
        lookup_join(edges, out_weights, "source").select(
            "source", "target", damping * col("weight") / col("outgoing")
        ),
        sources.select(
            "source", virtual_node, when(isnull("outgoing"), 1.0).otherwise(1 - damping)
        ),
        nodes.select(virtual_node, "node", lit(damping / max(nodes.count(), 1))),
        nodes.limit(1).select(virtual_node, virtual_node, lit(1 - damping)),
    ]
    return union_by_name(part.toDF("source", "target", "share") for part in parts)


def _with_slices(transitions: DataFrame) -> DataFrame:
    """Add ``slice``, the transition's salt within its source node, and ``slices``, the salt count of its target."""
    salt_counts = transitions.groupBy(array("source").alias("end")).agg(
        ceil(count("*") / EDGES_PER_KEY).alias("count")
    )
    hot_nodes = materialise(salt_counts.filter(col("count") > 1))

    def with_salt_count(end: str, df: DataFrame) -> DataFrame:
        # Wrapping the key in an array makes the join null-safe, so the virtual node matches.
        return (
            lookup_join(df.withColumn("end", array(end)), hot_nodes, "end", "left")
            .fillna({"count": 1})
            .drop("end")
        )

    salted = (
        with_salt_count("source", transitions)
        .withColumn("slice", pmod(xxhash64("target"), "count"))
        .drop("count")
    )
    return with_salt_count("target", salted).withColumnRenamed("count", "slices")


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one PageRank iteration and return the updated scores."""
    replicated = scores.select(
        "node", "score", explode(sequence(lit(0), col("slices") - 1)).alias("copy")
    )
    joined = transitions.join(
        replicated,
        col("source").eqNullSafe(col("node")) & (col("slice") == col("copy")),
    )
    new_score = F.sum(col("score") * col("share")).alias("score")
    return joined.groupBy(col("target").alias("node"), "slices").agg(new_score)


def _l1_distance(earlier: DataFrame, later: DataFrame) -> float:
    deltas = (
        union_by_name([later, earlier.withColumn("score", -col("score"))])
        .groupBy("node")
        .sum("score")
    )
    return deltas.agg(F.sum(F.abs("sum(score)"))).first()[0] or 0.0


def _normalise_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )
