"""Approximate nearest-neighbour search by cosine similarity, using query-aware LSH (Huang et al., 2015).

Each shard's index holds one sorted array per random projection of its unit vectors. A query centres a window
on its own projection in each array. A vector inside the window counts as a collision, and its exact cosine
similarity is computed once it reaches the collision threshold. Widening the windows replaces rehashing with
wider buckets (virtual rehashing), and stops once the search radius covers the farthest of the current top k.

Every vector is indexed. Shards and query blocks are bounded in size, and each block is searched against each shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tellerstar.session import get_shuffle_partitions

SHARD_SIZE = 16_384
QUERY_BLOCK_SIZE = 4096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Parameters for query-aware locality-sensitive hashing.

    A window extends ``half_width`` times the radius to each side. Each round multiplies the radius by up to ``growth``.
    A vector within the radius stays below the collision threshold with probability at most ``miss_rate``.
    """

    projections: int = 96
    half_width: float = 1.0
    first_radius: float = 0.25
    growth: float = 2.0
    miss_rate: float = 0.02
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The ``miss_rate`` quantile of the binomial collision count for a vector at exactly the search radius."""
        n = self.projections
        p = math.erf(self.half_width / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(prob <= self.miss_rate for prob in cdf))


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 5,
    lsh_config: LshConfig = LshConfig(),
    shard_size: int = SHARD_SIZE,
    block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``count`` nearest matches, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The search is approximate, but
    ``score`` is the exact cosine similarity in double precision, with ties broken by the smaller id. A query never
    matches its own id or a vector of a different dimension. Rows with a null id are dropped, as are vectors that are
    null, all zero, or contain a null or non-finite component. Results are deduplicated by id, keeping the best score.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    spark = vectors.sparkSession
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    num_blocks = max(
        math.ceil(queries.count() / block_size),
        math.ceil(spark.sparkContext.defaultParallelism / num_shards),
    )

    def search_shard(query_block: pa.Table, vector_shard: pa.Table) -> pa.Table:
        if not (len(query_block) and len(vector_shard)):
            return _RESULT_SCHEMA.empty_table()
        index = CollisionIndex(
            vector_shard["vec_id"].to_numpy(),
            _to_scaled_matrix(vector_shard),
            lsh_config,
        )
        query_ids = query_block["vec_id"].to_numpy()
        ids, scores = zip(
            *(
                index.search(query_id, query, count)
                for query_id, query in zip(query_ids, _to_scaled_matrix(query_block))
            )
        )
        return pa.table(
            [np.repeat(query_ids, [*map(len, ids)]), np.hstack(ids), np.hstack(scores)],
            schema=_RESULT_SCHEMA,
        )

    def partition_and_group(rows: DataFrame, shard: Column, block: Column):
        keyed = (
            rows.withColumn("length", size("embedding"))
            .withColumn("shard", shard)
            .withColumn("block", block)
        )
        keys = ["shard", "block", "length"]
        return keyed.repartition(
            min(4 * num_shards * num_blocks, 4 * get_shuffle_partitions(spark)), *keys
        ).groupBy(*keys)

    query_groups = partition_and_group(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    )
    vector_groups = partition_and_group(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    )
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= count)


class CollisionIndex:
    """An LSH index holding the sorted random projections of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lsh_config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._norms = _norms(vectors)
        self._hashing = lsh_config
        self._threshold = lsh_config.threshold
        self._lines = np.random.default_rng(lsh_config.seed).standard_normal(
            (lsh_config.projections, vectors.shape[1])
        )
        projected = self._lines @ (vectors / self._norms[:, None]).T
        sort_indices = projected.argsort(axis=1)

        # The span bounds the distance between any two projections of unit vectors. Shift the arrays into
        # well-separated ranges and concatenate them so that one binary search finds the windows in all of them.
        self._span = 2 * _norms(self._lines).max() + 1
        self._shifts = 4 * self._span * np.arange(lsh_config.projections)
        self._places = (
            np.take_along_axis(projected, sort_indices, axis=1) + self._shifts[:, None]
        ).ravel()
        self._rows = sort_indices.ravel()

    def search(
        self, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the approximate nearest neighbours, nearest first."""
        norm = _norms(query[None])[0]
        centres = self._lines @ (query / norm) + self._shifts
        left = right = np.searchsorted(self._places, centres)
        collisions = np.zeros(len(self._ids), int)
        is_unverified = self._ids != query_id
        ids = self._ids[:0]
        scores = np.empty(0)
        radius = self._hashing.first_radius
        while is_unverified.any():
            half_window = min(self._hashing.half_width * radius, self._span)
            new_left, new_right = np.searchsorted(
                self._places, [centres - half_window, centres + half_window]
            )
            collisions += self._tally(
                np.hstack([new_left, right]), np.hstack([left, new_right])
            )
            left, right = new_left, new_right

            candidates = np.flatnonzero(is_unverified & (collisions >= self._threshold))
            is_unverified[candidates] = False
            similarities = np.einsum("ij,j->i", self._vectors[candidates], query) / (
                self._norms[candidates] * norm
            )
            ids, scores = _best(
                np.hstack([ids, self._ids[candidates]]),
                np.hstack([scores, similarities]),
                count,
            )

            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == count else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self._hashing.growth, kth_distance)
        return ids, scores

    def _tally(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        colliding_rows = np.concatenate(
            [
                self._rows[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
        )
        return np.bincount(colliding_rows, minlength=len(self._ids))


def _best(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` highest-scoring distinct ids and their scores."""
    best_row_by_id: dict[int, int] = {}
    for row in np.lexsort((ids, -scores)):
        best_row_by_id.setdefault(ids[row], row)
        if len(best_row_by_id) == count:
            break
    rows = list(best_row_by_id.values())
    return ids[rows], scores[rows]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the embeddings, scaling each by a power of two to preserve cosines while keeping squares in float range."""
    vectors = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
        .astype(float)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        isnotnull("vec_id")
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return rows.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))
