"""Tests for collision-counting LSH against exact nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tellerstar.llm import neighbours, queries
from tellerstar.llm.neighbours import CollisionIndex, LshConfig, find_nearest_neighbours
from tests.llm.support import read_pandas_table, table, with_conflicting_columns
from tests.support import to_row_multiset, rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def assert_high_recall(result, data_dir: str) -> None:
    vectors = read_pandas_table(data_dir, "embeddings").set_index("vec_id").embedding
    unit_vectors = np.stack(
        [
            vector.astype(float) / np.linalg.norm(vector.astype(float))
            for vector in vectors
        ]
    )
    assert set(result.query_id) == {
        vec_id for vec_id in vectors.index if vec_id % 50 == 0
    }
    recalls = []
    for query_id, matches in result.sort_values("rank").groupby("query_id"):
        exact_scores = dict(
            zip(
                vectors.index,
                unit_vectors @ unit_vectors[vectors.index.get_loc(query_id)],
            )
        )
        del exact_scores[query_id]
        assert (
            list(matches["rank"]) == [1, 2, 3, 4, 5]
            and matches.score.is_monotonic_decreasing
        )
        assert list(matches.score) == pytest.approx(
            [exact_scores[vec_id] for vec_id in matches.vec_id], abs=1e-12
        )
        recalls.append(
            matches.vec_id.isin(sorted(exact_scores, key=exact_scores.get)[-5:]).mean()
        )
    assert np.mean(recalls) >= 0.95


def test_recall_and_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_high_recall(
        queries.collision_neighbours(spark, data_dir).toPandas(), data_dir
    )


def test_merges_results_across_shards_and_blocks(spark, sample_data):
    vectors = spark.read.parquet(f"{sample_data}/embeddings.parquet")
    result = find_nearest_neighbours(
        vectors.where("vec_id % 50 = 0"), vectors, shard_size=100, block_size=3
    )
    assert_high_recall(result.toPandas(), sample_data)


def test_verifies_few_candidates_when_neighbours_are_close(monkeypatch):
    rng = np.random.default_rng(1)
    verified_ids = set()
    original_best = neighbours._best
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 10, axis=0
    ) + 0.2 * rng.standard_normal((2000, 32))
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda ids, *args: verified_ids.update(ids) or original_best(ids, *args),
    )
    ids, _ = CollisionIndex(np.arange(2000), vectors, LshConfig()).search(
        0, vectors[0], 5
    )
    assert set(ids) < set(range(1, 10)) and len(verified_ids) < 50


def test_handles_edge_case_vectors(spark):
    valid_records = [
        (0, [1, 0]),
        (3, [2, 2]),
        (2, [2, 2]),
        (2, [2, 2]),
        (4, [-1e-30, 0]),
        (5, [1e30, 0]),
        (6, [1, 0, 0]),
    ]
    invalid_records = [
        (7, None),
        (8, []),
        (9, [0, 0]),
        (10, [1, None]),
        (11, [1, math.nan]),
        (12, [math.inf, 0]),
    ]
    vectors = with_conflicting_columns(
        table(
            spark, VECTORS_SCHEMA, [*valid_records, *invalid_records, (None, [1, 0])]
        ),
        "score rank shard block length",
    )
    result = find_nearest_neighbours(vectors.where("vec_id = 0 OR vec_id > 5"), vectors)
    assert to_row_multiset(result) == to_row_multiset(
        [(0, 1, 5, 1.0), (0, 2, 2, 0.5**0.5), (0, 3, 3, 0.5**0.5), (0, 4, 4, -1.0)]
    )


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    embedding = np.random.default_rng(2).standard_normal(61).tolist()
    vectors = table(
        spark, VECTORS_SCHEMA, [(vec_id, embedding) for vec_id in range(500)]
    )
    result = find_nearest_neighbours(
        vectors.where("vec_id = 2"), vectors, shard_size=100
    ).orderBy("rank")
    assert [row.vec_id for row in result.collect()] == [0, 1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            find_nearest_neighbours(
                table(spark, VECTORS_SCHEMA, []), table(spark, VECTORS_SCHEMA, [])
            )
        )
        == []
    )
