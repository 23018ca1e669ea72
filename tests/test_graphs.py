"""Test connected components and PageRank against reference implementations, directly and through the queries."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from tellerstar.analytics import queries
from tellerstar.identity import queries as identity
from tellerstar.operators import graphs
from tellerstar.operators.graphs import connected_components, page_rank
from tellerstar.schema import DIM_CLIENT, FACT
from tests.support import rows, write_tables


def brute_force_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    return {node: min(component) for component in components for node in component}


def solve_page_rank(
    nodes: list[int], edges: list[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**62), 2**62 - 1), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(900, 1100)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    assert sorted(rows(connected_components(edges_df))) == sorted(
        brute_force_components(edges).items()
    )


def test_identity_queries_resolve_long_chain_and_hub(spark, tmp_path):
    chain = random.Random(4).sample(range(100), 100)
    hub = range(100, 400)
    # Synthetic clients. Neighbours in the chain have names at edit distance 1 and share an email or phone number.
    attributes = [
        ("a" * (n + 1), f"{n // 2}@example.com", f"{10**9 + (n + 1) // 2}")
        for n in range(len(chain))
    ]
    attributes += [
        ("Hub", f"own{client_id}@example.com", "0100000000") for client_id in hub
    ]
    clients = [
        (client_id, name, "Lou", date(1990, 1, 1), None, email, phone, None, "Senior")
        for client_id, (name, email, phone) in zip([*chain, *hub], attributes)
    ]
    data_dir = write_tables(tmp_path, {DIM_CLIENT: clients, FACT: []}, files=4)
    expected = brute_force_components([*zip(chain, chain[1:]), *zip(hub, hub[1:])])
    for query in (identity.client_identity_clusters, identity.client_contact_groups):
        assert {row[0]: row[1] for row in query(spark, data_dir).collect()} == expected


@pytest.mark.parametrize("edges_per_key", [2, graphs.EDGES_PER_KEY])
def test_page_rank_handles_dangling_and_isolated_nodes(
    spark, monkeypatch, edges_per_key
):
    monkeypatch.setattr(graphs, "EDGES_PER_KEY", edges_per_key)
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 1), (2, 3, 5)]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip(["source", "target", "weight"], zip(*edges))))
    )
    scores = page_rank(spark.range(5).toDF("node"), edges_df, tolerance=1e-4)
    assert dict(rows(scores)) == pytest.approx(
        solve_page_rank(list(range(5)), edges), abs=1e-4
    )
