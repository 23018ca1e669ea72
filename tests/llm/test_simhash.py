"""Test SimHash fingerprints and groups against brute-force pairwise comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import bit_count, col

from tellerstar.llm import queries, simhash
from tellerstar.operators.graphs import connected_components
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_pandas_table,
    table,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    components: dict[int, int] = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        for node in queue:
            neighbors = [
                key
                for key in fingerprints.keys() - components
                if (fingerprints[key] ^ fingerprints[node]).bit_count() <= radius
            ]
            components.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return components


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def test_simhash_groups_match_brute_force(spark, sample_data):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_pandas_table(sample_data, "documents").itertuples()
    }
    expected = [
        (key, f"{fingerprints[key]:016x}", component_id)
        for key, component_id in sorted(brute_force_components(fingerprints).items())
    ]
    assert sorted(rows(queries.simhash_groups(spark, sample_data))) == expected


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [*"aAÉé𡈽  \t\n\v\f\r\x1f\xa0\0", "word "]
    texts = [
        None,
        random_text(1, 200_000),
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(600)),
    ]
    actual_df = simhash.compute_fingerprints(make_documents_df(spark, enumerate(texts)))
    assert sorted(rows(actual_df)) == [
        (key, to_signed_int64(reference_simhash(text)))
        for key, text in enumerate(texts)
    ]


@pytest.mark.parametrize("tile_size, cell_size", [(8, 10**6), (4, 20)])
def test_small_tiles_and_cells_preserve_connected_components(
    spark, tile_size, cell_size
):
    rng = random.Random(2)
    fingerprints = [0, 0b1111, 2**64 - 1]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(2**bit for bit in rng.sample(range(64), rng.randrange(3, 7)))
        )
    expected = brute_force_components(
        {to_signed_int64(value): value for value in fingerprints}
    )
    fingerprints_df = table(spark, "fingerprint long", zip(expected))
    actual = dict(
        rows(
            connected_components(
                simhash.build_edges(fingerprints_df, 4, tile_size, cell_size)
            )
        )
    )
    assert {key: actual.get(key, key) for key in expected} == expected


@pytest.mark.parametrize("size", [0, 10**4, 10**6, 10**8, 10**11])
@pytest.mark.parametrize("radius", [0, 4, 7])
def test_fingerprints_within_radius_share_a_cell_at_any_corpus_size(size, radius):
    rng = random.Random(3)
    masks = simhash.build_cell_masks(size, radius, simhash.CELL_SIZE)
    assert all(
        size <= simhash.CELL_SIZE << (mask % 2**64).bit_count() for mask in masks
    )
    for _ in range(2000):
        flipped_bits = sum(2**bit for bit in rng.sample(range(64), radius))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    fingerprints_df = table(
        spark, "fingerprint long", [(2**popcount - 1,) for popcount in (0, 4, 5, 20)]
    )
    pairs_df = simhash.build_tile_pairs(
        simhash.build_tiles(fingerprints_df, [0], 10), radius=4
    )
    popcounts_df = pairs_df.select(
        bit_count(col("lower")[0]), bit_count(col("upper")[0])
    )
    assert sorted(rows(popcounts_df)) == [
        (0, 0),
        (0, 4),
        (4, 4),
        (4, 5),
        (5, 5),
        (20, 20),
    ]


def test_groups_edge_case_rows_and_large_duplicate_cluster(spark, as_if_large):
    long_text = random_text(1, 5000)
    short_text = random_text(2, 50)
    records = [
        (None, long_text),
        (7, long_text + " end"),
        (1, None),
        (2, " "),
        (3, short_text),
        (3, short_text),
        (None, random_text(3, 50)),
    ]
    records += [(n, long_text.upper().replace("Ü", "ü")) for n in range(10, 110)]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, records), "fingerprint component_id id_key whole"
    )
    groups_df = simhash.group_near_duplicates(corpus_df).select(
        "doc_id", "component_id"
    )
    assert to_row_multiset(groups_df) == to_row_multiset(
        zip([key for key, _ in records], [7, 7, 1, 1, 3, 3, None] + [7] * 100)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    records = [
        (2, random_text(1, 50)),
        (2, random_text(1, 50)),
        (5, random_text(1, 50)),
        (3, None),
        (4, ""),
        (None, random_text(2, 50)),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, records), "fingerprint component_id id_key whole"
    )
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert to_row_multiset(deduplicated_df) == to_row_multiset(
        corpus_df.where("doc_id IS NULL OR doc_id < 4").distinct()
    )


def test_deduplication_handles_empty_input(spark):
    assert rows(simhash.drop_near_duplicates(make_documents_df(spark, []))) == []
