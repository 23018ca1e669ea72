"""Tests for greedy string tiling against brute force, and for benchmark contamination detection. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from tellerstar.llm import decontamination, queries
from tellerstar.llm.tiling import greedy_tiles
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_pandas_table,
    table,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows

ITEMS_SCHEMA = "item_id long, text string"
PASSAGES = [
    "Which river flows through Zed?",
    "The old Quill river does,",
    "as every child there knows.",
]
QUESTION = " ".join(PASSAGES)


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, "end"], [*text, "stop"], []

    def get_match_length(p: int, t: int) -> int:
        return next(
            length
            for length in range(len(pattern))
            if pattern[p + length] != text[t + length]
        )

    while True:
        p, t = max(
            product(range(len(pattern)), range(len(text))),
            key=lambda starts: get_match_length(*starts),
        )
        if (length := get_match_length(p, t)) < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["end"] * length, [
            "stop"
        ] * length
        tiles.append((p, t, length))


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_greedy_tiles_match_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(150):
        pattern, text = (
            rng.choices([1, 1, 1, 2, -3], k=rng.randrange(45)) for _ in range(2)
        )
        text += pattern * (rng.random() < 0.2)
        actual = greedy_tiles(
            np.array(pattern, np.int64), np.array(text, np.int64), min_match
        )
        assert actual == brute_force_tiles(pattern, text, min_match)


@pytest.mark.parametrize("filter_bits", [0, decontamination.MAX_FILTER_BITS])
def test_find_overlaps_matches_brute_force(
    spark, monkeypatch, as_if_large, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abcde", k=size) for size in sizes]
        for sizes in (range(2, 14), range(0, 90, 3))
    )
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = sorted(brute_force_tiles(item, text, 3))
        if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
            expected.append((doc_id, item_id, coverage, tiles))
    corpus = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = enumerate(map(" ".join, items))
    result = decontamination.find_overlaps(
        corpus, table(spark, ITEMS_SCHEMA, benchmark), min_match=3
    )
    assert sorted(rows(result)) == expected and 20 < len(expected) < 300


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample_data):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = read_pandas_table(sample_data, "benchmark").text.map(normalise_text)
    corpus = read_pandas_table(sample_data, "documents")
    expected_flags = [
        any(item in text for item in items) for text in corpus.text.map(normalise_text)
    ]
    result = queries.benchmark_tiling(spark, sample_data).select(
        "doc_id", "contaminated"
    )
    assert to_row_multiset(result) == to_row_multiset(
        zip(corpus.doc_id, expected_flags)
    ) and any(expected_flags)


def test_flags_long_match_regardless_of_item_length(spark):
    words = [f"w{number}" for number in range(200)]
    excerpts = [words[50:149], words[187:], words[:12], words[:12] + words[100:112]]
    corpus = make_documents_df(
        spark,
        [
            (n, " ".join([random_text(n, 30), *excerpt, "end"]))
            for n, excerpt in enumerate(excerpts)
        ],
    )
    items = table(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    flagged = [(0, True, 1, 1, 99 / 200, 1), (1, True, 1, 1, 13 / 200, 1)]
    clean = [(doc_id, False, 0, None, None, None) for doc_id in (2, 3)]
    assert to_row_multiset(
        decontamination.screen_documents(corpus, items)
    ) == to_row_multiset(flagged + clean)


def test_handles_reordered_passages_and_edge_case_rows(spark):
    reordered_text = f" {random_text(1, 50_000)} ".join(reversed(PASSAGES)).upper()
    records = [
        (1, reordered_text),
        (2, PASSAGES[0] * 9),
        (3, None),
        (4, ""),
        (5, QUESTION),
        (5, QUESTION),
        (None, QUESTION),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark, records), "item_id coverage source seeds id_key"
    )
    item_records = [
        (9, QUESTION),
        (8, QUESTION),
        (8, QUESTION),
        (7, None),
        (6, ""),
        (None, "Which river"),
    ]
    items = with_conflicting_columns(
        table(spark, ITEMS_SCHEMA, item_records), "doc_id size words"
    )
    clean = [(doc_id, False, 0, None, None, None) for doc_id in (2, 3, 4)]
    flagged = [
        (1, True, 2, 8, 1.0, 3),
        (5, True, 2, 8, 1.0, 1),
        (None, True, 2, 8, 1.0, 1),
    ]
    assert to_row_multiset(
        decontamination.screen_documents(corpus, items)
    ) == to_row_multiset(clean + flagged)
    assert to_row_multiset(
        decontamination.drop_contaminated(corpus, items)
    ) == to_row_multiset(corpus.where("doc_id IN (2, 3, 4)"))


@pytest.mark.parametrize(
    "texts, items",
    [([], [QUESTION]), ([QUESTION], [])],
    ids=["no documents", "no items"],
)
def test_handles_empty_tables(spark, texts, items):
    corpus = make_documents_df(spark, enumerate(texts))
    assert rows(
        decontamination.drop_contaminated(
            corpus, table(spark, ITEMS_SCHEMA, enumerate(items))
        )
    ) == rows(corpus)
