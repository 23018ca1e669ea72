"""Tests for cross-parsing against brute-force substring search, and for held-out accuracy. All texts are synthetic."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from tellerstar.llm import queries
from tellerstar.llm.languages import (
    CrossParser,
    identify_languages,
    train_language_automata,
    build_suffix_automaton,
)
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows

ENGLISH = "the quick brown fox jumps over the lazy dog and then it goes home"
GREEK = "η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο"


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    count = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        text, count = text[max(match_length, 1) :], count + 1
    return count


@pytest.mark.parametrize("lane_bytes", [1, 5, 64])
def test_phrase_counts_match_brute_force_for_any_lane_size(lane_bytes):
    rng = random.Random(lane_bytes)
    texts = [
        "",
        "ab" * 100,
        *("".join(rng.choices("aab cé", k=length)) for length in range(60)),
    ]
    parser = CrossParser(pa.array(texts), lane_bytes)
    for size in (0, 1, 10, 300):
        reference = "".join(rng.choices("aab é", k=size)).encode()
        expected = [
            brute_force_phrase_count(text.encode(), reference) for text in texts
        ]
        assert parser.phrases(*build_suffix_automaton(reference)).tolist() == expected


def test_classifies_held_out_documents_with_masked_labels(spark, sample_data, tmp_path):
    corpus = read_pandas_table(sample_data, "documents").set_index("doc_id")
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus.index]
    corpus.assign(
        lang=corpus.lang.mask(is_held_out, "hidden")
    ).reset_index().to_parquet(tmp_path / "documents.parquet")
    predictions = (
        queries.cross_parsed_languages(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .loc[corpus.index]
    )
    assert (
        list(predictions.held_out) == is_held_out
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == corpus.lang)[is_held_out].mean() > 0.98


def test_handles_edge_case_documents(spark):
    labelled = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GREEK, "el"),
        (2, GREEK, "zz"),
    ]
    automata = train_language_automata(
        make_documents_df(
            spark, [*labelled, (3, None, "de"), (4, "12", "fr"), (5, ENGLISH, None)]
        )
    )
    english_with_greek_prefix = f"{GREEK} " * 100 + f"{ENGLISH} " * 20_000
    records = [
        (1, None),
        (2, ""),
        (3, "1, 2!"),
        (None, "THE DOG"),
        (4, "αλεπού"),
        (4, "αλεπού"),
        (5, english_with_greek_prefix),
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, records), "lang_pred score"),
        automata,
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    expected = [
        *undetermined,
        (None, "en", True),
        (4, "el", False),
        (4, "el", False),
        (5, "en", True),
    ]
    assert to_row_multiset(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == to_row_multiset(expected)
    assert rows(identify_languages(make_documents_df(spark, []), automata)) == []


def test_reference_text_size_is_bounded(spark):
    labelled = make_documents_df(
        spark, [(doc_id, random_text(doc_id, 5000), "aa") for doc_id in range(20)]
    )
    (automaton,) = train_language_automata(
        labelled, sample_texts=5, reference_bytes=2000
    ).collect()
    assert 1900 < automaton.size < 2300


def test_language_is_undetermined_without_training_data(spark):
    automata = train_language_automata(make_documents_df(spark, []))
    assert rows(
        identify_languages(make_documents_df(spark, [(1, ENGLISH)]), automata)
    ) == [(1, "und", 0.0)]
