"""Test token ids, ORC token files and batch packing against the reference tokenizer. All texts are synthetic."""

from __future__ import annotations

import random
import string
import zlib
from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import AddedToken, Tokenizer

from tellerstar.llm import packing, queries, token_files, tokens
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_pandas_table,
    table,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, rows, setting

TEXT_FRAGMENTS = [
    *"ab  \t\n\r'sé€1.\0",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "à",
    "𡈽",
    "<|endoftext|>",
    " the",
    "'ll",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokens.default_vocabulary()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memory", [0, tokens.REMEMBERED_BYTES])
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, monkeypatch, name, memory
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", memory)
    tokenizer = Tokenizer.from_file(str(Path(vocabulary).with_name(name)))
    rng = random.Random(1)
    encode = tokens.build_encoder(tokenizer)
    random_batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
        for _ in range(3)
    ]
    for texts in [[""], ["a"], *random_batches, ["", ""]]:
        ids, offsets = encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == expected


def test_word_is_cached_once_regardless_of_surrounding_delimiters(vocabulary):
    encode = tokens.build_encoder(Tokenizer.from_file(vocabulary))
    encode(
        pa.array(["ledger, (ledger)", "ledger.\n\nledger\tledger", "12ledger-ledger34"])
    )
    assert [word for word in encode._words.to_pylist() if "ledger" in word] == [
        "ledger"
    ]


@pytest.mark.parametrize(
    "added", [[], ["a1.", "[X]"], ["s\n"], [AddedToken("ab", single_word=True)]]
)
def test_splitting_on_punctuation_and_line_breaks_preserves_token_ids(
    vocabulary, added
):
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = random.Random(2)
    tokenizer.add_tokens(added)
    fragments = [
        *TEXT_FRAGMENTS * 3,
        *string.punctuation,
        *"\n\n\n\v\fZ9²«»—",
        "\r\n",
        "'re",
        "'T",
        "00",
        "a1.",
        "[X]",
        "ab",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(10_000)
    ]
    ids, offsets = tokens.build_encoder(tokenizer)(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


def test_token_files_round_trip_ids_and_offsets(spark, sample_data, ids_of):
    documents_pdf = read_pandas_table(sample_data, "documents").sort_values("doc_id")
    sequences = [ids_of(text) for text in documents_pdf.text]
    checksums = [
        zlib.crc32(np.array(sequence, "<u4").tobytes()) for sequence in sequences
    ]
    expected = zip(
        documents_pdf.doc_id,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert sorted(rows(queries.orc_token_files(spark, sample_data))) == list(expected)


def test_token_files_preserve_edge_case_rows(spark, tmp_path, vocabulary, ids_of):
    records = [
        (None, "no id"),
        (-1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 200_000)),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, records[::-1]), "ids shard offset start n_tokens"
    )
    token_files.write_token_files(documents_df, str(tmp_path), vocabulary)
    actual = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, ids_of(text)) for doc_id, text in records
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )


def test_empty_input_produces_empty_store_and_no_batches(spark, tmp_path, vocabulary):
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), vocabulary
    )
    assert (
        rows(
            token_files.with_checksums(
                token_files.read_token_files(spark, str(tmp_path))
            )
        )
        == []
    )
    assert rows(packing.pack_documents(make_documents_df(spark, []), vocabulary)) == []


@pytest.fixture(scope="module")
def striped(spark, vocabulary, tmp_path_factory) -> str:
    """Write token files with small ORC stripes for 64,000 short documents with even ids and return the directory."""
    output_dir = str(tmp_path_factory.mktemp("striped"))
    documents_df = spark.range(0, 128_000, 2).select(
        col("id").alias("doc_id"), F.bin(col("id") % 999).alias("text")
    )
    token_files.write_token_files(
        documents_df, output_dir, vocabulary, stripe_bytes=1024
    )
    return output_dir


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_orc_files_are_sorted_by_doc_id_and_splittable_by_stripe(spark, striped):
    files = [
        orc.ORCFile(path) for path in sorted(Path(striped, "shards").glob("*.orc"))
    ]
    assert [
        key for file in files for key in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == [*range(0, 128_000, 2)]
    assert all(
        file.file_version == "0.12" and file.row_index_stride == 1000 for file in files
    )
    assert sum(file.nstripes for file in files) > len(files)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        num_partitions = (
            token_files.read_token_files(spark, striped)
            .select(spark_partition_id())
            .distinct()
            .count()
        )
    assert num_partitions > len(files)


def test_lookup_is_pruned_by_row_index_and_bloom_filter(spark, striped, ids_of):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        present_df, absent_df = (
            token_files.read_token_files(spark, striped, [doc_id])
            for doc_id in (70_500, 70_501)
        )
        assert [row.ids for row in present_df.collect()] == [
            ids_of(f"{70_500 % 999:b}")
        ]
        assert (
            0
            < count_scanned_rows(present_df.select("*"))
            <= token_files.ROWS_PER_INDEX_ENTRY
        )
        assert count_scanned_rows(absent_df) == 0


def count_padded_tokens(histogram: Counter, boundaries) -> int:
    return sum(
        count * min(upper for upper in boundaries if upper >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_optimal_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for size in range(1, 40):
        histogram = Counter(rng.choices([1, 2, 3, 5, 8, 9, 10, 30, 31, 64], k=size))
        *shorter_lengths, max_length = sorted(histogram)
        candidates = combinations(
            shorter_lengths, min(buckets - 1, len(shorter_lengths))
        )
        boundaries = packing.optimal_boundaries(histogram, buckets)
        assert len(boundaries) <= buckets and boundaries == sorted(set(boundaries))
        assert count_padded_tokens(histogram, boundaries) == min(
            count_padded_tokens(histogram, (*c, max_length)) for c in candidates
        )


def assert_valid_batches(packed_pdf, token_budget: int) -> None:
    batches = packed_pdf.groupby("batch_id").agg(
        bucket=("bucket", "max"),
        lengths=("padded_length", "nunique"),
        length=("padded_length", "max"),
    )
    batches["slots"] = packed_pdf.groupby("batch_id").slot.agg(sorted)
    assert (
        list(batches.index) == list(range(len(batches)))
        and (batches.lengths == 1).all()
    )
    assert all(slots == list(range(len(slots))) for slots in batches.slots)
    free_slots = token_budget // batches.length - batches.slots.map(len)
    assert (free_slots >= 0).all() and (
        free_slots[batches.bucket.duplicated(keep="last")] == 0
    ).all()
    assert packed_pdf.n_tokens.between(1, packed_pdf.padded_length).all()


def test_every_token_is_packed_exactly_once(spark, sample_data, ids_of):
    packed_pdf = queries.length_bucket_batches(spark, sample_data).toPandas()
    documents_pdf = read_pandas_table(sample_data, "documents")
    assert_valid_batches(packed_pdf, packing.TOKEN_BUDGET)
    expected_lengths = {
        row.doc_id: len(ids_of(row.text)) for row in documents_pdf.itertuples()
    }
    assert packed_pdf.groupby("doc_id").n_tokens.sum().to_dict() == expected_lengths
    assert packed_pdf.n_tokens.sum() > 0.9 * packed_pdf.padded_length.sum()


def test_packs_edge_case_lengths_and_skewed_bucket(spark, either_size):
    edge_cases = [(None, 3), (1, None), (2, 0), (3, 10), (3, 10), (4, 11), (5, 25)]
    lengths_df = table(
        spark,
        "doc_id long, n_tokens long",
        edge_cases + [(n, 4) for n in range(10, 310)],
    )
    packed_df = packing.pack_lengths(
        with_conflicting_columns(lengths_df, "bucket slot place draw"), 10, 3, 30
    )
    assert_valid_batches(packed_df.toPandas(), 30)
    assert to_row_multiset(
        packed_df.where("n_tokens <> 4").select("doc_id", "token_start", "n_tokens")
    ) == to_row_multiset(
        [
            (None, 0, 3),
            (3, 0, 10),
            (3, 0, 10),
            (4, 0, 10),
            (4, 10, 1),
            (5, 0, 10),
            (5, 10, 10),
            (5, 20, 5),
        ]
    )


def test_packs_null_empty_and_very_long_texts(spark, vocabulary, ids_of):
    records = [(1, None), (2, ""), (3, random_text(1, 100_000))]
    token_counts_df = (
        packing.pack_documents(make_documents_df(spark, records), vocabulary)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert dict(rows(token_counts_df)) == {
        doc_id: len(ids_of(text)) for doc_id, text in records
    }
