"""Symbol encoding for the n-gram model: one symbol per token seen at least twice, and fallback classes for the rest.

The vocabulary is a table keyed by 63-bit token hashes, and its size grows with the training corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length, transform

from tellerstar.llm.arrays import (
    lengths_to_offsets,
    strings_from_offsets,
    iter_rows,
    flatten_to_bytes,
    factorise,
    offsets_to_parent_indices,
    tokenise,
    squeezed,
    iter_text_chunks,
    decompress_array,
    lookup_values,
)
from tellerstar.llm.ngram_tables import (
    BLOCK_DDL,
    NgramTable,
    block,
    shard_ngrams,
    map_blocks,
    summed,
    with_chunk_ids,
)
from tellerstar.operators.sizing import (
    is_small,
    materialise,
    materialise_and_clean_up,
    estimate_num_tasks,
)

CHUNK_BYTES = 4 << 20
TEXT_BYTES_PER_SHARD = 64 << 20

# Symbol 0 is reserved for left-padding shorter n-grams.
START, END = 1, 2
# Symbols for the second and later tokens in a run where each repeats one of the previous two. Without these,
# repeating a common word would score as fluent text.
REPEAT_SYMBOLS = range(3, 19)
# Out-of-vocabulary (OOV) tokens are classified by word shape and by length in three-byte buckets.
_SHAPES = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper, pc.utf8_is_digit)
_LENGTHS = 8
RARE_SYMBOLS = range(
    REPEAT_SYMBOLS.stop, REPEAT_SYMBOLS.stop + (len(_SHAPES) + 1) * _LENGTHS
)

# A chunk is one row holding a few megabytes of text, dictionary-encoded as ``codes`` that index into ``alphabet``.
# ``documents`` holds each text's index into ``doc_ids``. The first ``new_texts`` texts were not seen in training.
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "documents": pa.binary(),
        "new_texts": pa.int64(),
        "alphabet": pa.binary(),
        "codes": pa.binary(),
        "bounds": pa.binary(),
    }
)
_CHUNK_DDL = "doc_ids array<long>, documents binary, new_texts long, alphabet binary, codes binary, bounds binary"
# Before the vocabulary lookup, ``alphabet`` holds token hashes and ``classes`` holds their fallback OOV classes.
_TOKENS = _CHUNK_SCHEMA.append(pa.field("classes", pa.binary()))
_TOKENS_COLUMNS = f"{_CHUNK_DDL}, classes binary"


@dataclass(frozen=True)
class SymbolTable:
    """A vocabulary whose ``table`` maps each token hash to its symbol and count."""

    table: NgramTable

    @classmethod
    def learn(cls, texts: DataFrame) -> SymbolTable:
        """Assign a symbol to each token seen at least twice. Frequent tokens get small ids, which compress well."""
        n_shards = estimate_num_tasks(texts, TEXT_BYTES_PER_SHARD)

        def count_tokens(batches):
            for chunk in iter_text_chunks(batches, CHUNK_BYTES):
                tokens, _ = tokenise(chunk["text"])
                token_hashes = _hash_tokens(tokens.dictionary)
                counts = np.bincount(tokens.indices.to_numpy())
                sort_indices = token_hashes.argsort()
                yield from shard_ngrams(
                    token_hashes[np.newaxis, sort_indices],
                    [counts[sort_indices]],
                    n_shards,
                )

        def assign_symbols(shard, token_hashes, values):
            # Exclude singletons so that the model also learns the frequency of OOV tokens.
            is_repeated = values[0] > 1
            counts = values[0][is_repeated]
            ranks = (-counts).argsort(kind="stable").argsort()
            return block(
                shard,
                token_hashes[:, is_repeated],
                [RARE_SYMBOLS.stop + ranks * n_shards + shard, counts],
            )

        partial_counts = texts.select("text").mapInArrow(count_tokens, BLOCK_DDL)
        blocks = materialise_and_clean_up(
            texts.sparkSession, lambda: summed(partial_counts, n_shards, assign_symbols)
        )
        return cls(
            NgramTable(blocks, n_shards, blocks.agg(F.sum("size")).first()[0] or 0)
        )

    @property
    def vocabulary(self) -> DataFrame:
        """The vocabulary as ``(token, symbol, n)`` rows, where ``token`` is the token hash and ``n`` is its count."""

        def to_record_batches(token_hashes, values):
            yield pa.record_batch(
                [*token_hashes, *values], names=["token", "symbol", "n"]
            )

        return map_blocks(
            self.table.blocks, to_record_batches, "token long, symbol long, n long"
        )

    @property
    def predicted(self) -> int:
        """The number of distinct symbols that can follow a context."""
        return self.table.size + RARE_SYMBOLS.stop - END

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``(doc_id, texts, is_seen)`` as a materialised table of chunks, each with its ``size`` in symbols.

        Each text is wrapped in ``START`` and ``END``. ``is_seen`` marks documents from the vocabulary's training
        set. Their texts come last in a chunk and are encoded twice: first leave-one-out, with an OOV class for
        each token that occurs less than twice in the other documents, then as they were encoded in training.

        The vocabulary is broadcast if it fits within Spark's broadcast threshold. Otherwise it is joined with each
        chunk's distinct tokens. Both strategies produce the same symbols.
        """
        spark = documents.sparkSession
        output_schema = f"{_CHUNK_DDL}, size long"
        sizes = transform("texts", octet_length).alias("sizes")
        concatenated = documents.select(
            "doc_id", "is_seen", concat_ws("", "texts").alias("text"), sizes
        )

        def encode_with_broadcast():
            table = self.vocabulary.toArrow().sort_by("token")
            broadcast_vocabulary = spark.sparkContext.broadcast(
                [column.to_numpy() for column in table.columns]
            )

            def lookup_tokens(token_hashes, _):
                vocabulary_hashes, *value_columns = broadcast_vocabulary.value
                return np.stack(
                    [
                        lookup_values(vocabulary_hashes, values, token_hashes[0], 0)
                        for values in value_columns
                    ]
                )

            def encode_batches(batches):
                return (
                    _encode_symbols(chunk, lookup_tokens)
                    for chunk in iter_rows(_tokenise_batches(batches))
                )

            return with_chunk_ids(
                concatenated.mapInArrow(encode_batches, output_schema)
            )

        def encode_with_join():
            chunks = materialise(
                with_chunk_ids(
                    concatenated.mapInArrow(_tokenise_batches, _TOKENS_COLUMNS)
                )
            )
            return with_chunk_ids(
                self.table.look_up(
                    chunks, _sorted_token_hashes, _encode_symbols, output_schema
                )
            )

        return materialise_and_clean_up(
            spark,
            encode_with_broadcast if is_small(self.table.blocks) else encode_with_join,
        )


def extract_ngrams(chunk: dict, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to ``order``, yield the sorted distinct n-grams and the index of the one ending at each position.

    Each text is left-padded with ``START``.
    """
    alphabet = np.cumsum(decompress_array(chunk["alphabet"]))
    starts = decompress_array(chunk["bounds"])[:-1]
    ngrams = alphabet[np.newaxis]
    ngram_indices = lagged_codes = decompress_array(chunk["codes"])
    yield ngrams, ngram_indices
    for _ in range(1, order):
        lagged_codes = np.roll(lagged_codes, 1)
        lagged_codes[starts] = START
        unique_indices, inverse_indices = factorise(
            ngram_indices * len(alphabet) + lagged_codes
        )
        ngrams = np.vstack(
            [
                ngrams.take(ngram_indices[unique_indices], axis=1),
                alphabet[lagged_codes[unique_indices]],
            ]
        )
        ngram_indices = inverse_indices
        yield ngrams, ngram_indices


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    token_bytes = tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )
        >> 1
    ).view(np.int64)


def _tokenise_batches(batches: Iterable) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        chunk = chunk.sort_by("is_seen")
        doc_indices = pc.list_parent_indices(chunk["sizes"]).to_numpy()
        texts = strings_from_offsets(
            flatten_to_bytes(chunk["text"])[0],
            lengths_to_offsets(chunk["sizes"].flatten().to_numpy()),
        )
        tokens, offsets = tokenise(texts)
        distinct_tokens = tokens.dictionary
        has_shape = [
            predicate(distinct_tokens).to_numpy(zero_copy_only=False)
            for predicate in _SHAPES
        ]
        shape_ids = np.select(has_shape, range(len(_SHAPES)), len(_SHAPES))
        oov_classes = (
            RARE_SYMBOLS.start
            + shape_ids * _LENGTHS
            + np.minimum(
                pc.binary_length(distinct_tokens).to_numpy() // 3, _LENGTHS - 1
            )
        )
        n_unseen = doc_indices.searchsorted(chunk["is_seen"].false_count)
        compressed = map(squeezed, (tokens.indices.to_numpy(), offsets, oov_classes))
        row = (
            chunk["doc_id"].to_pylist(),
            squeezed(doc_indices),
            n_unseen,
            _hash_tokens(distinct_tokens).tobytes(),
            *compressed,
        )
        yield pa.record_batch([[value] for value in row], _TOKENS)


def _sorted_token_hashes(chunk: dict) -> list[np.ndarray]:
    return [np.sort(np.frombuffer(chunk["alphabet"], np.int64))[np.newaxis]]


def _encode_symbols(
    chunk: dict, numbers_of: Callable[..., np.ndarray]
) -> pa.RecordBatch:
    token_hashes = np.frombuffer(chunk["alphabet"], np.int64)
    sort_indices, (symbols, counts) = token_hashes.argsort(), np.empty(
        (2, len(token_hashes)), np.int64
    )
    symbols[sort_indices], counts[sort_indices] = numbers_of(
        token_hashes[np.newaxis, sort_indices], 2
    )
    token_indices, offsets, oov_classes = (
        decompress_array(chunk[name]) for name in ("codes", "bounds", "classes")
    )

    # Start every alphabet with all reserved symbols, so that each one's code equals its symbol id.
    symbols = np.concatenate(
        [np.arange(RARE_SYMBOLS.stop), np.where(counts > 0, symbols, oov_classes)]
    )
    unique_indices, symbol_codes = factorise(symbols)
    repeats = _count_consecutive_repeats(token_indices, offsets)
    codes = np.where(
        repeats > 1,
        np.minimum(repeats + (REPEAT_SYMBOLS.start - 2), REPEAT_SYMBOLS[-1]),
        symbol_codes[RARE_SYMBOLS.stop :][token_indices],
    )

    lengths = np.diff(offsets)
    n_unseen = chunk["new_texts"]
    seen = slice(offsets[n_unseen], None)
    doc_indices = np.repeat(
        decompress_array(chunk["documents"])[n_unseen:], lengths[n_unseen:]
    )
    _, doc_token_ids = factorise(doc_indices * len(token_hashes) + token_indices[seen])
    is_held_out_oov = (
        counts[token_indices[seen]] - np.bincount(doc_token_ids)[doc_token_ids] < 2
    ) & (codes[seen] >= RARE_SYMBOLS.stop)
    codes = np.concatenate(
        [
            codes[: seen.start],
            np.where(is_held_out_oov, oov_classes[token_indices[seen]], codes[seen]),
            codes[seen],
        ]
    )
    lengths = np.concatenate([lengths, lengths[n_unseen:]])

    delimited_codes = np.insert(
        codes,
        np.repeat(lengths_to_offsets(lengths), 2)[1:-1],
        np.tile([START, END], len(lengths)),
    )
    compressed = map(
        squeezed,
        (
            np.diff(symbols[unique_indices], prepend=0),
            delimited_codes,
            lengths_to_offsets(lengths + 2),
        ),
    )
    row = chunk["doc_ids"].to_pylist(), chunk["documents"], n_unseen, *compressed
    return pa.record_batch([[value] for value in row], _CHUNK_SCHEMA).append_column(
        "size", pa.array([len(delimited_codes)])
    )


def _count_consecutive_repeats(
    token_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    # Put the text index in the high bits so that tokens from different texts never compare equal.
    padded = np.concatenate(
        [[-1, -1], token_indices + (offsets_to_parent_indices(offsets) << 32)]
    )
    is_new = (padded[2:] != padded[1:-1]) & (padded[2:] != padded[:-2])
    positions = np.arange(len(token_indices))
    return positions - np.maximum.accumulate(positions * is_new)
