"""Encode full texts as token ids with a trained ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tellerstar.llm.arrays import (
    lengths_to_offsets,
    strings_from_offsets,
    flatten_to_bytes,
    lists_from_offsets,
    iter_text_chunks,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_CHUNK_BYTES = 4 << 20
REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 512

# Matches the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTE_MASK = np.isin(
    np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2]
)
# Split types for a byte pair: split between the two bytes, or also before the first.
_BETWEEN, _ALSO_BEFORE = 1, 2


def default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def encode_texts(texts: DataFrame, vocab_path: str, end_id: int) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, offset, ids)``, preserving row order.

    ``ids`` ends with ``end_id``, and ``offset`` is the row's token offset within its partition.
    """
    vocab_broadcast = _broadcast_vocabulary(texts, vocab_path)

    def encode_partition(batches):
        partition_offset = 0
        for doc_ids, ids, offsets in _encode_chunks(batches, vocab_broadcast):
            offsets_with_end = offsets + np.arange(len(offsets))
            id_lists = lists_from_offsets(
                np.insert(ids, offsets[1:], end_id), offsets_with_end
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "offset": partition_offset + offsets_with_end[:-1],
                    "ids": id_lists,
                }
            )
            partition_offset += offsets_with_end[-1]

    return texts.select("doc_id", "text").mapInArrow(
        encode_partition, "doc_id long, offset long, ids array<int>"
    )


def count_tokens(texts: DataFrame, vocab_path: str) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` for each ``(doc_id, text)`` row. The count includes the end token."""
    vocab_broadcast = _broadcast_vocabulary(texts, vocab_path)

    def count_partition_tokens(batches):
        for doc_ids, _, offsets in _encode_chunks(batches, vocab_broadcast):
            yield pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1})

    return texts.select("doc_id", "text").mapInArrow(
        count_partition_tokens, "doc_id long, n_tokens long"
    )


def _broadcast_vocabulary(texts: DataFrame, vocab_path: str) -> Broadcast:
    """Broadcast the fixed-size vocabulary file, since executors may not have access to its directory."""
    return texts.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_text(encoding="utf-8")
    )


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], vocab_broadcast: Broadcast
) -> Iterator[tuple]:
    encoder = None
    for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
        encoder = encoder or build_encoder(Tokenizer.from_str(vocab_broadcast.value))
        yield chunk["doc_id"], *encoder(chunk["text"])


def build_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat array of token ids and per-text offsets."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(tokenizer):
        return WordEncoder(tokenizer)

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    return encode_full_texts


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and token.content.split() == [token.content]
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class WordEncoder:
    """Caching encoder that tokenizes each distinct word once, producing the same ids several times faster.

    A byte-level tokenizer never merges a visible character with the following space, nor across letters, digits
    and punctuation, so text can safely be split there. A word then has the same cache key regardless of
    surrounding punctuation and line breaks.
    """

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cuts = _build_split_table(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets, self._cuts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, strings_from_offsets(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        ids_per_word = ids.take(dict_encoded.indices[num_cached:])
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids_per_word.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating those the tokenizer is guaranteed to re-split to reduce per-string overhead."""
        data, word_offsets = flatten_to_bytes(words)
        is_segment_boundary = (
            _lookup_split_points(data, self._cuts)[word_offsets] != _BETWEEN
        )
        is_segment_boundary[::WORDS_PER_CALL] = True
        segments = strings_from_offsets(
            data, word_offsets[is_segment_boundary]
        ).to_numpy(zero_copy_only=False)
        id_batches = [np.empty(0, np.int32)]
        for start, stop in pairwise(
            [
                *lengths_to_offsets(is_segment_boundary)[: len(words) : WORDS_PER_CALL],
                len(segments),
            ]
        ):
            batch = segments[start:stop].tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return lists_from_offsets(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _build_split_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of guaranteed token boundaries by byte pair. Added tokens are never split."""
    char_classes = string.ascii_letters, string.digits, string.punctuation, "\t\n\r"
    letters, digits, punctuation, control_chars = (
        list(char_class.encode()) for char_class in char_classes
    )
    visible = letters + digits + punctuation
    split_table = np.zeros((256, 256), np.uint8)
    split_table[np.ix_(visible, visible)] = _BETWEEN
    split_table[ord(" ") + 1 :, [ord(" "), *control_chars]] = _BETWEEN
    # A line break or tab before a visible character is a separate token.
    split_table[np.ix_(control_chars, visible)] = _ALSO_BEFORE
    for char_class in (letters, digits, punctuation):
        split_table[np.ix_(char_class, char_class)] = 0
    split_table[ord("'"), letters] = 0
    for token in added_tokens:
        token_bytes = list(token.encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = 0
        split_table[control_chars, token_bytes[0]] = 0
    return split_table


def _lookup_split_points(data: np.ndarray, split_table: np.ndarray) -> np.ndarray:
    """Return the split type at each byte offset, suppressing splits after possible non-ASCII whitespace."""
    split_types = np.zeros(len(data) + 1, np.uint8)
    split_types[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    non_ascii_indices = np.flatnonzero((split_types[2:-1] > 0) & (data[1:-1] >= 0x80))
    split_types[
        non_ascii_indices[_UNICODE_SPACE_PENULTIMATE_BYTE_MASK[data[non_ascii_indices]]]
        + 2
    ] = 0
    return split_types


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, split_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all text boundaries and safe split points."""
    split_types = _lookup_split_points(data, split_table)
    split_types[text_offsets] = _BETWEEN
    is_boundary = split_types > 0
    is_boundary[:-1] |= split_types[1:] == _ALSO_BEFORE
    return np.flatnonzero(is_boundary)
