"""Arrow and NumPy helpers for tasks that process text in chunks of a few megabytes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

CHUNK_BYTES = 2 << 20

_SPACE, _WORD, _SIGN = range(3)
_KIND_BY_FIRST_BYTE = np.full(256, _SIGN, np.uint8)
_KIND_BY_FIRST_BYTE[list(b" \t\v\f\r")] = _SPACE
_KIND_BY_FIRST_BYTE[
    [*(string.ascii_letters + string.digits).encode(), *range(0xC3, 0xE2)]
] = _WORD


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes of ``text`` each, without splitting any text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        n_chunks = max(round(end_offsets[-1] / chunk_bytes), 1)
        split_indices = (
            np.flatnonzero(np.diff((end_offsets - 1) * n_chunks // end_offsets[-1])) + 1
        )
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)
    # Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield large rows one at a time as dicts keyed by column name. List values remain Arrow arrays."""
    for batch in batches:
        for cells in zip(*batch.columns):
            values = (
                cell.values if isinstance(cell, pa.ListScalar) else cell.as_py()
                for cell in cells
            )
            yield dict(zip(batch.schema.names, values))


def lookup_values(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: np.ndarray | int,
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or ``default`` for missing keys."""
    if not len(keys):
        return np.broadcast_to(default, query_keys.shape)
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], default)


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null texts, appending ``terminator`` to each, and return the bytes and their offsets."""
    texts = texts.cast(pa.large_binary())
    joined = pc.binary_join_element_wise(
        texts, pa.scalar(b"", texts.type), pa.scalar(terminator, texts.type)
    )
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and ``offsets`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first index, in key order, and the inverse indices. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - index_bits):
        return np.unique(keys, return_index=True, return_inverse=True)[1:]
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    sort_indices = packed & (2**index_bits - 1)
    packed >>= index_bits
    is_first = np.ones(len(keys), bool)
    is_first[1:] = packed[1:] != packed[:-1]
    packed[sort_indices] = np.cumsum(is_first) - 1
    return sort_indices.compress(is_first), packed


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, numbers and single symbols. Return the flat token array and per-text offsets.

    Newlines count as symbols, as does every character from U+2000 up, which covers scripts written without spaces.
    """
    data, text_offsets = flatten_to_bytes(texts, b" ")
    is_lead_byte = (data & 0xC0) != 0x80
    kinds = _KIND_BY_FIRST_BYTE[data[is_lead_byte]]
    follows_word = np.concatenate([[False], kinds[:-1] == _WORD])
    is_token_start = np.zeros(len(data), bool)
    is_token_start[is_lead_byte] = (kinds == _SIGN) | ((kinds == _WORD) & ~follows_word)

    is_token_byte = _KIND_BY_FIRST_BYTE[data] != _SPACE
    tokens = strings_from_offsets(
        data[is_token_byte],
        np.flatnonzero(np.append(is_token_start[is_token_byte], True)),
    )
    return tokens.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_token_start), text_offsets
    )


def squeezed(numbers: np.ndarray) -> bytes:
    """Compress small integers for a shuffle by splitting them into byte planes and applying Zstandard."""
    width = (
        np.min_scalar_type(numbers.max(initial=0)).itemsize
        if numbers.min(initial=0) >= 0
        else 8
    )
    planes = np.empty((width, len(numbers)), np.uint8)
    for byte_index, plane in enumerate(planes):
        plane[:] = numbers >> 8 * byte_index if byte_index else numbers
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def decompress_array(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`squeezed` into an int64 array."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    numbers = planes[-1].astype(f"u{compressed[0]}")
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers.astype(np.int64)
