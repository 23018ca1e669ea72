"""N-gram tables stored as compressed blocks, which take a fraction of the disk space and time of one row per n-gram.

A block is a row with schema ``BLOCK_DDL``: sorted n-grams, integer values for each, and a shard id derived from the
hash of their last two symbols. Once decoded, ``grams`` and ``numbers`` have one column per n-gram, and the first row
of ``grams`` holds the last symbols.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from tellerstar.llm.arrays import iter_rows, squeezed, decompress_array
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.sizing import estimate_num_tasks

BLOCK_DDL = "shard int, length int, size long, gaps binary, numbers array<binary>"
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "length": pa.int32(),
        "size": pa.int64(),
        "gaps": pa.binary(),
        "numbers": pa.list_(pa.binary()),
    }
)
# A lookup request or response between a chunk and a table partition, with one entry per n-gram length.
_MESSAGE_DDL = "chunk long, part int, entries array<binary>"
_MESSAGE_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "part": pa.int32(), "entries": pa.list_(pa.binary())}
)

# Every table partition responds to every chunk, so use few partitions, each as large as a task can hold.
NGRAMS_PER_PART = 3_000_000
CHUNK_BYTES_PER_TASK = 8 << 20
# A task merges its buffer once this many n-grams are pending, so that duplicates do not exhaust its memory.
_MAX_BUFFERED_NGRAMS = 1_000_000


@dataclass(frozen=True)
class NgramTable:
    """Materialised ``blocks`` of ``size`` distinct n-grams, partitioned into ``shards``. Values are non-negative."""

    blocks: DataFrame
    shards: int
    size: int

    def look_up(
        self,
        chunks: DataFrame,
        ask: Callable[[dict], Iterable],
        use: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Join the n-grams of each chunk with this table, which is never collected or broadcast.

        ``chunks`` must be materialised, with ids from :func:`with_chunk_ids`. ``ask(chunk)`` yields the chunk's sorted
        n-grams of length 1, 2 and so on. The result consists of the batches returned by ``use(chunk, numbers_of)``,
        where ``numbers_of(grams, width)`` returns ``width`` rows of values, with zeros for unseen n-grams.

        A chunk sends one request row to each table partition. A small table is replicated to keep all tasks busy.
        """
        num_tasks = estimate_num_tasks(chunks, CHUNK_BYTES_PER_TASK)
        shards_per_partition = max(
            1, self.shards // max(num_tasks, math.ceil(self.size / NGRAMS_PER_PART))
        )
        num_partitions = math.ceil(self.shards / shards_per_partition)
        num_replicas = max(1, num_tasks // num_partitions)
        split = partial(by_shard, shards=self.shards, together=shards_per_partition)

        # A chunk id encodes a partition id and a row index within it. Their sum distributes the chunks evenly.
        routing_key = (shiftright("chunk", 33) + col("chunk") % 2**33).cast("int")
        requests = chunks.mapInArrow(
            partial(_build_lookup_requests, ask=ask, split=split), _MESSAGE_DDL
        )
        replicated_blocks = self.blocks.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        keyed_blocks = replicated_blocks.withColumn(
            "part", floor(col("shard") / shards_per_partition).cast("int")
        )
        requests_and_blocks = union_by_name(
            [requests.withColumn("copy", routing_key % num_replicas), keyed_blocks]
        )
        requests_and_blocks = requests_and_blocks.repartitionById(
            num_partitions * num_replicas, col("part") * num_replicas + col("copy")
        )
        responses = requests_and_blocks.sortWithinPartitions(
            desc_nulls_last("length")
        ).mapInArrow(_serve_lookup_requests, _MESSAGE_DDL)
        chunks_and_responses = (
            union_by_name([chunks, responses])
            .repartitionById(num_tasks, routing_key % num_tasks)
            .sortWithinPartitions("chunk", "part")
        )
        return chunks_and_responses.mapInArrow(
            partial(_build_index, use=use, split=split), schema
        )


def with_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add the id column ``chunk``, which is non-deterministic until the rows are materialised."""
    return chunks.withColumn("chunk", monotonically_increasing_id())


def map_blocks(
    table: DataFrame, func: Callable[..., Iterable], schema: str = BLOCK_DDL
) -> DataFrame:
    """Apply ``func(grams, numbers)`` to each decoded block and return the resulting batches as a DataFrame."""

    def map_partition(batches):
        for row in iter_rows(batches):
            yield from func(*unpacked(row))

    return table.mapInArrow(map_partition, schema)


def summed(
    table: DataFrame, shards: int, finish: Callable[..., pa.RecordBatch] | None = None
) -> DataFrame:
    """Sum the values of each distinct n-gram, producing one block per shard.

    If provided, ``finish(shard, grams, numbers)`` builds the output block instead of :func:`block`.
    """

    def aggregate_shard(batches):
        buffer, num_merged, num_pending = [], 0, 0
        for row in iter_rows(batches):
            if num_pending > max(num_merged, _MAX_BUFFERED_NGRAMS):
                buffer = [merge_blocks(buffer)]
                num_merged, num_pending = buffer[0][0].shape[1], 0
            buffer.append(unpacked(row))
            num_pending += buffer[-1][0].shape[1]
        if buffer:
            yield (finish or block)(row["shard"], *merge_blocks(buffer))

    return table.repartitionById(shards, "shard").mapInArrow(aggregate_shard, BLOCK_DDL)


def block(
    shard: int, grams: np.ndarray, numbers: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Encode sorted n-grams and their values as a single compressed row."""
    row = shard, *grams.shape, _delta_encode(grams), [*map(squeezed, numbers)]
    return pa.record_batch([[value] for value in row], _BLOCK_SCHEMA)


def unpacked(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode a row produced by :func:`block` into its n-grams and values."""
    return _delta_decode(row["gaps"], row["length"]), [
        decompress_array(compressed) for compressed in row["numbers"].to_pylist()
    ]


def shard_ngrams(
    grams: np.ndarray, numbers: list[np.ndarray], shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition sorted n-grams into one block per non-empty shard."""
    for shard, indices in by_shard(grams, shards):
        yield block(
            shard, grams.take(indices, axis=1), [values[indices] for values in numbers]
        )


def by_shard(
    grams: np.ndarray, shards: int, together: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and ascending n-gram indices of each non-empty shard, or range of ``together`` shards."""
    shard_ids = ((hash_ngrams(grams[:2]) >> 32) * np.uint64(shards) >> 32).astype(
        np.min_scalar_type(shards)
    ) // together
    indices_by_shard = np.split(
        shard_ids.argsort(kind="stable"), np.cumsum(np.bincount(shard_ids))[:-1]
    )
    return (
        (shard, indices)
        for shard, indices in enumerate(indices_by_shard)
        if len(indices)
    )


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    hashes = np.zeros(grams.shape[1], np.uint64)
    for symbols in grams:
        hashes ^= symbols.view(np.uint64)
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
            hashes *= np.uint64(multiplier)
            hashes ^= hashes >> 31
    return hashes


def group_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, the indices that sort the input, and the group boundary offsets."""
    max_symbol = int(grams.max(initial=0))
    if (max_symbol + 1) ** len(grams) < 2**63:
        keys = np.ravel_multi_index(tuple(grams), [max_symbol + 1] * len(grams))[
            np.newaxis
        ]
        sort_indices = keys[0].argsort()
    else:
        keys = grams.astype(np.min_scalar_type(max_symbol))
        sort_indices = np.lexsort(keys[::-1])
    is_boundary = np.ones(len(sort_indices) + 1, bool)
    is_boundary[1:-1] = np.diff(keys.take(sort_indices, axis=1)).any(axis=0)
    offsets = np.flatnonzero(is_boundary)
    return grams.take(sort_indices[offsets[:-1]], axis=1), sort_indices, offsets


def merge_blocks(blocks: list[tuple]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Merge decoded blocks, summing values per n-gram. Clears ``blocks`` in place to free memory."""
    grams, numbers = (np.hstack(arrays) for arrays in zip(*blocks))
    blocks.clear()
    distinct_grams, sort_indices, offsets = group_ngrams(grams)
    return distinct_grams, [
        np.add.reduceat(values[sort_indices], offsets[:-1]) for values in numbers
    ]


def _delta_encode(grams: np.ndarray) -> bytes:
    """Compress sorted n-grams, storing deltas from the previous n-gram through the first symbol that differs."""
    encoded, prefix_matches = grams.copy(), True
    for deltas, symbols in zip(encoded[:, 1:], grams):
        deltas -= symbols[:-1] * prefix_matches
        prefix_matches = prefix_matches & (deltas == 0)
    return squeezed(encoded.ravel())


def _delta_decode(encoded: bytes, length: int) -> np.ndarray:
    grams = decompress_array(encoded).reshape(length, -1)
    prefix_changed = grams[0] != 0
    np.cumsum(grams[0], out=grams[0])
    for deltas in grams[1:]:
        sums = np.cumsum(deltas)
        sums -= np.maximum.accumulate((sums - deltas) * prefix_changed)
        prefix_changed |= deltas != 0
        deltas[:] = sums
    return grams


def _build_lookup_requests(
    batches: Iterable, ask: Callable, split: Callable
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_rows(batches):
        requests = defaultdict(dict)
        for grams in ask(chunk):
            for partition_id, indices in split(grams):
                requests[partition_id][len(grams)] = _delta_encode(
                    grams.take(indices, axis=1)
                )
        entries = [
            [keys_by_length.get(length + 1) for length in range(max(keys_by_length))]
            for keys_by_length in requests.values()
        ]
        yield pa.record_batch(
            [[chunk["chunk"]] * len(requests), [*requests], entries], _MESSAGE_SCHEMA
        )


def _serve_lookup_requests(batches: Iterable) -> Iterator[pa.RecordBatch]:
    """Index a partition's blocks, then respond to each lookup request. Blocks must come first, sorted by length."""
    lookups_by_length = {}

    def look_up_values(length: int, encoded: bytes | None) -> bytes | None:
        if encoded is None or length not in lookups_by_length:
            return None
        index, numbers = lookups_by_length[length]
        return squeezed(
            numbers.take(
                index.get_indexer(hash_ngrams(_delta_decode(encoded, length))), axis=0
            ).T.ravel()
        )

    for length, rows in groupby(iter_rows(batches), itemgetter("length")):
        if length:
            lookups_by_length[length] = _apply_lookup_responses(map(unpacked, rows))
            continue
        for row in rows:
            entries = [
                look_up_values(*request)
                for request in enumerate(row["entries"].to_pylist(), 1)
            ]
            yield pa.record_batch(
                [[row["chunk"]], [row["part"]], [entries]], _MESSAGE_SCHEMA
            )


def _apply_lookup_responses(blocks: Iterable[tuple]) -> tuple[pd.Index, np.ndarray]:
    """Build an index of n-gram hashes and a row of values for each. Unseen n-grams map to the all-zero row at -1."""
    keys, rows = [], []
    for grams, numbers in blocks:
        keys.append(hash_ngrams(grams))
        rows.append(
            np.stack(
                [
                    values.astype(np.min_scalar_type(values.max(initial=0)))
                    for values in numbers
                ],
                axis=1,
            )
        )
    return pd.Index(np.concatenate(keys)), np.concatenate(
        [*rows, np.zeros((1, rows[0].shape[1]), np.uint8)]
    )


def _build_index(
    batches: Iterable, use: Callable, split: Callable
) -> Iterator[pa.RecordBatch]:
    """Apply ``use`` to each chunk and its lookup results. Each chunk row must immediately precede its responses."""

    def gather_values(responses: dict, grams: np.ndarray, width: int) -> np.ndarray:
        numbers = np.zeros((width, grams.shape[1]), np.int64)
        for partition_id, indices in split(grams):
            if compressed := responses[partition_id][len(grams) - 1].as_py():
                for row, values in zip(
                    numbers, decompress_array(compressed).reshape(width, -1)
                ):
                    row[indices] = values
        return numbers

    for _, (chunk, *response_rows) in groupby(iter_rows(batches), itemgetter("chunk")):
        yield use(
            chunk,
            partial(
                gather_values, {row["part"]: row["entries"] for row in response_rows}
            ),
        )
