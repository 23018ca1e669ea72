"""Near-duplicate detection using 64-bit SimHash fingerprints and exact, tiled Hamming distance comparisons.

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. A tile holds a bounded number
of fingerprints with the same popcount. The difference in popcounts is a lower bound on Hamming distance, so
tile pairs whose popcounts differ by more than the radius are pruned. The remaining pairs are compared using
XOR and a bit count.

Popcount pruning alone is still quadratic in the corpus size. Fingerprints are therefore first bucketed into
overlapping cells of roughly constant size, such that any two within the radius share a cell, and tiles are only
paired within a cell. This introduces no false negatives.
"""

from __future__ import annotations

import math
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tellerstar.llm.arrays import (
    lengths_to_offsets,
    flatten_to_bytes,
    offsets_to_parent_indices,
    iter_text_chunks,
)
from tellerstar.llm.corpus import (
    unique_column_name,
    repartition_if_small,
    select_texts,
    filter_by_ids,
)
from tellerstar.operators.graphs import connected_components
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.ordered import first_per_key
from tellerstar.operators.sizing import materialise
from tellerstar.session import get_shuffle_partitions

HAMMING_RADIUS = 4
RADIUS = 4
HASH_SEED = 42
TILE_SIZE = 1024
CELL_SIZE = 8192

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = HAMMING_RADIUS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row. Tile and cell sizes do not affect the result.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum id in the
    connected component. Null texts and texts without words have fingerprint zero, so they form one group.
    Duplicate rows are preserved, and rows that share an id are processed independently. Rows with a null id are
    grouped as usual, but ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = materialise(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_edges(distinct_fingerprints, radius, tile_size, cell_size)
    )

    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialise(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = HAMMING_RADIUS, radius: int = RADIUS
) -> DataFrame:
    """Return the document with the minimum id in each group, unchanged. Ties are broken by ascending ``text``."""
    groups = materialise(group_near_duplicates(documents, shingle_words, radius))
    representatives = filter_by_ids(
        documents, groups.select(col("component_id").alias("doc_id"))
    )
    if groups.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return representatives
    row_column = unique_column_name(documents, "whole")
    with_row_struct = representatives.select(
        "doc_id", "text", struct("*").alias(row_column)
    )
    return first_per_key(
        with_row_struct, ["doc_id"], [asc_nulls_last("text"), to_json(row_column)]
    ).select(f"{row_column}.*")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one shingle.
    """

    def fingerprint_batches(batches):
        for chunk in iter_text_chunks(batches):
            fingerprints = _majority_bits(*_hash_shingles(chunk["text"], shingle_words))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    return repartition_if_small(select_texts(documents)).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def build_edges(
    distinct_fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``radius``."""

    def compare_tiles(batches):
        for batch in filter(len, batches):
            batch_pairs = zip(batch["lower"], batch["upper"])
            forests = [
                _build_spanning_forest(
                    lower.values.to_numpy(), upper.values.to_numpy(), radius
                )
                for lower, upper in batch_pairs
            ]
            yield pa.record_batch(list(np.hstack(forests)), names=["a", "b"])

    masks = build_cell_masks(distinct_fingerprints.count(), radius, cell_size)
    tile_pairs = build_tile_pairs(
        materialise(build_tiles(distinct_fingerprints, masks, tile_size)), radius
    )
    return tile_pairs.select("lower", "upper").mapInArrow(
        compare_tiles, "a long, b long"
    )


def build_cell_masks(n_fingerprints: int, radius: int, cell_size: int) -> list[int]:
    """Return bitmasks that bucket fingerprints into cells. Any two within ``radius`` match under at least one mask.

    At least ``n`` of ``radius + n`` disjoint bit blocks must match, so each combination of ``n`` blocks is a mask.
    """
    n_bits = min(math.ceil(math.log2(max(n_fingerprints / cell_size, 1))), 32)
    blocks_per_mask = next(
        n for n in count(1) if n * (64 // (radius + n)) >= min(n_bits, 64 - radius)
    )
    block_width = min(
        math.ceil(n_bits / blocks_per_mask), 64 // (radius + blocks_per_mask)
    )
    blocks = [
        (2**block_width - 1) << (block_width * index)
        for index in range(radius + blocks_per_mask)
    ]
    return sorted(
        {
            int(np.uint64(sum(subset)).astype(np.int64))
            for subset in combinations(blocks, blocks_per_mask)
        }
    )


def build_tiles(
    distinct_fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by cell and popcount into ``(cell, ones, slice, prints)`` tiles, targeting ``tile_size``."""
    fingerprint = col("fingerprint")
    cells = array(
        *(
            xxhash64(lit(index), fingerprint.bitwiseAND(mask))
            for index, mask in enumerate(masks)
        )
    )
    bucketed = distinct_fingerprints.select(
        fingerprint, explode(cells).alias("cell"), bit_count(fingerprint).alias("ones")
    )
    slice_counts = bucketed.groupBy("cell", "ones").agg(
        ceil(F.count("*") / tile_size).alias("slices")
    )
    with_slice_counts = lookup_join(
        bucketed,
        materialise(slice_counts.filter(col("slices") > 1)),
        ["cell", "ones"],
        "left",
    )
    sliced = with_slice_counts.withColumn(
        "slice", pmod(xxhash64(fingerprint), coalesce("slices", lit(1)))
    )
    return sliced.groupBy("cell", "ones", "slice").agg(
        collect_list(fingerprint).alias("prints")
    )


def build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return same-cell tile pairs ``(lower, upper)`` with popcounts within ``radius``, distributed across tasks."""
    candidate_popcount = explode(sequence("ones", col("ones") + radius)).alias("ones")
    tile_key = struct("ones", "slice")
    lower = tiles.select(
        "cell",
        tile_key.alias("lower_place"),
        col("prints").alias("lower"),
        candidate_popcount,
    )
    upper = tiles.select(
        "cell",
        tile_key.alias("upper_place"),
        col("prints").alias("upper"),
        "ones",
        "slice",
    )

    # Replicate each tile per matching tile first, spreading large cells over many join keys to avoid skew.
    replicated = lookup_join(
        lower, tiles.select("cell", "ones", "slice"), ["cell", "ones"]
    )
    unique_pairs = replicated.filter(col("lower_place") <= tile_key)
    join_keys = ["cell", "ones", "slice"]
    return unique_pairs.repartition(
        get_shuffle_partitions(tiles.sparkSession), *join_keys
    ).join(upper, join_keys)


def _build_spanning_forest(
    lower: np.ndarray, upper: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles and link each matched fingerprint to the minimum of its local connected component."""
    distances = np.bitwise_count(lower.view(np.uint64)[:, None] ^ upper.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(upper))
    nodes, edges = np.unique(
        np.concatenate([lower[rows], upper[columns]]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    data, text_offsets = flatten_to_bytes(pc.ascii_lower(texts), b" ")
    is_space = _IS_SPACE[data]
    is_extra_space = is_space & np.concatenate([[True], is_space[:-1]])
    normalised = np.where(is_space, np.uint8(ord(" ")), data)[~is_extra_space]

    # Every word is now followed by exactly one space, so each shingle is a contiguous byte range.
    word_starts = np.concatenate([[0], np.flatnonzero(normalised == ord(" ")) + 1])
    word_offsets = np.searchsorted(
        word_starts,
        text_offsets - np.searchsorted(np.flatnonzero(is_extra_space), text_offsets),
    )
    word_counts = np.diff(word_offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_words + 1, np.minimum(word_counts, 1))
    )
    text_indices = offsets_to_parent_indices(shingle_offsets)
    first_word = (
        np.arange(shingle_offsets[-1]) + (word_offsets - shingle_offsets)[text_indices]
    )
    starts = word_starts[first_word]
    stops = (
        word_starts[
            np.minimum(first_word + shingle_words, word_offsets[text_indices + 1])
        ]
        - 1
    )

    buffer = normalised.tobytes()
    shingles = [
        buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        ),
        shingle_offsets,
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, using byte histograms to count 8 bits at once."""
    hash_counts = np.diff(offsets)
    bin_offsets = offsets_to_parent_indices(offsets) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(hash_counts) * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > hash_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
