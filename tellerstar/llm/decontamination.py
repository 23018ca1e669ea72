"""Detect documents that contain a benchmark item, even if its passages are reordered.

Seeds are n-grams of ``min_match`` words. Documents and items are joined on shared seeds, and greedy string tiling
is run on each pair that could reach the threshold. Coverage is the fraction of the item's words covered by tiles.
A single long tile also counts as contamination, regardless of coverage.

Tiles consist of shared seeds, so the rest of a document cannot affect the result. A single scan therefore reduces
each document to an excerpt: the words covered by seeds that pass a Bloom filter. No text is shuffled. The filter's
size is capped, so a very large benchmark only makes the excerpts longer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrow_udf,
    bit_or,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from tellerstar.llm.arrays import (
    lengths_to_offsets,
    lists_from_offsets,
    tokenise,
    iter_text_chunks,
)
from tellerstar.llm.corpus import repartition_if_small, select_texts, exclude_ids
from tellerstar.llm.tiling import greedy_tiles, window_hashes
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise

MIN_MATCH = 4
MIN_COVERAGE = 0.5
LONG_TILE_WORDS = 13
# The Bloom filter has at most 2**23 cells of 8 bytes.
MAX_FILTER_BITS = 23

_TILES_TYPE = pa.list_(
    pa.struct({"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()})
)


def screen_documents(
    documents: DataFrame,
    items: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_tile: int = LONG_TILE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, n_tiles)`` per distinct id, including null.

    The last three columns describe the document's highest-coverage match from :func:`find_overlaps`, and are
    null if it has none. Ties are broken by the smallest ``item_id``.
    """
    overlap = struct(
        (-col("coverage")).alias("lack"),
        "item_id",
        "coverage",
        F.size("tiles").alias("n_tiles"),
    )
    matches = find_overlaps(documents, items, min_match, min_coverage, long_tile)
    overlaps = matches.select("doc_id", overlap.alias("overlap"))
    grouped = union_by_name(
        [select_texts(documents).select("doc_id"), overlaps]
    ).groupBy("doc_id")
    best_matches = grouped.agg(
        count("overlap").alias("n_items"), F.min("overlap").alias("best")
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return best_matches.select(
        "doc_id",
        is_contaminated,
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.n_tiles",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents whose id is reported by :func:`find_overlaps`, leaving the rest unchanged."""
    return exclude_ids(documents, find_overlaps(documents, items, **options))


def find_overlaps(
    documents: DataFrame,
    items: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_tile: int = LONG_TILE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for each contaminated document-item pair.

    A pair is contaminated if tiles cover at least ``min_coverage`` of the item's words, or any tile is at least
    ``long_tile`` words long. ``items`` must have ``item_id`` and ``text`` columns. Matching ignores case and
    punctuation, and tile positions are word indices. Texts that are null or shorter than ``min_match`` words never
    match. Null ids are preserved, duplicate rows are reported once, and different rows with the same id are
    reported separately. Other columns are ignored.
    """
    if min_match < 1 or min_coverage <= 0 or long_tile < 1:
        raise ValueError("min_match, min_coverage and long_tile must be positive")
    prepared_items = materialise(_prepare_items(items, min_match))
    seeds = materialise(
        prepared_items.withColumn("seed", explode("seeds"))
        .groupBy("item", "size", "seed")
        .count()
    )
    excerpts = materialise(
        _extract_candidate_excerpts(
            repartition_if_small(select_texts(documents)),
            _build_bloom_filter(seeds),
            min_match,
        )
    )

    shared_seeds = lookup_join(
        excerpts.select("source", explode("seeds").alias("seed")), seeds, "seed"
    )
    seed_counts = shared_seeds.groupBy("source", "item", "size").agg(
        F.sum("count").alias("n_seeds")
    )
    # Each item seed covers at most min_match words, and a tile of n words contains n - min_match + 1 seeds.
    may_reach_coverage = col("n_seeds") * min_match / col("size") >= min_coverage
    may_have_long_tile = col("n_seeds") > long_tile - min_match
    candidates = seed_counts.filter(may_reach_coverage | may_have_long_tile).join(
        excerpts.drop("seeds"), "source"
    )
    candidate_pairs = lookup_join(
        candidates, prepared_items.select("item", col("words").alias("pattern")), "item"
    )

    @arrow_udf("array<struct<item_start long, doc_start long, length long>>")
    def compute_tiles(
        patterns: pa.Array, words: pa.Array, places: pa.Array
    ) -> pa.Array:
        rows = (
            [cell.values.to_numpy() for cell in row]
            for row in zip(patterns, words, places)
        )
        return pa.array([_tile_excerpt(*row, min_match) for row in rows], _TILES_TYPE)

    tiles = compute_tiles("pattern", "words", "places").alias("tiles")
    tiled = materialise(
        candidate_pairs.select("source.doc_id", "item.item_id", "size", tiles)
    )
    n_covered_words = aggregate(
        "tiles.length", lit(0).cast("long"), lambda acc, length: acc + length
    )
    with_coverage = tiled.select(
        "doc_id", "item_id", (n_covered_words / col("size")).alias("coverage"), "tiles"
    )
    return with_coverage.filter(
        (col("coverage") >= min_coverage) | (array_max("tiles.length") >= long_tile)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased words and numbers of each text. Return the flat hash array and per-text offsets."""
    tokens, offsets = tokenise(texts)
    vocab = pc.utf8_lower(tokens.dictionary)
    token_ids = tokens.indices.to_numpy()
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    ).view(np.int64)
    is_word = pc.match_substring_regex(vocab, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )[token_ids]
    return hashes[token_ids[is_word]], lengths_to_offsets(is_word)[offsets]


def _prepare_items(items: DataFrame, min_match: int) -> DataFrame:
    """Return ``(item, size, words, seeds)``. ``item`` includes a content hash to distinguish texts with the same id."""

    def hash_items(batches):
        for chunk in iter_text_chunks(batches):
            words = lists_from_offsets(*hash_words(chunk["text"]))
            seeds = pa.array(
                [
                    window_hashes(item_words.values.to_numpy(), min_match)
                    for item_words in words
                ],
                words.type,
            )
            yield pa.record_batch(
                {"item_id": chunk["item_id"], "words": words, "seeds": seeds}
            )

    texts = items.select(col("item_id").cast("long"), "text").dropna(subset="text")
    hashed = texts.mapInArrow(
        hash_items, "item_id long, words array<long>, seeds array<long>"
    )
    item_key = struct("item_id", xxhash64("words").alias("version"))
    return hashed.select(
        item_key.alias("item"), F.size("words").alias("size"), "words", "seeds"
    ).distinct()


def _extract_candidate_excerpts(
    texts: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return ``(source, seeds, words, places)`` for documents with at least one seed that passes the Bloom filter."""
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batches):
        for chunk in iter_text_chunks(batches):
            words, offsets = hash_words(chunk["text"])
            seeds = window_hashes(words, min_match)
            cells, masks = _compute_bloom_probes(seeds, len(bloom_broadcast.value))
            hits = np.flatnonzero(bloom_broadcast.value[cells] & masks == masks)
            hits = hits[
                hits + min_match <= offsets[np.searchsorted(offsets, hits, "right")]
            ]
            word_indices = np.unique(hits[:, None] + np.arange(min_match))
            excerpt_offsets = np.searchsorted(word_indices, offsets)
            excerpts = {
                "doc_id": chunk["doc_id"],
                "seeds": lists_from_offsets(
                    seeds[hits], np.searchsorted(hits, offsets)
                ),
                "words": lists_from_offsets(words[word_indices], excerpt_offsets),
                "places": lists_from_offsets(
                    word_indices - np.repeat(offsets[:-1], np.diff(excerpt_offsets)),
                    excerpt_offsets,
                ),
            }
            yield pa.record_batch(excerpts).filter(np.diff(excerpt_offsets) > 0)

    excerpts_df = texts.mapInArrow(
        extract_excerpts,
        "doc_id long, seeds array<long>, words array<long>, places array<long>",
    )
    source_key = struct("doc_id", xxhash64("words", "places").alias("version"))
    return (
        excerpts_df.withColumns(
            {"source": source_key, "seeds": array_distinct("seeds")}
        )
        .drop("doc_id")
        .distinct()
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = 2 ** min((4 * seeds.count()).bit_length(), MAX_FILTER_BITS)

    def compute_probes(batches):
        for batch in batches:
            yield pa.record_batch(
                list(_compute_bloom_probes(batch["seed"].to_numpy(), size)),
                names=["cell", "mask"],
            )

    probes = seeds.select("seed").mapInArrow(compute_probes, "cell long, mask long")
    cell_masks = probes.groupBy("cell").agg(bit_or("mask").alias("mask")).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    return bloom_filter


def _compute_bloom_probes(
    seeds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter cell index and the mask of its four probe bits."""
    masks = np.zeros_like(seeds)
    for shift in range(0, 24, 6):
        masks |= 1 << ((seeds >> shift) & 63)
    return (seeds >> 32) & (size - 1), masks


def _tile_excerpt(
    pattern: np.ndarray, words: np.ndarray, places: np.ndarray, min_match: int
) -> list[tuple]:
    """Tile an excerpt against ``pattern``, inserting a non-matching sentinel at each gap so that no tile spans one."""
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    places = np.insert(places, gaps, -1)
    tiles = greedy_tiles(pattern, np.insert(words, gaps, 0), min_match)
    return sorted(
        (tile.pattern_start, int(places[tile.text_start]), tile.length)
        for tile in tiles
    )
