"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) and perplexity scoring.

The model is a count table. Each n-gram stores its own count and its statistics as a context: the total count of its
successors and how many of them have a count of 1, 2, or more. Scoring joins the distinct n-grams of each chunk of
documents with that table and returns their counts to the chunk, so a task holds only one bounded table partition or
one chunk.

Training documents are scored leave-one-out: each document's own contribution is subtracted from the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, exp, lit, pmod

from tellerstar.llm.arrays import iter_rows, factorise, decompress_array
from tellerstar.llm.corpus import flag_ids, repartition_if_small, select_texts
from tellerstar.llm.ngram_tables import (
    BLOCK_DDL,
    NgramTable,
    shard_ngrams,
    group_ngrams,
    map_blocks,
    summed,
)
from tellerstar.llm.symbols import (
    RARE_SYMBOLS,
    REPEAT_SYMBOLS,
    START,
    SymbolTable,
    extract_ngrams,
)
from tellerstar.operators.frames import union_by_name
from tellerstar.operators.sizing import input_bytes, materialise_and_clean_up

ORDER = 3
# The probability of a rare-token or repeated-token symbol is split uniformly across this many spellings.
SPELLINGS = 2**12
# Used when an order's counts are too sparse or irregular to give valid discount estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# A text's weight is its log probability in integer millionths of a nat, so sums do not depend on summation order.
WEIGHT_UNIT = 1e-6

# A text has at most one n-gram of each order per symbol, so this bounds the n-grams aggregated per task.
SYMBOLS_PER_SHARD = 1_500_000
MIN_SHARDS = 8
# N-grams take several times the disk space of their text, so a large corpus is scored in sequential passes.
# Each pass reshuffles the model, so the number of passes is kept small.
MAX_PASSES = 4
MIN_BYTES_PER_PASS = 64 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``weights`` is a materialised table of n-gram count blocks, partitioned into ``shards``.

    ``tallies`` holds the counts of counts for each n-gram length, with counts capped at 5.
    """

    symbols: SymbolTable
    order: int
    weights: DataFrame
    shards: int
    tallies: Mapping[int, Mapping[int, int]]


def train(documents: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train the model on the full ``text`` of every row. Empty input gives a uniform distribution over symbols."""
    if order < 2:
        raise ValueError("need an order from 2")
    spark, texts = documents.sparkSession, repartition_if_small(select_texts(documents))
    symbols, shards = SymbolTable.learn(texts), MIN_SHARDS

    def build_highest_order_counts():
        nonlocal shards
        chunks = symbols.encode(
            _wrap_row_texts(texts.withColumn("is_seen", lit(False)))
        )
        shards = max(
            shards,
            math.ceil((chunks.agg(F.sum("size")).first()[0] or 0) / SYMBOLS_PER_SHARD),
        )
        return summed(
            chunks.mapInArrow(
                partial(_count_highest_order, order=order, shards=shards), BLOCK_DDL
            ),
            shards,
        )

    count_tables = [materialise_and_clean_up(spark, build_highest_order_counts)]
    for _ in range(1, order):
        lower_order = map_blocks(
            count_tables[-1], partial(_count_continuations, shards=shards)
        )
        count_tables.append(
            materialise_and_clean_up(spark, partial(summed, lower_order, shards))
        )

    weights = union_by_name(count_tables)
    counts_of_counts = (
        map_blocks(
            weights, _compute_counts_of_counts, "length long, n long, ngrams long"
        )
        .groupBy("length", "n")
        .sum("ngrams")
    )
    tallies = {length: {} for length in range(1, order + 1)}
    for length, n, num_ngrams in counts_of_counts.collect():
        tallies[length][n] = num_ngrams
    return KneserNeyModel(symbols, order, weights, shards, tallies)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    t = [counts_of_counts.get(n, 0) for n in range(5)]
    if not all(t[1:]):
        return FALLBACK_DISCOUNTS
    base = t[1] / (t[1] + 2 * t[2])
    discounts = tuple(n - (n + 1) * base * t[n + 1] / t[n] for n in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    documents: DataFrame, model: KneserNeyModel, seen: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, n_tokens, perplexity)`` per id, computed over the full ``text`` plus an end-of-text token.

    ``seen`` lists the ``doc_id`` of training documents. Each is scored leave-one-out: its own counts are removed at
    every order, and tokens that occur fewer than twice in the other documents are replaced with a token class.
    The discounts and the symbols of the other documents remain those of the full model.

    A null or empty text consists of only the end-of-text token. Rows with the same id, including null, are scored
    as one document. Other columns are ignored.
    """
    texts = select_texts(documents)
    num_passes = min(MAX_PASSES, input_bytes(texts) // MIN_BYTES_PER_PASS + 1)
    texts = (
        texts.withColumn("is_seen", lit(False))
        if seen is None
        else flag_ids(texts, seen, "is_seen")
    )
    duplicate_ids = (
        texts.filter("is_seen").groupBy("doc_id").count().filter(col("count") > 1)
    )
    prepare_documents = _wrap_row_texts if duplicate_ids.isEmpty() else _group_seen_rows
    splits = (
        repartition_if_small(
            texts.filter(pmod(F.hash("doc_id"), lit(num_passes)) == pass_id)
        )
        for pass_id in range(num_passes)
    )
    return union_by_name(
        materialise_and_clean_up(
            texts.sparkSession,
            partial(_score_documents, prepare_documents(split), model),
        )
        for split in splits
    )


def _wrap_row_texts(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", "is_seen", array("text").alias("texts"))


def _group_seen_rows(texts: DataFrame) -> DataFrame:
    """Group training rows by ``doc_id``, since leave-one-out scoring needs all of a document's rows in one chunk."""
    grouped = (
        texts.filter("is_seen")
        .groupBy("doc_id", "is_seen")
        .agg(collect_list("text").alias("texts"))
    )
    return union_by_name([_wrap_row_texts(texts.filter(~col("is_seen"))), grouped])


def _count_highest_order(
    batches: Iterable, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_rows(batches):
        for grams, ngram_ids in extract_ngrams(chunk, order):
            if len(grams) == order:
                # Skip the first n-gram: it contains only ``START``, which is never predicted.
                yield from shard_ngrams(
                    grams[:, 1:], [np.bincount(ngram_ids)[1:]], shards
                )


def _count_continuations(
    grams: np.ndarray, numbers: list[np.ndarray], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield continuation counts (distinct preceding symbols) and context statistics for the next lower order."""
    has_count = numbers[0] > 0
    grams, counts = grams.compress(has_count, axis=1), numbers[0][has_count]
    suffixes, _, offsets = group_ngrams(grams[:-1])
    yield from shard_ngrams(
        suffixes,
        [np.diff(offsets), *np.zeros((4, suffixes.shape[1]), np.uint8)],
        shards,
    )

    contexts, sort_indices, offsets = group_ngrams(grams[1:])
    counts = counts[sort_indices]
    context_stats = [
        np.add.reduceat(values, offsets[:-1])
        for values in (counts, counts == 1, counts == 2, counts > 2)
    ]
    yield from shard_ngrams(
        contexts, [np.zeros(contexts.shape[1], np.uint8), *context_stats], shards
    )


def _compute_counts_of_counts(
    grams: np.ndarray, numbers: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    histogram = np.bincount(np.minimum(numbers[0], 5))
    yield pa.record_batch(
        {
            "length": np.full_like(histogram, len(grams)),
            "n": np.arange(len(histogram)),
            "ngrams": histogram,
        }
    )


def _score_documents(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    table = NgramTable(
        model.weights,
        model.shards,
        sum(sum(histogram.values()) for histogram in model.tallies.values()),
    )
    get_lookup_keys = partial(_distinct_ngrams, order=model.order)
    score_chunk = partial(
        _score_chunk, tallies=model.tallies, predicted=model.symbols.predicted
    )
    text_scores = table.look_up(
        model.symbols.encode(documents),
        get_lookup_keys,
        score_chunk,
        "doc_id long, n_tokens long, weight long",
    )
    return text_scores.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        exp(-WEIGHT_UNIT * F.sum("weight") / F.sum("n_tokens")).alias("perplexity"),
    )


def _distinct_ngrams(chunk: dict, order: int) -> Iterator[np.ndarray]:
    return (grams for grams, _ in extract_ngrams(chunk, order))


def _score_chunk(
    chunk: dict, numbers_of: Callable[..., np.ndarray], tallies: Mapping, predicted: int
) -> pa.RecordBatch:
    """Return the token count and fixed-point log probability (``weight``) of each text in a chunk."""
    order = len(tallies)
    discounts = {
        length: np.array([0, *estimate_discounts(histogram)])
        for length, histogram in tallies.items()
    }
    offsets = decompress_array(chunk["bounds"])
    documents = decompress_array(chunk["documents"])
    num_unseen_texts = chunk["new_texts"]

    # Keyed by length: the n-gram id at each position, and each n-gram's count, context total and backoff mass.
    # The empty context precedes every symbol, and their continuation counts sum to the number of distinct bigrams.
    ngram_ids = {0: np.broadcast_to(0, offsets[-1])}
    counts = {}
    context_totals = {
        0: np.array([sum(num_ngrams for n, num_ngrams in tallies[2].items() if n)])
    }
    backoff_masses = {
        0: np.array(
            [
                math.fsum(
                    discounts[1][min(n, 3)] * num_ngrams
                    for n, num_ngrams in tallies[1].items()
                )
            ]
        )
    }
    for length, (grams, ids) in enumerate(extract_ngrams(chunk, order), 1):
        numbers = numbers_of(grams, 5 if length < order else 1)
        ngram_ids[length], counts[length] = ids, numbers[0].copy()
        if length < order:
            context_totals[length] = numbers[1].copy()
            backoff_masses[length] = sum(
                discount * num_ngrams
                for discount, num_ngrams in zip(discounts[length + 1][1:], numbers[2:])
            )
    del grams, numbers

    offsets = offsets[: len(documents) + 1]
    seen_start = offsets[num_unseen_texts]
    end = offsets[-1]
    doc_indices = np.repeat(
        documents[num_unseen_texts:], np.diff(offsets[num_unseen_texts:])
    )
    contributions_by_order = _compute_document_contributions(
        doc_indices,
        {length: ids[seen_start:] for length, ids in ngram_ids.items()},
        counts,
        discounts,
    )
    probs = np.zeros(end)
    backoff_weights = np.ones(end)
    for length, contributions in zip(range(order, 0, -1), contributions_by_order):
        contexts = np.roll(ngram_ids[length - 1][:end], 1)
        stats = (
            counts[length][ngram_ids[length][:end]],
            context_totals[length - 1][contexts],
            backoff_masses[length - 1][contexts],
        )
        for stat, contribution in zip(stats, contributions):
            stat[seen_start:] -= contribution
        count, total, backoff_mass = stats
        backoff_weights /= np.maximum(total, 1)
        probs += backoff_weights * (count - discounts[length].take(count, mode="clip"))
        backoff_weights *= np.where(total > 0, backoff_mass, 1)

    symbol_ids = ngram_ids[1][:end]
    log_probs = np.log(probs + backoff_weights / predicted) - math.log(SPELLINGS) * (
        (symbol_ids >= REPEAT_SYMBOLS.start) & (symbol_ids < RARE_SYMBOLS.stop)
    )
    log_probs[symbol_ids == START] = 0
    weights = np.rint(np.add.reduceat(log_probs, offsets[:-1]) / WEIGHT_UNIT).astype(
        np.int64
    )
    columns = [chunk["doc_ids"].take(documents), np.diff(offsets) - 1, weights]
    return pa.record_batch(columns, names=["doc_id", "n_tokens", "weight"])


def _compute_document_contributions(
    documents: np.ndarray, ngram_ids: dict, counts: dict, discounts: dict
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per position, its document's contribution to the n-gram count, context total and backoff mass.

    The highest order comes first. ``ngram_ids`` holds every position twice: as encoded for scoring, then for training.
    """
    order, num_positions = len(counts), len(documents)
    documents = np.tile(documents, 2)

    def factorise_doc_ngram_pairs(length: int) -> tuple[np.ndarray, np.ndarray]:
        return factorise(
            documents * len(counts[length]) + ngram_ids[length] if length else documents
        )

    first_positions, pair_ids = factorise_doc_ngram_pairs(order)
    doc_counts = np.bincount(
        pair_ids[num_positions:][ngram_ids[1][num_positions:] != START],
        minlength=len(first_positions),
    )
    for length in range(order, 0, -1):
        nonzero_pairs = np.flatnonzero(doc_counts)
        positions = first_positions[nonzero_pairs]
        corpus_counts = counts[length][ngram_ids[length][positions]]
        remaining_counts = corpus_counts - doc_counts[nonzero_pairs]
        if remaining_counts.min(initial=0) < 0:
            raise ValueError(
                "a document is listed as seen, but the model was not trained on it"
            )
        first_positions, lower_pair_ids = factorise_doc_ngram_pairs(length - 1)
        discount_delta = discounts[length].take(corpus_counts, mode="clip") - discounts[
            length
        ].take(remaining_counts, mode="clip")
        total, backoff_mass = (
            np.bincount(lower_pair_ids[positions - 1], values, len(first_positions))
            for values in (doc_counts[nonzero_pairs], discount_delta)
        )
        contexts = np.roll(lower_pair_ids[:num_positions], 1)
        yield doc_counts[pair_ids[:num_positions]], total[contexts].astype(
            np.int64
        ), backoff_mass[contexts]
        # An n-gram unique to the held-out document no longer adds to its suffix's continuation count.
        doc_counts, pair_ids = (
            np.bincount(
                lower_pair_ids[positions[remaining_counts == 0]],
                minlength=len(first_positions),
            ),
            lower_pair_ids,
        )
