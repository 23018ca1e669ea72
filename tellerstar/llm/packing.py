"""Length-bucketed sequence batching, with bucket boundaries chosen to minimise padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tellerstar.llm.corpus import repartition_if_small, select_texts
from tellerstar.llm.tokens import count_tokens
from tellerstar.operators.ordered import with_window_measures, row_number
from tellerstar.operators.sizing import materialise

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    max_length: int = MAX_LENGTH,
    num_buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Count the tokens of each full ``text``, plus one end-of-text token, and batch them with :func:`pack_lengths`.

    A null or empty text becomes a sequence of only the end-of-text token. Other columns are ignored.
    """
    return pack_lengths(
        count_tokens(repartition_if_small(select_texts(documents)), vocabulary),
        max_length,
        num_buckets,
        token_budget,
    )


def pack_lengths(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    num_buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign every token of the ``(doc_id, n_tokens)`` rows to a batch, returning one row per sequence.

    A document longer than ``max_length`` is split into sequences of ``n_tokens`` tokens starting at ``token_start``.
    Each is padded to ``padded_length``, the upper boundary of its ``bucket``, and assigned a ``slot`` in a batch
    of at most ``token_budget`` padded tokens. ``batch_id`` starts at 0, and only a bucket's last batch may
    have free slots. Within a bucket, sequences are in a deterministic pseudo-random order.

    Null ids are packed like any other, and duplicate rows are packed once per occurrence. A null or zero length
    produces no sequence, and empty input produces no rows. Other columns are ignored.
    """
    if not 0 < max_length <= token_budget or num_buckets < 1:
        raise ValueError("need 0 < max_length <= token_budget and at least one bucket")
    sequences = materialise(_split_into_sequences(lengths, max_length))
    # Safe to collect: the histogram has at most max_length rows, regardless of the number of documents.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())

    bucketed = sequences.select(
        "*", inline(array(_assign_bucket(histogram, num_buckets, token_budget)))
    )
    hashed = bucketed.withColumn("draw", xxhash64("doc_id", "token_start"))
    ranked = with_window_measures(
        hashed,
        ["bucket"],
        ["draw", "doc_id", "token_start", "n_tokens"],
        place=row_number(),
    )
    index_in_bucket = col("place") - 1
    return ranked.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        (
            col("first_batch") + call_function("div", index_in_bucket, col("slots"))
        ).alias("batch_id"),
        (index_in_bucket % col("slots")).cast("int").alias("slot"),
    )


def optimal_boundaries(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return at most ``num_buckets`` ascending bucket upper bounds that minimise total padding.

    Uses dynamic programming: ``min_costs[j]`` is the minimum padded token count for the ``j`` shortest lengths with
    the buckets used so far. Each pass adds a bucket and tries every split point. Ties go to the lower split point.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    min_costs = cumulative_counts * np.array([0, *lengths])
    backpointers = np.zeros(
        (min(num_buckets, len(lengths)), len(cumulative_counts)), int
    )
    for best_splits in backpointers[1:]:
        prev_costs = min_costs.copy()
        for end, length in enumerate(lengths, 1):
            costs = (
                prev_costs[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            best_splits[end] = costs.argmin()
            min_costs[end] = costs[best_splits[end]]

    boundaries, end = [], len(lengths)
    for best_splits in backpointers[::-1]:
        boundaries.append(lengths[end - 1])
        end = best_splits[end]
    return boundaries[::-1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total_tokens = col("n_tokens").cast("long")
    start_offsets = explode(sequence(lit(0), total_tokens - 1, lit(max_length))).alias(
        "token_start"
    )
    sequences = lengths.filter(total_tokens > 0).select(
        "doc_id", start_offsets, "n_tokens"
    )
    return sequences.withColumn(
        "n_tokens", least(total_tokens - col("token_start"), lit(max_length))
    )


def _assign_bucket(
    histogram: Mapping[int, int], num_buckets: int, token_budget: int
) -> Column:
    """Return a ``(bucket, padded_length, slots, first_batch)`` struct for the bucket containing ``n_tokens``."""
    cases, first_batch, lower = [], 0, 0
    for bucket_id, upper in enumerate(optimal_boundaries(histogram, num_buckets)):
        batch_size = token_budget // upper
        cases.append(
            when(
                col("n_tokens") <= upper,
                struct(*map(lit, (bucket_id, upper, batch_size, first_batch))),
            )
        )
        num_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        first_batch, lower = (
            first_batch + (num_sequences + batch_size - 1) // batch_size,
            upper,
        )
    struct_type = "struct<bucket int, padded_length int, slots long, first_batch long>"
    return coalesce(*(expr.cast(struct_type) for expr in [*cases, lit(None)]))
