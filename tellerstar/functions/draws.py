"""Deterministic pseudo-random draws.

Each draw is a hash of the row's key, so unlike ``rand`` it is stable across partitioning, row order
and task retries. The hash is salted with ``purpose``, so draws for different purposes are independent.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{purpose}"), key), 11) / float(
        2**53
    )


def weighted_choice(draw: Column, weights: Mapping[str | None, float]) -> Column:
    """Map a uniform draw to a label, with probability proportional to the label's weight."""
    total_weight = sum(weights.values())
    label_index = sum(
        (draw >= boundary / total_weight).cast("int")
        for boundary in accumulate(weights.values())
    )
    return get(lit(list(weights)), label_index)
