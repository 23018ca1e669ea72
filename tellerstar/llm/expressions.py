"""Helpers for operators implemented as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, with ``value`` planned and evaluated once however often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of a numeric array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan_block(block: Column, offset: Column) -> Column:
        initial = array(offset).cast("array<long>")
        sums = aggregate(
            block, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return F.slice(sums, 1, size(block))

    def scan_all_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0).cast("long"), lambda acc, x: acc + x),
        )
        return flatten(zip_with(blocks, scan_block(totals, lit(0)), scan_block))

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    return let(let(numbers, split_into_blocks), scan_all_blocks)
