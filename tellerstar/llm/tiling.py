"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over words given as 64-bit hashes."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

INITIAL_SEARCH_LENGTH = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash (mod 2**64) of every window of ``length`` words using a single prefix sum."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(words), base, np.uint64))

    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words.view(np.uint64) * powers(_HASH_BASE))]
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return (window_sums * powers(_HASH_BASE_INVERSE)[: len(window_sums)]).view(np.int64)


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` words.

    Ties are broken by the earliest position in the pattern, then in the text. Each pass uses one search
    length, which is halved once no matches of that length remain.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            _find_maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        )
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            pattern_slice = slice(p, p - neg_length)
            text_slice = slice(t, t - neg_length)
            is_unmarked = pattern_unmarked[pattern_slice] & text_unmarked[text_slice]
            if is_unmarked.all():
                pattern_unmarked[pattern_slice] = text_unmarked[text_slice] = False
                tiles.append(Tile(p, t, -neg_length))
                continue
            for start, stop in (
                np.flatnonzero(np.diff(is_unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop - start >= search_length:
                    heapq.heappush(queue, (start - stop, p + start, t + start))
        if search_length == min_match or not pattern_unmarked.any():
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern start, text start)`` for unmarked matches of at least ``search_length`` words."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    ):
        starts_by_hash[window_hash].append(p)
    if not starts_by_hash:
        return
    for t, window_hash in _hash_unmarked_windows(text, text_unmarked, search_length):
        for p in starts_by_hash.get(window_hash, ()):
            if (
                p
                and t
                and pattern_unmarked[p - 1]
                and text_unmarked[t - 1]
                and pattern[p - 1] == text[t - 1]
            ):
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            pattern_slice = slice(p, p + max_length)
            text_slice = slice(t, t + max_length)
            is_match = (
                (pattern[pattern_slice] == text[text_slice])
                & pattern_unmarked[pattern_slice]
                & text_unmarked[text_slice]
            )
            if (length := int(np.append(is_match, False).argmin())) >= search_length:
                yield -length, p, t


def _hash_unmarked_windows(
    words: np.ndarray, is_unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    marked_counts = np.concatenate([[0], np.cumsum(~is_unmarked)])
    starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
    return zip(starts.tolist(), window_hashes(words, length)[starts].tolist())
