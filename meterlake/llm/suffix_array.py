"""Suffix array construction and maximal repeat detection over sequences of word ids."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Repeats:
    """Per-position maximal repeat statistics.

    `longest` is the length of the longest maximal repeat starting at each position. `counted` is
    the number of repeats attributed to each position, with every distinct maximal repeat counted
    at exactly one of its occurrences.
    """

    longest: np.ndarray
    counted: np.ndarray

    def covered(self) -> np.ndarray:
        """Return a boolean mask of the positions covered by any occurrence of a repeat."""
        positions = np.arange(len(self.longest))
        return np.maximum.accumulate(positions + self.longest) > positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the prefix length and re-sorts only the tied suffixes.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    tied_indices = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        starts = suffix_array[tied_indices][sort_order]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        suffix_array[tied_indices] = starts
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied_indices, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        starts = starts[is_tied]
        keys = rank[starts] * len(symbols) + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Lengths below `min_length` are filtered out with vectorized comparisons and reported as 0. The
    rest use Kasai's algorithm, which runs in linear time because advancing one position in the
    text reduces the LCP by at most one.
    """
    ranks = np.arange(1, len(suffix_array))
    for offset in range(min_length):
        ranks = ranks[
            symbols[suffix_array[ranks] + offset]
            == symbols[suffix_array[ranks - 1] + offset]
        ]
    ranks = ranks[np.argsort(suffix_array[ranks])]

    text = memoryview(symbols)
    lengths = []
    match_end = 0
    for start, predecessor_start in zip(
        suffix_array[ranks].tolist(), suffix_array[ranks - 1].tolist()
    ):
        lcp_length = max(min_length, match_end - start)
        while text[start + lcp_length] == text[predecessor_start + lcp_length]:
            lcp_length += 1
        lengths.append(lcp_length)
        match_end = start + lcp_length
    lcp_array = np.zeros(len(suffix_array), np.int64)
    lcp_array[ranks] = lengths
    return lcp_array


def find_maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find the maximal repeats of at least `min_length` symbols.

    A repeat is maximal if extending it in either direction would lose an occurrence. Every LCP
    interval is a right-maximal repeat. It is also left-maximal if its suffixes are not all
    preceded by the same symbol.
    """
    suffix_array = build_suffix_array(symbols)
    preceding_symbols = symbols[suffix_array - 1]
    run_ids = np.cumsum(
        np.concatenate([[False], preceding_symbols[1:] != preceding_symbols[:-1]])
    )
    max_lengths, repeat_counts = np.zeros((2, len(symbols)), np.int64)
    # Nested intervals come first and hold longer repeats, so each rank range is written only once.
    processed_intervals: list[tuple[int, int]] = []
    for length, first_rank, last_rank in _iter_lcp_intervals(
        build_lcp_array(symbols, suffix_array, min_length)
    ):
        if run_ids[first_rank] == run_ids[last_rank]:
            continue
        repeat_counts[suffix_array[first_rank]] += 1
        end = last_rank + 1
        while processed_intervals and processed_intervals[-1][0] >= first_rank:
            inner_first, inner_last = processed_intervals.pop()
            max_lengths[suffix_array[inner_last + 1 : end]] = length
            end = inner_first
        max_lengths[suffix_array[first_rank:end]] = length
        processed_intervals.append((first_rank, last_rank))
    return Repeats(max_lengths, repeat_counts)


def _iter_lcp_intervals(lcp_array: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, first rank, last rank) for each LCP interval, innermost first."""
    padded_lcp = np.append(lcp_array, 0)
    boundaries = np.flatnonzero(padded_lcp[1:] != padded_lcp[:-1]) + 1
    open_intervals = [(0, 0)]
    for rank, length in zip(boundaries.tolist(), padded_lcp[boundaries].tolist()):
        first_rank = rank - 1
        while open_intervals[-1][0] > length:
            inner_length, first_rank = open_intervals.pop()
            yield inner_length, first_rank, rank - 1
        if open_intervals[-1][0] < length:
            open_intervals.append((length, first_rank))
