"""Split texts into passages around anchors and find maximal repeats among passages that share an anchor.

The search follows Abouelhoda, Kurtz and Ohlebusch (2004): a suffix array with longest common prefix (LCP)
lengths is scanned with a stack, visiting the intervals that correspond to suffix tree nodes. Each interval
represents a string that cannot be extended to the right without losing an occurrence. It is a maximal repeat
if it is also left-diverse, meaning its occurrences are not all preceded by the same byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from plaudit.llm.kernels.arrays import GOLDEN_GAMMA, uint64_windows

_WINDOWS_PER_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)

# ``(length, first, stop)``: the sorted strings in ``[first, stop)`` share a prefix of that length.
Interval = tuple[int, int, int]


def split_into_passages(
    text: bytes, window_size: int, anchor_range: int
) -> Iterator[tuple[int, bytes, int, int]]:
    """Yield ``(start, passage, anchor_offset, repeat_count)`` for passages covering every window of a text.

    A window's anchor is its minimizer: the position with the lowest 8-byte hash among its first
    ``anchor_range`` positions, so identical windows have the same anchor offset. A passage is a run of
    windows with the same anchor. Consecutive identical passages, as in periodic text, are run-length encoded.
    """
    n_windows = len(text) - window_size + 1
    for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
        anchors = chunk_start + _find_anchors(
            text,
            chunk_start,
            min(_WINDOWS_PER_STEP, n_windows - chunk_start),
            anchor_range,
        )
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        starts = [
            chunk_start,
            *(chunk_start + boundaries).tolist(),
            chunk_start + len(anchors),
        ]
        passages = (
            text[start : stop + window_size - 1]
            for start, stop in itertools.pairwise(starts)
        )
        index = 0
        for passage, run in itertools.groupby(passages):
            start, repeat_count = starts[index], len(list(run))
            yield start, passage, anchors.item(
                start - chunk_start
            ) - start, repeat_count
            index += repeat_count


def _find_anchors(
    text: bytes, start: int, n_windows: int, anchor_range: int
) -> np.ndarray:
    if anchor_range == 1:
        return np.arange(n_windows)
    n_positions = n_windows + anchor_range - 1
    hashes = (
        uint64_windows(text)[start : start + n_positions] ^ GOLDEN_GAMMA
    ) * GOLDEN_GAMMA
    min_keys = (hashes & ~_POSITION_MASK) | np.arange(n_positions, dtype=np.uint64)
    covered = 1
    while covered < anchor_range:
        step = min(covered, anchor_range - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (min_keys & _POSITION_MASK).view(np.int64)


def find_maximal_repeats(
    passages: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[tuple[list[tuple[int, int]], list[Interval]]]:
    """Find maximal repeats of at least ``min_length`` bytes that align at the passages' anchors.

    Yields suffix arrays as lists of ``(passage_index, start)``, each with its maximal-repeat intervals,
    innermost first. A maximal repeat starts where two passages diverge when read backward from the anchor,
    so only the suffixes starting there are sorted, one divergence point at a time.
    """
    reversed_prefixes = sorted(
        (passages[index][:anchor][::-1], index) for index, anchor in enumerate(anchors)
    )
    for lcp_length, first, stop in lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes], 0
    ):
        suffix_starts = (
            (index, anchors[index] - lcp_length)
            for _, index in reversed_prefixes[first:stop]
        )
        suffixes = sorted(
            (passages[index][start:], index, start)
            for index, start in suffix_starts
            if len(passages[index]) - start >= min_length
        )
        preceding_bytes = [
            passages[index][start - 1] if start else None
            for _, index, start in suffixes
        ]
        change_counts = [
            0,
            *itertools.accumulate(
                a is None or a != b for a, b in itertools.pairwise(preceding_bytes)
            ),
        ]
        intervals = lcp_intervals([suffix for suffix, _, _ in suffixes], min_length)
        left_diverse = [
            interval
            for interval in intervals
            if change_counts[interval[2] - 1] > change_counts[interval[1]]
        ]
        if left_diverse:
            yield [(index, start) for _, index, start in suffixes], left_diverse


def lcp_intervals(
    sorted_strings: Sequence[bytes], min_length: int
) -> Iterator[Interval]:
    """Yield LCP intervals with a prefix of at least ``min_length`` bytes, each before its enclosing intervals."""
    lcp_lengths = itertools.chain(
        itertools.starmap(_common_prefix_length, itertools.pairwise(sorted_strings)),
        [-1],
    )
    open_intervals = [(-1, 0)]
    for stop, length in enumerate(lcp_lengths, 1):
        first = stop - 1
        while length < open_intervals[-1][0]:
            closed_length, first = open_intervals.pop()
            if closed_length >= min_length:
                yield closed_length, first, stop
        if length > open_intervals[-1][0]:
            open_intervals.append((length, first))


def _common_prefix_length(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    difference = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (difference.bit_length() + 7) // 8
