"""Sparse enhanced suffix arrays: select the suffixes to index and find maximal repeats among sorted suffixes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from adlog.llm.arrays import SpanHasher, run_offsets

POSITION_MASK = np.uint64((1 << 32) - 1)


class Anchors(NamedTuple):
    """Indexed suffixes. Each has a context: the bytes covered by the consecutive windows that selected it."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    before: np.ndarray
    size: np.ndarray
    copies: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, key_length: int
) -> Anchors:
    """Anchor each window of each text at its minimizer, the ``key_length``-byte substring with the lowest hash.

    Selection depends only on the window's contents, so identical windows select suffixes with the same ``key`` at
    the same relative offset (winnowing). Adjacent windows usually share a minimizer, which keeps the index sparse.
    In periodic text they do not, so a run of ``copies`` identical contexts is collapsed into one anchor.
    Every text must be at least ``window`` bytes long.
    """
    hasher = SpanHasher(data)
    packed_hashes = hasher.sliding(key_length) & ~POSITION_MASK
    packed_hashes |= np.arange(len(packed_hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_hashes, window - key_length + 1)

    stops = offsets[1:] - window + 1
    bounds = np.unique(
        np.concatenate(
            [np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, offsets[:-1], stops]
        )
    )
    text_index = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < stops[text_index]
    text_index = text_index[in_bounds]
    start = bounds[:-1][in_bounds]
    end = bounds[1:][in_bounds] + window - 1

    runs = run_offsets(text_index, hasher(start, end))
    text_index = text_index[runs[:-1]]
    start = start[runs[:-1]]
    end = end[runs[:-1]]
    anchor = (minimizers[start] & POSITION_MASK).astype(np.int64)
    key = hasher(anchor, anchor + key_length).view(np.int64)
    return Anchors(
        text_index,
        key,
        start - offsets[text_index],
        anchor - start,
        end - start,
        np.diff(runs),
    )


def maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield each maximal repeat as (length before the anchor, length from the anchor, member indices).

    ``suffixes`` must be sorted in ascending order, and ``left_contexts`` holds the bytes preceding each, reversed.
    A longest common prefix (LCP) interval is a right-maximal repeat. In a full suffix array it is maximal if it is
    also left-diverse. A sparse array lacks the suffixes that start further left, so a second scan extends the
    interval's members leftwards to each position where they diverge.
    """
    for right, start, stop in prefix_intervals(suffixes):
        min_left = min_length - right
        members = sorted(
            (i for i in range(start, stop) if len(left_contexts[i]) >= min_left),
            key=left_contexts.__getitem__,
        )
        for left, low, high in prefix_intervals(
            [left_contexts[i] for i in members], min_left
        ):
            group = sorted(members[low:high])
            first_suffix = suffixes[group[0]]
            last_suffix = suffixes[group[-1]]
            if len(first_suffix) == right or first_suffix[right] != last_suffix[right]:
                yield left, right, group


def prefix_intervals(
    strings: Sequence[bytes], min_depth: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield (depth, start, stop) for the internal nodes of the LCP interval tree of sorted strings, bottom-up.

    This is the stack-based traversal of Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
    arrays" (2004), over the LCP lengths of adjacent strings.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate(
        [*(common_prefix_length(*pair) for pair in pairwise(strings)), -1]
    ):
        start = i
        while stack and stack[-1][0] > depth:
            interval_depth, start = stack.pop()
            if interval_depth >= min_depth:
                yield interval_depth, start, i + 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, start))


def common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
