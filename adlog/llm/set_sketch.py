"""Word shingles and their SetSketches (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adlog.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    mix64,
    find_true_runs,
)

NUM_REGISTERS = 240
# Parameters from the paper for two-byte registers: logarithm base, exponential rate and maximum register value.
BASE = 1.001
RATE = 20
MAX_LEVEL = 65_535

MAX_FALSE_NEGATIVE_RATE = 1e-5
SLICE_ELEMENTS = 1 << 16


class Sets(NamedTuple):
    """Sets of 64-bit hashes, stored as a flat values array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, start: int, stop: int) -> "Sets":
        offsets = self.offsets[start : stop + 1]
        return Sets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def shingle_sets(texts: pa.BinaryArray, width: int) -> Sets:
    """Return the distinct hashed ``width``-word shingles of each text.

    A text with fewer than ``width`` words produces one shingle, or an empty set if it has no words. Texts are split
    on ASCII whitespace, and only ASCII letters are lowercased.
    """
    text_list = texts.to_pylist()
    data = np.frombuffer(b" ".join(text_list).lower(), np.uint8)
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    word_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in text_list])
    )
    word_counts = np.diff(word_offsets)

    counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    positions = ranges(word_offsets[:-1], counts)
    shingles = SpanHasher(SpanHasher(data)(starts, ends))(
        positions, positions + np.repeat(np.minimum(word_counts, width), counts)
    )
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = run_offsets(parent_indices(offsets), shingles)[:-1]
    return Sets(shingles[distinct_indices], np.searchsorted(distinct_indices, offsets))


def compute_sketches(sets: Sets) -> np.ndarray:
    """Compute one row of registers per set. Each register quantizes the minimum exponential hash of the elements.

    The sketch of a union is the element-wise maximum of the sketches, so large sets can be processed in slices.
    """
    multipliers = (
        mix64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    registers = np.zeros((len(sets.sizes), NUM_REGISTERS), np.uint16)
    set_indices = parent_indices(sets.offsets)
    for start in range(0, len(set_indices), SLICE_ELEMENTS):
        elements = sets.values[start : start + SLICE_ELEMENTS].astype(np.uint32)
        set_starts = run_offsets(set_indices[start : start + SLICE_ELEMENTS])[:-1]
        minima = np.stack(
            [
                np.minimum.reduceat(elements * multiplier, set_starts)
                for multiplier in multipliers
            ],
            1,
        )
        exponential = -np.log1p(-(minima + 0.5) / 2**32) / RATE
        levels = np.clip(
            np.floor(1 - np.log(exponential) / math.log(BASE)), 0, MAX_LEVEL
        )
        rows = set_indices[start + set_starts]
        registers[rows] = np.maximum(registers[rows], levels)
    return registers


def band_width(similarity: float) -> int:
    """Return the widest LSH band, in registers, that meets ``MAX_FALSE_NEGATIVE_RATE`` at this similarity, or 1."""
    valid_widths = (
        rows
        for rows in range(1, NUM_REGISTERS)
        if (1 - similarity**rows) ** (NUM_REGISTERS // rows) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band's index and register values into an LSH bucket key."""
    num_bands = NUM_REGISTERS // width
    weights = mix64(np.arange(1, num_bands * width + 1, dtype=np.uint64))
    weighted = (registers[:, : num_bands * width] + np.uint64(1)) * weights
    return mix64(weighted.reshape(-1, num_bands, width).sum(2)).view(np.int64)


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood estimates of the Jaccard similarity between one set and each of several others.

    Let u and v be each set's fraction of their combined size. A register is greater in the first set with probability
    u - vJ, smaller with v - uJ, and equal with J, up to terms in ``BASE - 1``. The likelihood of the three counts is
    maximized at the root of a quadratic. This is more accurate than using only the fraction of equal registers.
    """
    n_greater = np.count_nonzero(sketch > other_sketches, 1)
    n_smaller = np.count_nonzero(sketch < other_sketches, 1)
    u = size / (size + other_sizes)
    v = other_sizes / (size + other_sizes)
    u_term = u * u * (NUM_REGISTERS - n_greater)
    v_term = v * v * (NUM_REGISTERS - n_smaller)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * n_greater * n_smaller * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * NUM_REGISTERS * u * v)


def similarity_cutoff(similarity: float) -> float:
    """Return the cutoff for pruning pairs by their estimate, set a safe six standard errors below ``similarity``."""
    return (
        similarity
        - 6 * math.sqrt(similarity * (1 - similarity) / NUM_REGISTERS)
        - 1 / NUM_REGISTERS
    )
