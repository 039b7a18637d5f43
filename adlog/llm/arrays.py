"""Executor-side array helpers: ragged arrays, size-bounded chunking and span hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that an array with one 64-bit value per chunk byte still fits in the CPU cache.
CHUNK_BYTES = 1 << 18
ROW_OVERHEAD = 32

HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges with a total size of about ``chunk_size`` each. Oversized rows are never split."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // chunk_size).tolist())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that hold about ``chunk_size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in chunk_ranges(
            sizes.fill_null(0).to_numpy() + ROW_OVERHEAD, chunk_size
        ):
            yield batch.slice(start, stop - start)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column, treating nulls as empty lists."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Look up ``query_keys`` in a table sorted by ``keys``, returning ``default`` for missing keys."""
    if not len(keys):
        return np.full(query_keys.shape, default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class SpanHasher:
    """Compute the 64-bit polynomial hash of any span of an unsigned symbol array in constant time."""

    def __init__(self, symbols: np.ndarray):
        terms = _powers(HASH_BASE, len(symbols) + 1)
        terms[1:] *= symbols + np.uint64(1)
        self._sums = np.cumsum(terms, out=terms)
        self._shifts = _powers(pow(HASH_BASE, -1, 1 << 64), len(symbols) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hash every window of ``width`` symbols. This skips ``mix64``, so only the high bits are well distributed."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
