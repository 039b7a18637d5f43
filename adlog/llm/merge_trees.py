"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i packs the rank of the pair starting at symbol i in its high bits and i in its low bits. Each internal node holds
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves, and each update propagates to the root in logarithmic time.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from adlog.llm.arrays import sizes_to_offsets, ranges

EMPTY_SYMBOL = -1
NO_RANK = (1 << 31) - 1
POSITION_MASK = (1 << 32) - 1

# Pieces up to this length are merged in vectorized batches; longer pieces are too rare to benefit from batching.
MAX_BATCHED_LENGTH = 1 << 9
LEAVES_PER_BATCH = 1 << 16


class Merges(NamedTuple):
    """BPE merge table: pair keys, their ranks followed by a ``NO_RANK`` sentinel, and the merged token for each rank."""

    pairs: pd.Index
    ranks: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, merge_rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left, right, merged)`` token ids in rank order."""
        ranks = {
            left << 32 | right: rank
            for rank, (left, right, _) in enumerate(merge_rules)
        }
        tokens = np.array([merged for *_, merged in merge_rules], np.int64)
        return cls(
            pd.Index(list(ranks), np.int64),
            np.array([*ranks.values(), NO_RANK]),
            tokens,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self.pairs.get_indexer((left << 32 | right).ravel())].reshape(
            left.shape
        )


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge within each piece until no pair can be merged; return the tokens and the pieces' new offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for width in np.unique(
        widths[(widths > 1) & (widths <= MAX_BATCHED_LENGTH)]
    ).tolist():
        piece_indices = np.flatnonzero(widths == width)
        for batch in np.array_split(
            piece_indices, 1 + len(piece_indices) * width // LEAVES_PER_BATCH
        ):
            positions = ranges(offsets[batch], lengths[batch])
            valid_mask = np.arange(width + 1) < lengths[batch, None]
            padded = np.full(valid_mask.shape, EMPTY_SYMBOL)
            padded[valid_mask] = symbols[positions]
            symbols[positions] = _merge_rows(padded, merges)[valid_mask]

    long_pieces = np.flatnonzero(widths > MAX_BATCHED_LENGTH).tolist()
    ranks = (
        dict(zip(merges.pairs.tolist(), merges.ranks.tolist())) if long_pieces else {}
    )
    for piece in long_pieces:
        piece_slice = slice(offsets[piece], offsets[piece + 1])
        symbols[piece_slice] = _merge_single_piece(
            symbols[piece_slice].tolist(), ranks, merges.tokens
        )

    is_token = symbols != EMPTY_SYMBOL
    return symbols[is_token].astype(np.int32), sizes_to_offsets(is_token)[offsets]


def _merge_rows(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply merges with one segment tree per row. Rows have a power-of-two width plus a trailing ``EMPTY_SYMBOL``."""
    num_rows = len(symbols)
    width = symbols.shape[1] - 1
    next_pos = np.tile(np.arange(1, width + 2), (num_rows, 1))
    prev_pos = np.maximum(next_pos - 2, 0)
    trees = np.empty((num_rows, 2 * width), np.int64)
    trees[:, width:] = merges.rank(symbols[:, :-1], symbols[:, 1:]) << 32 | np.arange(
        width
    )
    for level_start in (width >> shift for shift in range(1, width.bit_length())):
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    active_rows = np.arange(num_rows)
    nodes = trees.ravel()
    while len(active_rows := active_rows[trees[active_rows, 1] >> 32 != NO_RANK]):
        root = trees[active_rows, 1]
        left = root & POSITION_MASK
        right = next_pos[active_rows, left]
        symbols[active_rows, left], symbols[active_rows, right] = (
            merges.tokens[root >> 32],
            EMPTY_SYMBOL,
        )
        next_pos[active_rows, left] = next_pos[active_rows, right]
        prev_pos[active_rows, next_pos[active_rows, left]] = left

        leaves = np.stack([prev_pos[active_rows, left], left, right])
        base = active_rows * 2 * width
        node = width + leaves
        nodes[base + node] = (
            merges.rank(
                symbols[active_rows, leaves],
                symbols[active_rows, next_pos[active_rows, leaves]],
            )
            << 32
            | leaves
        )
        for _ in range(width.bit_length() - 1):
            node >>= 1
            child = base + 2 * node
            nodes[base + node] = np.minimum(nodes[child], nodes[child + 1])
    return symbols


def _merge_single_piece(
    symbols: list[int], ranks: dict[int, int], tokens: np.ndarray
) -> list[int]:
    width = len(symbols)
    symbols = [*symbols, EMPTY_SYMBOL]
    next_pos = list(range(1, width + 2))
    prev_pos = [0, *range(width)]

    def encode_leaf(pos: int) -> int:
        return (
            ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], NO_RANK) << 32 | pos
        )

    tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] >> 32 != NO_RANK:
        left = tree[1] & POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = int(tokens[tree[1] >> 32]), EMPTY_SYMBOL
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for changed_pos in (prev_pos[left], left, right):
            node = width + changed_pos
            value = encode_leaf(changed_pos)
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])
    return symbols[:-1]
