"""Convert a chunk of texts to a flat array of code points and find its word boundaries."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adlog.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    parent_indices,
    find_true_runs,
)


class Words(NamedTuple):
    """Word spans (runs of letters, marks and digits) in a chunk of texts, compared case-insensitively."""

    hasher: SpanHasher
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.hasher(self.starts, self.ends)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's zero-based start and end character offsets within its own text."""
        base_offsets = self.text_starts[parent_indices(self.offsets)]
        return self.starts - base_offsets, self.ends - base_offsets


def find_words(texts: pa.BinaryArray) -> Words:
    code_points, text_starts = to_code_points(decoded(texts))
    normalized = fold_case(code_points, "LMN")
    starts, ends = find_true_runs(normalized > 0)
    return Words(
        SpanHasher(normalized),
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        text_starts,
    )


def find_word_byte_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in UTF-8 text. Invalid bytes act as separators."""
    code_points = np.frombuffer(
        data.decode(errors="surrogateescape").encode("utf-32-le", "replace"), "<u4"
    )
    offsets = sizes_to_offsets(
        np.uint8(1)
        + (code_points >= 0x80)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
    starts, ends = find_true_runs(fold_case(code_points, "LMN") > 0)
    return offsets[starts], offsets[ends]


def words_from_tokens(words: list[str], offsets: np.ndarray) -> Words:
    """Build ``Words`` from pre-tokenized texts, using the same hashing as ``find_words``."""
    code_points, starts = to_code_points(words)
    return Words(
        SpanHasher(fold_case(code_points, "LMN")),
        starts[:-1],
        starts[1:] - 1,
        offsets,
        starts[offsets],
    )


def decoded(texts: pa.BinaryArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a line feed after each text, and the text offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) + 1 for text in texts])


def fold_case(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points in the given major Unicode categories and map all others to 0."""
    table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    table[code_points] = 1
    for code_point in np.flatnonzero(table).tolist():
        character = chr(code_point)
        table[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
    return table[code_points]
