"""Word-level token caching for tokenizers that discard whitespace and encode each word independently."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adlog.llm.arrays import from_list_array, sizes_to_offsets

# Tokenizers require non-null, valid UTF-8 input.
VALID_TEXT = "make_valid_utf8(coalesce(text, '')) AS text"

TEXT_CHUNK_BYTES = 2 << 20
WORD_CACHE_BYTES = 6 << 20
PIECE_CACHE_BYTES = 24 << 20
MAX_TOKENIZER_BYTES = 64 << 20

# Most words are "plain": Latin letters with optional trailing punctuation. These split into two lowercase pieces.
PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;?'


def default_tokenizer() -> str:
    """Return the path of the end-of-word BPE vocabulary in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_tokenizer(path: str | None) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    The tokenizer must be small enough to broadcast and support word-by-word encoding.
    """
    file = Path(path or default_tokenizer())
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sentence, *words = tokenizer.encode_batch(
        [" one  two\n\tthree\r", "one", "two", "three"], add_special_tokens=False
    )
    if sentence.ids != [token for word in words for token in word.ids]:
        raise ValueError(
            f"{file} encodes white space, so it cannot be applied word by word"
        )
    if not tokenizer.normalizer or "ByteLevel" not in str(
        json.loads(tokenizer.to_str())["pre_tokenizer"]
    ):
        raise ValueError(f"{file} is not a byte-level tokenizer with a normalizer")
    return tokenizer


def added_piece_ids(tokenizer: Tokenizer) -> dict[str, int]:
    """Map the pieces of added tokens to their ids.

    Added tokens are matched before any other rule. A leading space distinguishes their pieces from all others.
    """
    added_tokens = tokenizer.get_added_tokens_decoder()
    if any(token.normalized or token.single_word for token in added_tokens.values()):
        raise ValueError("only added tokens that are matched verbatim are supported")
    return {f" {token.content}": token_id for token_id, token in added_tokens.items()}


def byte_level_alphabet() -> str:
    """Return the byte-level alphabet for bytes 0-255: printable bytes map to themselves, the rest to U+0100 onward."""
    code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(code_points))
        for byte in range(256)
    )


class MemoizedEncoder:
    """Caches a string-to-ids encoder so that each distinct string is encoded once, subject to a memory limit."""

    def __init__(
        self, encode_fn: Callable[[pa.StringArray], pa.ListArray], max_bytes: int
    ):
        self._function = encode_fn
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, rows: pa.ListArray) -> pa.ListArray:
        """Return the concatenated ids for each list of strings."""
        dict_encoded = pc.dictionary_encode(rows.flatten())
        indices = self._learn(dict_encoded.dictionary)
        batch_ids = self._ids.take(indices)
        if self._strings.nbytes + self._ids.nbytes > self._max_bytes:
            self._strings, self._ids = dict_encoded.dictionary, batch_ids
        ids_per_string = batch_ids.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_string.offsets.take(rows.offsets), ids_per_string.values
        )

    def _learn(self, unique_strings: pa.StringArray) -> np.ndarray:
        """Encode and store any cache misses, then return the cache index of each string."""
        matches = pc.index_in(self._strings, unique_strings).fill_null(-1).to_numpy()
        indices = np.full(len(unique_strings), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := unique_strings.filter(indices < 0)):
            indices[indices < 0] = len(self._strings) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._function(misses)])
            self._strings = pa.concat_arrays([self._strings, misses])
        return indices


def cached_encoder(
    tokenizer: Tokenizer, encode_pieces: Callable[[pa.StringArray], pa.ListArray]
) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to flattened ids and per-text offsets, encoding only uncached pieces."""
    pre_tokenizer = _WordPreTokenizer(tokenizer)
    piece_encoder = MemoizedEncoder(encode_pieces, PIECE_CACHE_BYTES)
    word_encoder = MemoizedEncoder(
        lambda words: piece_encoder(pre_tokenizer(words)), WORD_CACHE_BYTES
    )
    return lambda texts: from_list_array(
        word_encoder(pc.ascii_split_whitespace(texts.cast(pa.string())))
    )


class _WordPreTokenizer:
    """Splits words into normalized pieces using a tokenizer's rules.

    Plain words take a much faster Arrow path, provided a probe shows that the tokenizer splits them the same way.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = tokenizer.normalizer.normalize_str
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (piece[1:] for piece in added_piece_ids(tokenizer)), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        probe = PLAIN_LETTERS + PLAIN_PUNCTUATION
        expected = [PLAIN_LETTERS.lower(), PLAIN_PUNCTUATION]
        self._agrees = self._cut(probe) == expected and not any(
            set(token) <= set(probe) for token in added_tokens
        )

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        if not self._agrees:
            return self._cut_each(words)
        matches = pc.extract_regex(
            words,
            f"^(?P<letters>[{PLAIN_LETTERS}]+)(?P<end>[{re.escape(PLAIN_PUNCTUATION)}]*)$",
        )
        letters, punctuation = matches.drop_null().flatten()
        plain_pieces = pc.split_pattern(
            pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " "), " "
        )
        all_pieces = pa.concat_arrays(
            [plain_pieces, self._cut_each(words.filter(matches.is_null()))]
        )
        return all_pieces.take(pc.sort_indices(pc.sort_indices(matches.is_null())))

    def _cut_each(self, words: pa.StringArray) -> pa.ListArray:
        return pa.array(map(self._cut, words.to_pylist()), pa.list_(pa.string()))

    def _cut(self, word: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self._added.split(word)):
            if index % 2:
                pieces.append(f" {part}")
            else:
                normalized = self._normalize(part)
                pieces += [
                    normalized[start:end]
                    for _, (start, end) in self._pre_tokenize(normalized)
                ]
        return pieces


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row's ids as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.array(4 * offsets, pa.int32()).buffers()[1],
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    rows = packed.fill_null(b"").to_pylist()
    offsets = sizes_to_offsets(list(map(len, rows)))
    if (offsets % 4).any():
        raise ValueError("token_ids must hold whole 32-bit integers")
    return np.frombuffer(b"".join(rows), "<u4"), offsets // 4
