"""BPE encoding and decoding for vocabularies with end-of-word suffixes. Neither step requires a shuffle.

Normalization and pre-tokenization follow the tokenizer file; merges are applied here using segment trees.
Each task encodes each distinct piece once. Token ids are packed into one binary value per row as little-endian
unsigned 32-bit integers, which ``numpy.frombuffer(value, "<u4")`` reads without copying.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from adlog.llm.arrays import to_list_array, sizes_to_offsets
from adlog.llm.frames import BroadcastModel, with_arrow_columns
from adlog.llm.merge_trees import EMPTY_SYMBOL, Merges, merge_pieces
from adlog.llm.word_cache import (
    TEXT_CHUNK_BYTES,
    VALID_TEXT,
    added_piece_ids,
    byte_level_alphabet,
    cached_encoder,
    load_tokenizer,
    pack_ids,
    unpack_ids,
)

ENCODED_SCHEMA = pa.schema([("n_tokens", pa.int64()), ("token_ids", pa.binary())])
DECODED_SCHEMA = pa.schema([("decoded", pa.string())])


def encode_texts(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns, without inserting special tokens.

    Special tokens already in the text are encoded as their ids. Null, empty or blank text produces no ids, and
    invalid UTF-8 bytes are treated as U+FFFD. Texts and words are never truncated. Rows are encoded independently,
    so duplicates and null ids have no effect. Existing output columns are replaced. Empty input gives empty output.
    """
    broadcast_vocab = BroadcastModel(
        documents.sparkSession, Vocabulary.load(tokenizer_file)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for ids, offsets in map(
            broadcast_vocab.load().encoder(), (batch["text"] for batch in batches)
        ):
            yield {"n_tokens": np.diff(offsets), "token_ids": pack_ids(ids, offsets)}

    return with_arrow_columns(
        documents, [VALID_TEXT], encode, ENCODED_SCHEMA, TEXT_CHUNK_BYTES
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add a ``decoded`` column containing the vocabulary strings for ``token_ids``, joined by spaces.

    Special tokens are kept and unknown ids are skipped. Null or empty ``token_ids`` produce an empty string. An
    existing ``decoded`` column is replaced.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        _tokens_by_id(load_tokenizer(tokenizer_file))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        is_token = np.append(broadcast_tokens.value.is_valid(), False)
        for batch in batches:
            ids, offsets = unpack_ids(batch["token_ids"])
            in_vocab = is_token.take(ids, mode="clip")
            tokens = to_list_array(
                broadcast_tokens.value.take(ids[in_vocab]),
                sizes_to_offsets(in_vocab)[offsets],
            )
            yield {"decoded": pc.binary_join(tokens, " ")}

    return with_arrow_columns(encoded, ["token_ids"], decode, DECODED_SCHEMA, 1 << 20)


@dataclass(frozen=True)
class Vocabulary:
    """The tokenizer data needed by tasks. ``symbols`` maps each byte to its non-final and end-of-word token ids."""

    rules: str
    added: dict[str, int]
    symbols: np.ndarray
    merges: Merges

    @classmethod
    def load(cls, path: str | None) -> "Vocabulary":
        tokenizer = load_tokenizer(path)
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        symbols = np.array(
            [
                (vocab[character], vocab[character + suffix])
                for character in byte_level_alphabet()
            ]
        )
        merges = Merges.of(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ]
        )

        preprocessor = Tokenizer(models.BPE())
        preprocessor.normalizer, preprocessor.pre_tokenizer = (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        preprocessor.add_tokens(list(tokenizer.get_added_tokens_decoder().values()))
        return cls(preprocessor.to_str(), added_piece_ids(tokenizer), symbols, merges)

    def encoder(self) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
        return cached_encoder(Tokenizer.from_str(self.rules), self._encode_pieces)

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(pieces).to_numpy())
        data = np.frombuffer("".join(pieces.to_pylist()).encode(), np.uint8)
        is_last = np.zeros(len(data) + 1, np.intp)
        is_last[offsets] = 1
        symbols = self.symbols[data, is_last[1:]]
        for index in pc.indices_nonzero(pc.starts_with(pieces, " ")).to_pylist():
            symbols[offsets[index] : offsets[index + 1]] = EMPTY_SYMBOL
            symbols[offsets[index]] = self.added[pieces[index].as_py()]
        return to_list_array(*merge_pieces(symbols, offsets, self.merges))


def _tokens_by_id(tokenizer: Tokenizer) -> pa.StringArray:
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder of their own are supported")
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.string())
