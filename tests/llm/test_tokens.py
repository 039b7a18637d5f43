import hashlib
import io
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlog.llm.bpe import Vocabulary, decode_ids, encode_texts
from adlog.llm.elias_fano import EliasFano
from adlog.llm.queries import bpe_round_trip, token_file_index
from adlog.llm.token_files import Segment, read_token_files, write_token_files
from adlog.llm.word_cache import MemoizedEncoder, default_tokenizer, load_tokenizer
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

# Synthetic inputs: special tokens, unusual whitespace, combining marks, cased scripts and long unbroken strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's 3.14, isn't it?! WE'LL see",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "é ́x ΟΔΥΣΣΕΥΣ İstanbul ǅ ﬁ ẞ",
    "no break em\u0085next\x1cfile\x00nul​zero\x0bvt",
    "日本語のテキスト 한국어 한 👩‍👩‍👧 ½ ٣",
    "a" * 20_001,
    "".join(generate_text(900, 1).split()),
    "=-" * 700,
    generate_text(30_000, 2),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def encode():
    return Vocabulary.load(None).encoder()


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("abeinstEÉßÿ',.!< \n", max_size=80), min_size=1, max_size=5
    )
)
def test_encoding_matches_reference_tokenizer(library, encode, texts):
    ids, offsets = encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(library, text) for text in texts
    ]


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_as_lengths(words: pa.StringArray) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = MemoizedEncoder(encode_as_lengths, max_bytes=1)
    actual = [
        encoder(pa.array([text.split()]))[0].as_py()
        for text in ("a bb a", "ccc bb", "a ccc")
    ]
    assert actual == [[1, 2, 1], [3, 2], [1, 3]]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_encodes_and_decodes_edge_case_rows(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    actual = decode_ids(
        encode_texts(
            with_conflicting_columns(
                documents(spark, rows), "token_ids", "Decoded", "ids"
            )
        )
    ).collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        ids = encode_token_ids(library, row.text)
        assert (row.n_tokens, row.token_ids, row.ids) == (
            len(ids),
            ids_to_bytes(ids),
            "clutter",
        )
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_handles_invalid_utf8_unknown_ids_and_empty_input(spark, library):
    invalid_utf8_row = encode_texts(
        spark.sql("SELECT string(X'61FF62') AS text")
    ).first()
    assert invalid_utf8_row.token_ids == ids_to_bytes(encode_token_ids(library, "a�b"))
    ids_df = spark.createDataFrame(
        [(ids_to_bytes([5, 4_000_000_000, 6]),), (None,)], "token_ids BINARY"
    )
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [
        library.decode([5, 6]),
        "",
    ]
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 30),
)
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values * repeats)
    deserialized = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert deserialized.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_takes_near_minimal_space():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2_000, 100_000))
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    assert (encoded.select(np.arange(len(values))) == values).all()
    with pytest.raises(IndexError):
        encoded.select([len(values)])


@pytest.mark.parametrize(("end_id", "width"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_ids_in_order(spark, library, tmp_path, end_id, width):
    rows = [
        (None, "no id"),
        (-(2**63), "lowest"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (2**63 - 1, "end"),
    ]
    reversed_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "start", "segment"
    )
    write_token_files(reversed_df, str(tmp_path), end_id, segment_tokens=100)

    expected = [[*encode_token_ids(library, text), end_id] for _, text in rows]
    written_ids = np.concatenate(
        [np.fromfile(file, width) for file in sorted(tmp_path.glob("*.bin"))]
    )
    assert written_ids.tolist() == [token for ids in expected for token in ids]
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == [
        (doc_id, start, len(ids), ids_to_bytes(ids))
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    segments = [
        Segment(f"file:{tmp_path}", file.stem)
        for file in sorted(tmp_path.glob("*.idx"))
    ]
    assert [
        segment[i].tolist() for segment in segments for i in range(len(segment))
    ] == expected
    with pytest.raises(FileExistsError):
        write_token_files(reversed_df, str(tmp_path), end_id)


def test_token_files_handle_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_queries_match_reference_tokenizer_on_sample_data(spark, library, small):
    expected_digests = []
    expected_index = []
    start = 0
    for row in (
        spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()
    ):
        ids = encode_token_ids(library, row.text)
        text = library.decode(ids, skip_special_tokens=False).encode()
        expected_digests.append(
            (
                row.doc_id,
                len(ids),
                hashlib.sha256(ids_to_bytes(ids)).hexdigest(),
                hashlib.sha256(text).hexdigest(),
            )
        )
        expected_index.append(
            (row.doc_id, start, len(ids) + 1, zlib.crc32(ids_to_bytes([*ids, 1])))
        )
        start += len(ids) + 1
    assert sorted(bpe_round_trip(spark, small).collect()) == expected_digests
    assert sorted(token_file_index(spark, small).collect()) == expected_index
