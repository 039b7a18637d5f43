"""Store a tokenized corpus as flat, memory-mappable binary files with Elias-Fano encoded document boundaries.

A folder holds segments. Concatenated in name order, they form one array of token ids in ascending ``doc_id`` order:

- ``<segment>.bin``: little-endian token ids, 16-bit if the vocabulary allows and 32-bit otherwise;
- ``<segment>.idx``: a header, then the document boundaries and document ids, both Elias-Fano encoded;
- ``manifest/``: a Parquet table of the segments. It is committed last, so its presence marks the folder as complete.
"""

import io
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from adlog.llm.arrays import iter_chunks, sizes_to_offsets, chunk_ranges
from adlog.llm.elias_fano import EliasFano
from adlog.llm.frames import to_spark_schema
from adlog.llm.word_cache import (
    TEXT_CHUNK_BYTES,
    VALID_TEXT,
    added_piece_ids,
    byte_level_alphabet,
    cached_encoder,
    load_tokenizer,
    pack_ids,
)
from adlog.session import get_parallelism
from adlog.sources.landing import open_file_system, write_if_absent
from adlog.storage.folders import Folder, escape_glob_path

SEGMENT_TOKENS = 1 << 23
TOKENS_PER_READ = 1 << 20

MAGIC = b"TOKENEF1"
# Magic bytes, bytes per token id, number of leading documents with a null id, and the minimum document id.
INDEX_HEADER = "<8sIIq"

MANIFEST_SCHEMA = pa.schema(
    [("segment", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]
)
DOCUMENTS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "n_tokens")),
        ("token_ids", pa.binary()),
    ]
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_file: str | None = None,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the token ids to a new or empty ``folder``.

    A null or empty text produces only ``eos_id``. Documents are never split, so a segment can exceed
    ``segment_tokens``. Every row is written: null ``doc_id`` values sort first, and duplicate ids are ordered by
    text hash. Other columns are ignored, and empty input gives an empty manifest. Files are written atomically
    and depend only on their task's rows, so task retries are idempotent.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.children():
        raise FileExistsError(f"{target.uri} is not empty")
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("end_id must fit an unsigned 32-bit integer")
    tokenizer = load_tokenizer(tokenizer_file)
    id_type = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    tokenizer_json = spark.sparkContext.broadcast(tokenizer.to_str())
    uri = target.uri

    def write_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, tokenizer_json.value, eos_id, id_type)
        for segment_index, chunks in enumerate(
            _split_into_segments(encoded, segment_tokens)
        ):
            yield _write_segment(
                uri,
                f"part-{TaskContext.get().partitionId():07d}-{segment_index:05d}",
                chunks,
            )

    target.create()
    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text").repartitionByRange(
        get_parallelism(spark), *sort_keys
    )
    sorted_texts = texts.sortWithinPartitions(*sort_keys).selectExpr(
        "doc_id", VALID_TEXT
    )
    sorted_texts.mapInArrow(
        write_segments, to_spark_schema(MANIFEST_SCHEMA)
    ).write.parquet(target / "manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

    Token ids are packed into one binary value as little-endian uint32, regardless of their width on disk.
    """
    uri = Folder(spark, folder).uri

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from Segment(uri, entry["segment"]).batches(entry["start"])

    manifest = spark.read.schema(to_spark_schema(MANIFEST_SCHEMA)).parquet(
        escape_glob_path(f"{uri}/manifest")
    )
    # The unpartitioned window is cheap: it has one row per segment, not per document.
    segment_offsets = manifest.selectExpr(
        "segment", "sum(n_tokens) OVER (ORDER BY segment) - n_tokens AS start"
    )
    return segment_offsets.repartition(get_parallelism(spark)).mapInArrow(
        read_segments, to_spark_schema(DOCUMENTS_SCHEMA)
    )


class Segment:
    """Random-access reader for one segment's documents. Needs no Spark session; ``folder`` is a qualified path."""

    def __init__(self, folder: str, name: str):
        self._system, root = open_file_system(folder)
        self._path = f"{root}/{name}"
        with self._system.open_input_file(f"{self._path}.idx") as file:
            index = io.BytesIO(file.read())
        header = index.read(struct.calcsize(INDEX_HEADER))
        magic, self._id_bytes, self._unnamed, self._lowest_id = struct.unpack(
            INDEX_HEADER, header
        )
        if magic != MAGIC:
            raise ValueError(f"{self._path}.idx is not a token index")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self._read(*self._boundaries.select([index, index + 1]).tolist())

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        bounds = self._boundaries.select(np.arange(len(self) + 1)).astype(np.int64)
        non_null_ids = (
            self._doc_ids.select(np.arange(self._doc_ids.count)).view(np.int64)
            + self._lowest_id
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )
        for start, stop in chunk_ranges(np.diff(bounds), TOKENS_PER_READ):
            offsets = bounds[start : stop + 1]
            token_ids = pack_ids(
                self._read(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                [
                    doc_ids[start:stop],
                    base_offset + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ],
                DOCUMENTS_SCHEMA,
            )

    def _read(self, start: int, end: int) -> np.ndarray:
        with self._system.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at((end - start) * self._id_bytes, start * self._id_bytes)
        if len(data) != (end - start) * self._id_bytes:
            raise ValueError(f"{self._path}.bin is shorter than its index says")
        return np.frombuffer(data, f"<u{self._id_bytes}")


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    eos_id: int,
    id_type: np.dtype,
) -> Iterator[tuple]:
    """Yield (document ids, token counts, token ids) for each chunk."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = cached_encoder(tokenizer, partial(_encode_pieces, tokenizer))
    for chunk in iter_chunks(batches, "text", TEXT_CHUNK_BYTES):
        token_ids, offsets = encode(chunk["text"])
        # Copy the document ids so the batch can be freed; they share a buffer with its texts.
        doc_ids = pa.concat_arrays([chunk["doc_id"]])
        yield doc_ids, np.diff(offsets) + 1, np.insert(
            token_ids.astype(id_type), offsets[1:], eos_id
        )


def _encode_pieces(tokenizer: Tokenizer, pieces: pa.StringArray) -> pa.ListArray:
    added_ids = added_piece_ids(tokenizer)
    alphabet = byte_level_alphabet()
    tokenize = tokenizer.model.tokenize

    def encode(piece: str) -> list[int]:
        if piece in added_ids:
            return [added_ids[piece]]
        return [
            token.id
            for token in tokenize(piece.encode().decode("latin-1").translate(alphabet))
        ]

    return pa.array(map(encode, pieces.to_pylist()), pa.list_(pa.int32()))


def _split_into_segments(
    encoded: Iterator[tuple], segment_tokens: int
) -> Iterator[list[tuple]]:
    chunks, n_tokens = [], 0
    for doc_ids, sizes, token_ids in encoded:
        offsets = sizes_to_offsets(sizes)
        for start, stop in chunk_ranges(sizes, segment_tokens):
            chunks.append(
                (
                    doc_ids[start:stop],
                    sizes[start:stop],
                    token_ids[offsets[start] : offsets[stop]],
                )
            )
            n_tokens += offsets[stop] - offsets[start]
            if n_tokens >= segment_tokens:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _write_segment(folder: str, name: str, chunks: list[tuple]) -> pa.RecordBatch:
    doc_ids, sizes, token_ids = zip(*chunks)
    doc_ids = pa.concat_arrays(doc_ids)
    token_ids = np.concatenate(token_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    min_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    index = [
        struct.pack(
            INDEX_HEADER, MAGIC, token_ids.itemsize, doc_ids.null_count, min_doc_id
        ),
        EliasFano.encode(sizes_to_offsets(np.concatenate(sizes))).to_bytes(),
        EliasFano.encode((non_null_ids - min_doc_id).view(np.uint64)).to_bytes(),
    ]
    fs, root = open_file_system(folder)
    write_if_absent(fs, f"{root}/{name}.bin", pa.py_buffer(token_ids))
    write_if_absent(fs, f"{root}/{name}.idx", b"".join(index))
    return pa.record_batch([[name], [len(doc_ids)], [len(token_ids)]], MANIFEST_SCHEMA)
