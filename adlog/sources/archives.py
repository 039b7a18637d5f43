"""Read zip archives, which Spark does not support natively, by streaming decompressed lines on executors."""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from adlog.functions.names import (
    feed_of,
    count_feed_keywords,
    is_archive,
    is_wanted_delivery,
)
from adlog.functions.text import header_text
from adlog.operators.aggregates import aggregate_by
from adlog.operators.dedup import deduplicate
from adlog.operators.joins import join_lookup
from adlog.operators.sizing import rebalance_small_scan
from adlog.session import get_parallelism
from adlog.sources.landing import open_file_system
from adlog.sources.text_files import TextFiles, unhandled
from adlog.storage.scratch import Scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 << 20
ARCHIVE_BYTES_PER_TASK = 64 << 20

# Exceptions raised by zipfile and its decompressors on corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Decompression emits three kinds of rows: 'line' for each line; 'member' after a member passes its checksum, with
# its first line and line count; and 'end' at the end of the archive, with the error if any. A member shadowed by a
# later one with the same name is only verified, and has a null file_name.
DECOMPRESSED_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("archive_name", pa.string()),
        ("feed", pa.string()),
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("size_bytes", pa.int64()),
        ("error", pa.string()),
    ]
)


class StorageError(Exception):
    """Raised when an archive cannot be read from storage. This does not imply that it is corrupt."""


@dataclass(frozen=True)
class UnpackedArchives:
    """Result of unpacking: each archive's status, the members of valid archives, and all lines read."""

    verdicts: DataFrame
    members: DataFrame
    lines: DataFrame

    @property
    def sound(self) -> DataFrame:
        return self.verdicts.where("status = 'ok'").select("file_name")

    @property
    def corrupt(self) -> DataFrame:
        return self.verdicts.where("status = 'corrupt'").select("file_name", "error")

    def files(self, feed: str) -> TextFiles:
        """Return the members of the valid archives for ``feed``."""
        feed_filter = f"feed = '{feed}'"
        return TextFiles(
            self.members.where(feed_filter).drop("feed"),
            self.lines.where(feed_filter).drop("feed"),
        )

    def lines_of(self, archives: DataFrame) -> DataFrame:
        archive_names = archives.selectExpr("file_name AS archive_name")
        return join_lookup(self.lines, archive_names, ["archive_name"], "left_semi")

    def once_per_name(self) -> Self:
        """Deduplicate members by file name, keeping the one whose archive name sorts first."""
        return type(self)(
            self.verdicts,
            deduplicate(self.members, ["file_name"], ["archive_name"]),
            self.lines,
        )


def new_deliveries(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the delivered files that are eligible for ingestion and have not been processed yet."""
    return unhandled(files.where(is_wanted_delivery("file_name")), ledger)


def classify_archives(files: DataFrame) -> DataFrame:
    """Add each file's ``feed``, and a ``status`` if its name makes it ineligible for unpacking."""
    keyword_count_expr = count_feed_keywords("file_name")
    return files.selectExpr(
        "*",
        f"{feed_of('file_name')} AS feed",
        f"""CASE WHEN NOT {is_archive("file_name")} THEN 'not_archive'
                 WHEN {keyword_count_expr} = 0 THEN 'no_feed'
                 WHEN {keyword_count_expr} > 1 THEN 'ambiguous' END AS status""",
    )


def verify_archives(files: DataFrame) -> DataFrame:
    """Return the integrity status of each archive of a known feed, reading it in full and discarding the content."""
    return _summarize_archive_status(_decompress_archives(files, keep_lines=False))


def unpack_archives(files: DataFrame, scratch: Scratch) -> UnpackedArchives:
    """Unpack the archives in ``files`` that belong to a known feed.

    ``files`` must have either ``content``, or ``path`` and ``size_bytes``. Corruption may only be detected at the
    end of an archive, so lines are staged first and are valid only if the whole archive passes verification.
    """
    decompressed = scratch.stage(
        _decompress_archives(files, keep_lines=True), "unpacked"
    )
    summary = scratch.stage(
        decompressed.where("kind <> 'line'").hint("rebalance"), "members"
    )
    members = (
        summary.where("kind = 'member' AND file_name IS NOT NULL")
        .join(
            summary.where("error IS NOT NULL").select("archive_name"),
            "archive_name",
            "left_anti",
        )
        .selectExpr(
            "file_name",
            "archive_name",
            "feed",
            "1L AS header_line_no",
            f"{header_text('line')} AS header",
            "greatest(line_no - 1, 0) AS records",
        )
    )
    lines = decompressed.where("kind = 'line'").select(
        "archive_name", "file_name", "line_no", "feed", "line"
    )
    return UnpackedArchives(
        _summarize_archive_status(summary),
        members,
        rebalance_small_scan(lines, "file_name", "line_no"),
    )


def _summarize_archive_status(decompressed: DataFrame) -> DataFrame:
    totals = aggregate_by(
        decompressed,
        ["archive_name AS file_name", "feed"],
        "min(error) AS error",
        "count_if(kind = 'member') AS members",
        "coalesce(sum(size_bytes), 0) AS unpacked_bytes",
    )
    return totals.selectExpr(
        "file_name",
        "feed",
        "if(error IS NULL, 'ok', 'corrupt') AS status",
        "if(error IS NULL, members, NULL) AS members",
        "if(error IS NULL, unpacked_bytes, NULL) AS unpacked_bytes",
        "error",
    )


def _decompress_archives(files: DataFrame, keep_lines: bool) -> DataFrame:
    archives = classify_archives(files).where("status IS NULL")
    if "content" in files.columns:
        splits = archives.selectExpr(
            "file_name", "feed", "content", "0 AS share", "1 AS shares"
        )
    else:
        # Split large archives across tasks, each of which decompresses a subset of the members.
        with_split_count = archives.selectExpr(
            "*", f"size_bytes DIV {ARCHIVE_BYTES_PER_TASK} + 1 AS shares"
        )
        splits = with_split_count.selectExpr(
            "file_name",
            "feed",
            "path",
            "shares",
            "explode(sequence(0, shares - 1)) AS share",
        )

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        return _coalesce_batches(
            chunk for row in rows for chunk in _read_archive(row, keep_lines)
        )

    repartitioned = splits.repartition(
        get_parallelism(files.sparkSession), "file_name", "share"
    )
    return repartitioned.mapInArrow(
        decompress_partition, from_arrow_schema(DECOMPRESSED_SCHEMA)
    )


def _read_archive(archive: dict, keep_lines: bool) -> Iterator[pa.RecordBatch]:
    metadata = {"archive_name": archive["file_name"], "feed": archive["feed"]}
    error = None
    with _open_archive(archive) as source:
        try:
            with zipfile.ZipFile(source) as zip_file:
                entries = [entry for entry in zip_file.infolist() if not entry.is_dir()]
                last_entry_by_name = {
                    entry.filename.rpartition("/")[2]: entry for entry in entries
                }
                output_names = (
                    {entry: name for name, entry in last_entry_by_name.items()}
                    if keep_lines
                    else {}
                )
                for entry in entries[archive["share"] :: archive["shares"]]:
                    with zip_file.open(entry) as member:
                        yield from _read_member(
                            member, metadata | {"file_name": output_names.get(entry)}
                        )
        except CORRUPT_ARCHIVE_ERRORS as exc:
            error = ascii(exc)
    yield _rows(1, kind="end", error=error, **metadata)


def _read_member(member: IO[bytes], label: dict) -> Iterator[pa.RecordBatch]:
    """Read a member to EOF to verify its checksum. Lines are emitted only if its ``file_name`` is set."""
    line_count, first_line = 0, None
    if label["file_name"] is None:
        while member.read(CHUNK_BYTES):
            pass
    else:
        reader = io.TextIOWrapper(
            member, encoding="utf-8", errors="replace", newline="\n"
        )
        while chunk := reader.readlines(CHUNK_BYTES):
            lines = pc.ascii_rtrim(pa.array(chunk, pa.string()), "\n")
            line_numbers = pa.array(
                np.arange(line_count + 1, line_count + len(chunk) + 1)
            )
            first_line = first_line if line_count else lines[0].as_py()
            line_count += len(chunk)
            yield _rows(
                len(chunk), kind="line", line_no=line_numbers, line=lines, **label
            )
    yield _rows(
        1,
        kind="member",
        line_no=line_count,
        line=first_line,
        size_bytes=member.tell(),
        **label,
    )


def _open_archive(archive: dict) -> IO[bytes]:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    file_system, path = open_file_system(archive["path"])
    return io.BufferedReader(
        _StorageFileReader(file_system.open_input_file(path)), CHUNK_BYTES
    )


class _StorageFileReader(io.RawIOBase):
    """File reader that distinguishes storage errors from corruption, so they fail the task and Spark retries it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("the archive points before its own start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = max(0, min(len(buffer), self._size - self._position))
        try:
            buffer[:num_bytes] = (
                self._file.read_at(num_bytes, self._position) if num_bytes else b""
            )
        except Exception as exc:
            raise StorageError(
                f"cannot read {num_bytes} bytes at {self._position}"
            ) from exc
        self._position += num_bytes
        return num_bytes

    def close(self) -> None:
        self._file.close()
        io.RawIOBase.close(self)


def _rows(num_rows: int, **values) -> pa.RecordBatch:
    """Build a ``DECOMPRESSED_SCHEMA`` batch of ``num_rows`` rows from arrays and scalars. Omitted columns are null."""
    columns = ((values.get(field.name), field.type) for field in DECOMPRESSED_SCHEMA)
    return pa.record_batch(
        [
            (
                value
                if isinstance(value, pa.Array)
                else pa.repeat(pa.scalar(value, dtype), num_rows)
            )
            for value, dtype in columns
        ],
        schema=DECOMPRESSED_SCHEMA,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches to amortize the fixed cost of transferring each batch to Spark."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
