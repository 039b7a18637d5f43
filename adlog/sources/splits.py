"""Read text files in splits, tagging each line with its ``part`` (file path), ``split_start`` and ``place`` (row ID).

Spark's reader skips file names that start with a dot or an underscore and fails on names containing a colon. These
files are still valid input, so executors read them through Arrow, also in splits.
"""

import io
import re
import sys
from collections.abc import Collection, Iterator
from itertools import count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from adlog.functions.text import percent_decode
from adlog.operators.aggregates import stack
from adlog.session import compact_listing, get_parallelism
from adlog.sources.landing import AUXILIARY_FILE_PATTERN, open_file_system
from adlog.storage.folders import escape_glob_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 << 20
BUFFER_BYTES = 1 << 20
LINES_PER_BATCH = 10_000

# SQL expression for the decoded ``part`` path, which Spark reports percent-encoded.
PART_PATH = percent_decode("part")

SPLIT_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("start", pa.int64())])
LINE_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.string()),
        ("split_start", pa.int64()),
        ("place", pa.int64()),
        ("value", pa.binary()),
    ]
)


def scan_lines(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Read lines from files or folders of part files. ``place`` values are consecutive within each split."""
    arrow_paths = {
        path for path in paths if re.match("[._]|.*:", path.rpartition("/")[2])
    }
    scans = [_arrow_scan(spark, sorted(arrow_paths))] if arrow_paths else []
    if spark_paths := [
        escape_glob_path(path) for path in paths if path not in arrow_paths
    ]:
        metadata_exprs = [
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split_start",
        ]
        with compact_listing(spark):
            text_df = spark.read.text(
                spark_paths, lineSep="\n", recursiveFileLookup=True
            )
        scans.append(
            text_df.selectExpr(
                *metadata_exprs, "monotonically_increasing_id() AS place", "value"
            )
        )
    return stack(
        scan.selectExpr("* EXCEPT (value)", "make_valid_utf8(string(value)) AS line")
        for scan in scans
    )


def _arrow_scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    splits_df = spark.createDataFrame(pa.table({"path": paths})).mapInArrow(
        _cut, "path STRING, start BIGINT"
    )
    repartitioned_df = splits_df.repartition(get_parallelism(spark), "path", "start")
    return repartitioned_df.mapInArrow(
        _read, "part STRING, split_start BIGINT, place BIGINT, value BINARY"
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, root = open_file_system(uri)
        root_info = file_system.get_file_info(root)
        for part in (
            [root_info]
            if root_info.is_file
            else file_system.get_file_info(fs.FileSelector(root))
        ):
            if part.is_file and not re.fullmatch(
                AUXILIARY_FILE_PATTERN, part.base_name
            ):
                offsets = range(0, part.size, SPLIT_BYTES)
                yield pa.record_batch(
                    [[uri + part.path.removeprefix(root)] * len(offsets), offsets],
                    SPLIT_ARROW_SCHEMA,
                )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (
        line
        for batch in batches
        for split in batch.to_pylist()
        for line in _read_split_lines(**split)
    )
    while chunk := list(islice(lines, LINES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), LINE_ARROW_SCHEMA)


def _read_split_lines(path: str, start: int) -> Iterator[tuple]:
    """Yield each line that starts within the split, reading past the split boundary to finish the last one."""
    file_system, local_path = open_file_system(path)
    encoded_path = path.replace("%", "%25")
    with io.BufferedReader(
        file_system.open_input_file(local_path), BUFFER_BYTES
    ) as file:
        offset = file.seek(start - 1) + len(file.readline()) if start else 0
        for line_index in count():
            if offset >= start + SPLIT_BYTES or not (line := file.readline()):
                return
            offset += len(line)
            yield encoded_path, start, line_index, line.removesuffix(b"\n")
