"""List raw files in landing folders and write them byte for byte. Both operations run on executors.

Spark's built-in data sources skip empty files and cannot control output file names, so this module uses
Arrow file systems. File names are preserved exactly, except for invalid or reserved ones (e.g. containing a slash),
which are percent-encoded on disk and prefixed with ``ESCAPED_PREFIX``.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from adlog.session import get_parallelism
from adlog.storage.folders import Folder
from adlog.storage.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEMP_FILE_PREFIX = ".draft-"
ESCAPED_PREFIX = "adlog-escaped-"
# Non-data files: this module's temporary files, and Hadoop's markers, checksums and in-progress copies.
AUXILIARY_FILE_PATTERN = (
    r"\.draft-[0-9a-f]{32}|_SUCCESS|_temporary|\..*\.crc|.*\._COPYING_"
)
LINES_PER_PART = 100_000
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

ENTRY_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("file_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("is_folder", pa.bool_()),
    ]
)
ENTRY_SCHEMA = "path STRING, file_name STRING, size_bytes BIGINT, is_folder BOOLEAN"


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the files and folders directly under ``folder``, including empty files."""
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {root.uri}")
    return checkpoint(
        _list_child_entries(
            spark.sql("SELECT :path AS path", {"path": root.uri}), recursive=False
        )
    )


def list_files_recursively(entries: DataFrame) -> DataFrame:
    """Return the files in ``entries`` plus all files under its folders, which are listed in parallel."""
    folders = entries.filter("is_folder").repartition(
        get_parallelism(entries.sparkSession), "path"
    )
    return entries.unionByName(_list_child_entries(folders, recursive=True)).filter(
        "NOT is_folder"
    )


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to its ``file_name``, skipping existing files, and return the sizes on disk."""
    target_uri = _ensure_folder(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(target_uri)
        for batch in batches:
            sizes = []
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                path = f"{root}/{_escape_file_name(name)}"
                write_if_absent(file_system, path, content.as_buffer())
                sizes.append(file_system.get_file_info(path).size)
            yield pa.record_batch(
                {
                    "file_name": batch["file_name"],
                    "size_bytes": pa.array(sizes, pa.int64()),
                }
            )

    repartitioned = files.select("file_name", "content").repartition(
        get_parallelism(files.sparkSession), "file_name"
    )
    return checkpoint(
        repartitioned.mapInArrow(write_files, "file_name STRING, size_bytes BIGINT")
    )


def land_lines(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``lines`` as text, with one folder of part files per file so that no task has to hold a whole file."""
    target_uri = _ensure_folder(lines.sparkSession, folder)

    def write_part(part: pa.Table) -> pa.Table:
        file_system, root = open_file_system(target_uri)
        part = part.sort_by("line_no")
        file_folder = f"{root}/{_escape_file_name(part['file_name'][0].as_py())}"
        # The offset keeps part names sorted in line order even when line numbers are negative.
        name = f"part-{part['line_no'][0].as_py() + 2**63:020d}.csv"
        file_system.create_dir(file_folder)
        write_if_absent(
            file_system,
            f"{file_folder}/{name}",
            ("\n".join(part["line"].to_pylist()) + "\n").encode(),
        )
        return pa.table({"lines": [part.num_rows]})

    parts = lines.selectExpr(
        "file_name", "line_no", "line", f"line_no DIV {lines_per_part} AS part"
    )
    parts.groupBy("file_name", "part").applyInArrow(write_part, "lines BIGINT").count()


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
    )


def _list_child_entries(folders: DataFrame, recursive: bool) -> DataFrame:
    def list_folder_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                file_system, root = open_file_system(uri)
                file_infos = file_system.get_file_info(
                    fs.FileSelector(root, allow_not_found=True, recursive=recursive)
                )
                entries = [
                    {
                        "path": uri + entry.path.removeprefix(root),
                        "file_name": _unescape_file_name(entry.base_name),
                        "size_bytes": entry.size,
                        "is_folder": not entry.is_file,
                    }
                    for entry in file_infos
                    if not re.fullmatch(AUXILIARY_FILE_PATTERN, entry.base_name)
                ]
                yield pa.RecordBatch.from_pylist(entries, ENTRY_ARROW_SCHEMA)

    return folders.select("path").mapInArrow(list_folder_contents, ENTRY_SCHEMA)


def _ensure_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    folder.create()
    return folder.uri


def _escape_file_name(name: str) -> str:
    """Escape ``name`` if it is invalid, reserved or allows path traversal; otherwise return it unchanged."""
    if re.fullmatch(
        rf"(?s)\.{{0,2}}|.*[/\0].*|{ESCAPED_PREFIX}.*|{AUXILIARY_FILE_PATTERN}", name
    ):
        return ESCAPED_PREFIX + re.sub(
            r"[%/\0]|_\Z", lambda match: f"%{ord(match[0]):02X}", name
        )
    return name


def _unescape_file_name(disk_name: str) -> str:
    return (
        unquote(disk_name.removeprefix(ESCAPED_PREFIX))
        if disk_name.startswith(ESCAPED_PREFIX)
        else disk_name
    )


def write_if_absent(
    file_system: fs.FileSystem, path: str, data: bytes | pa.Buffer
) -> None:
    """Write a file unless it exists. A temporary file is renamed on completion, so task retries are idempotent."""
    if file_system.get_file_info(path).type != fs.FileType.NotFound:
        return
    temp_path = f"{path.rpartition('/')[0]}/{TEMP_FILE_PREFIX}{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    file_system.move(temp_path, path)
