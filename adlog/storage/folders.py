"""Lightweight metadata operations on the file system Spark is configured to use."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def has_folder(self, name: str) -> bool:
        return (
            self.exists(name) and self._fs.getFileStatus(self._at(name)).isDirectory()
        )

    def children(self, name: str = "") -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def holds_rows(self, name: str) -> bool:
        """Return whether a Parquet output folder contains any rows. Spark writes at most one file for empty output."""
        parts = [
            child for child in self.children(name) if not child.startswith(("_", "."))
        ]
        if len(parts) != 1 or "=" in parts[0]:
            return bool(parts)
        input_file_class = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        input_file = input_file_class.fromPath(
            self._at(f"{name}/{parts[0]}"), self._fs.getConf()
        )
        with closing(
            getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                input_file
            )
        ) as reader:
            return reader.getRecordCount() > 0

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``, given as a full path."""
        return len(self._fs.globStatus(self._path_class(pattern)) or ()) > 0

    def size_of(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self / new_name} was written by someone else")

    def new_name(self, prefix: str) -> str:
        """Reserve a unique name for a subfolder that the caller is about to write."""
        name = f"{prefix}-{uuid4().hex[:16]}"
        self._own.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is within a subfolder reserved by this instance."""
        parts = name.split("/")
        return parts[0] in self._own and ".." not in parts

    def remove_own(self, name: str) -> None:
        """Recursively delete a path written by this run. All deletes in the library go through this method."""
        if not self.owns(name):
            raise PermissionError(f"{self / name} was not written by this run")
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(self / name)
