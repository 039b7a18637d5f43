"""Text files with headers, represented as numbered lines so that no task has to load a whole file."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame

from adlog.functions.names import is_loadable, parent_folder
from adlog.functions.text import header_text, literal
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup
from adlog.operators.sizing import rebalance_small_scan
from adlog.sources.landing import list_entries
from adlog.sources.splits import PART_PATH, scan_lines
from adlog.storage.scratch import Scratch, checkpoint
from adlog.storage.tables import create_empty_df

FILES_PER_READ = 10_000
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


@dataclass(frozen=True)
class TextFiles:
    """A set of text files, represented by a file index and a DataFrame of lines.

    ``index`` has one row per file: its key, ``header_line_no``, ``header`` (null for an empty file) and the
    number of ``records``. ``lines`` has the key, ``line_no`` and ``line``. The join key is ``file_name``, plus
    ``archive_name`` for archive members. File filters apply only to the small index; consumers join it to the lines.
    """

    index: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> Self:
        """Build the file index from a DataFrame of lines. A file's header is its lowest-numbered line.

        Spark uses sort-based aggregation for strings, so the header rows are first selected by line number alone.
        """
        counts_df = aggregate_by(
            lines_df,
            ["file_name"],
            "min(line_no) AS line_no",
            "count(*) - 1 AS records",
        )
        join_key_expr = "struct(file_name, line_no) AS place"
        index_df = aggregate_by(
            join_lookup(
                lines_df.selectExpr("*", join_key_expr),
                counts_df.selectExpr(join_key_expr, "records"),
                ["place"],
            ),
            ["file_name"],
            "min(line_no) AS header_line_no",
            f"{header_text('min_by(line, line_no)')} AS header",
            "min(records) AS records",
        )
        return cls(index_df, lines_df)

    @classmethod
    def combined(cls, file_sets: Sequence[Self]) -> Self:
        """Union several file sets. If any contains archive members, other files get an empty ``archive_name``."""
        index_df = stack(files.index for files in file_sets)
        lines_df = stack(files.lines for files in file_sets)
        if "archive_name" in lines_df.columns:
            index_df = index_df.fillna({"archive_name": ""})
            lines_df = lines_df.fillna({"archive_name": ""})
        return cls(index_df, lines_df)

    @cached_property
    def key(self) -> list[str]:
        return [
            name for name in ("file_name", "archive_name") if name in self.lines.columns
        ]

    @property
    def origin(self) -> list[str]:
        """The columns that uniquely identify a line and define the load order."""
        return [*self.key, "line_no"]

    def loadable_as(self, feed: str) -> Self:
        """Filter to the files whose names the loader for ``feed`` accepts."""
        return type(self)(self.index.filter(is_loadable("file_name", feed)), self.lines)

    def not_in(self, ledger: DataFrame) -> Self:
        return type(self)(unhandled(self.index, ledger), self.lines)

    def pinned(self) -> Self:
        """Return the same files with the index checkpointed for reuse."""
        return type(self)(checkpoint(self.index), self.lines)


def unhandled(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files whose exact name is not in the ledger. Content changes to a known file are ignored.

    Use a shuffle hash join to avoid broadcasting the ledger. It grows with every load, but its file names compress
    so well that Spark would underestimate its size and collect all of it on the driver for each join.
    """
    return files.join(
        ledger.select("file_name").hint("shuffle_hash"), "file_name", "left_anti"
    )


def iter_path_batches(
    entries_df: DataFrame, batch_size: int = FILES_PER_READ
) -> Iterator[dict[str, str]]:
    """Yield name-to-path mappings of at most ``batch_size`` folder entries, ordered by name."""
    remaining_df = paths_df = entries_df.select("file_name", "path")
    while batch := remaining_df.orderBy("file_name").take(batch_size):
        yield dict(batch)
        if len(batch) < batch_size:
            return
        remaining_df = paths_df.filter(f"file_name > {literal(batch[-1].file_name)}")


def read_folder(scratch: Scratch, folder: str) -> TextFiles:
    """Read all text files in a folder."""
    empty_file_set = TextFiles.from_lines(create_empty_df(scratch.spark, LINES_SCHEMA))
    batches = iter_path_batches(list_entries(scratch.spark, folder))
    return TextFiles.combined(
        [empty_file_set, *(read_text_files(scratch, paths) for paths in batches)]
    )


def read_text_files(scratch: Scratch, paths: Mapping[str, str]) -> TextFiles:
    """Read files from a name-to-path mapping. A path may be a folder of part files, concatenated in name order.

    Spark splits large files as usual. A line's number is its position within its split plus the line count of
    all preceding splits, so numbering shuffles only one row per split.
    """
    spark = scratch.spark
    scanned_df = scratch.stage(scan_lines(spark, paths.values()), "text")
    paths_df = spark.createDataFrame(
        pa.table({"file_name": list(paths), "path": list(paths.values())})
    )
    splits_df = scratch.stage(
        _assign_split_line_numbers(scanned_df, paths_df), "splits"
    )

    offsets_df = splits_df.selectExpr(
        "part", "split_start", "file_name", "first_line_no - first.place AS shift"
    )
    lines_df = join_lookup(
        rebalance_small_scan(scanned_df, "place"), offsets_df, ["part", "split_start"]
    )
    index_df = aggregate_by(
        stack([splits_df, paths_df]),
        ["file_name"],
        "1L AS header_line_no",
        f"{header_text('min_by(first.line, first_line_no)')} AS header",
        "coalesce(sum(lines) - 1, 0) AS records",
    )
    return TextFiles(
        index_df, lines_df.selectExpr("file_name", "place + shift AS line_no", "line")
    )


def _assign_split_line_numbers(scanned_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Return each split's file name, ``first`` line and starting line number. An unmatched split fails the query."""
    splits_df = aggregate_by(
        scanned_df,
        ["part", "split_start"],
        "min(struct(place, line)) AS first",
        "count(*) AS lines",
    )
    file_lookup_df = paths_df.selectExpr("path", "file_name AS own_name")
    folder_lookup_df = paths_df.selectExpr("path AS parent", "file_name AS parent_name")
    name_expr = "coalesce(own_name, parent_name, raise_error('cannot tell which file this is: ' || part)) AS file_name"
    running_line_count = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY part, split_start)"
    )
    return (
        splits_df.selectExpr(
            "*", f"{PART_PATH} AS path", f"{parent_folder(PART_PATH)} AS parent"
        )
        .join(file_lookup_df, "path", "left")
        .join(folder_lookup_df, "parent", "left")
        .selectExpr(*splits_df.columns, name_expr)
        .selectExpr("*", f"{running_line_count} - lines + 1 AS first_line_no")
    )
