"""Fact tables. The largest holds impressions and clicks, partitioned by day and advertiser.

All advertiser tables are partitions of one Parquet table, laid out as
``batch=.../event_day=.../advertiser=.../``. The exact table name is stored in the ``adv_table`` column, because
it may exceed the folder name length limit and contain arbitrary characters.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain, groupby
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlog.feeds import STANDARD, Feed
from adlog.functions.names import safe_folder_name
from adlog.functions.text import literal, literal_list
from adlog.functions.times import date_literal, in_date_list
from adlog.operators.aggregates import aggregate_by
from adlog.storage.spreading import count_partition_rows, repartition_by_day
from adlog.storage.tables import Manifest, Table, format_version

PARTITION_COLUMNS = ("event_day", "advertiser")
TARGET_FILE_BYTES = 128 << 20

# Reads of more partitions than this are pruned by day only.
MAX_LISTED_PARTITIONS = 200_000


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range, optionally restricted to specific advertiser partitions."""

    first: date = date.min
    last: date = date.max
    advertisers: frozenset[str] | None = None

    @property
    def condition(self) -> str:
        date_predicate = f"event_day >= {date_literal(self.first)} AND event_day <= {date_literal(self.last)}"
        if self.advertisers is None:
            return f"({date_predicate})"
        return f"({date_predicate} AND advertiser IN ({literal_list(sorted(self.advertisers))}))"

    def covers(self, other: Self) -> bool:
        if self.advertisers is not None and (
            other.advertisers is None or other.advertisers - self.advertisers
        ):
            return False
        return self.first <= other.first and other.last <= self.last


@dataclass(frozen=True)
class DayRangeTombstone:
    """A deletion marker for a day range, applied to batches written before ``version``."""

    version: int
    days: DayRange

    @classmethod
    def from_json(cls, data: dict) -> Self:
        advertisers = data["advertisers"] and frozenset(data["advertisers"])
        first = date.fromisoformat(data["first"])
        last = date.fromisoformat(data["last"])
        return cls(data["version"], DayRange(first, last, advertisers))

    def to_json(self) -> dict:
        return {
            "version": self.version,
            "first": self.days.first.isoformat(),
            "last": self.days.last.isoformat(),
            "advertisers": self.days.advertisers and sorted(self.days.advertisers),
        }

    def applies_to(self, batch: str) -> bool:
        return batch < f"batch={format_version(self.version)}"


class DayPartitionedTable(Table):
    """A table partitioned by the date of a time column. Each day can be read, overwritten or dropped independently."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        super().__init__(spark, path, f"{schema}, event_day DATE", ["event_day"])
        self.row_schema = schema
        self.time_column = time_column
        self.derived = [f"to_date({time_column}) AS event_day"]
        self.partition_key = list(self.derived)
        self.file_order = [time_column]
        self._listed: dict[str, list[str]] = {}

    @property
    def live_condition(self) -> str:
        """A SQL predicate that excludes tombstoned rows."""
        return _live_rows_predicate(self.manifest)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days without listing the partition folders of other days."""
        df = self._scan(self.manifest, _day_partition_glob(days)).selectExpr(
            *self.columns
        )
        return df.filter(in_date_list(self.time_column, sorted(days), day="event_day"))

    def sizes_of(self, df: DataFrame) -> pa.Table:
        """Return the row count (``size``) of ``df`` for each target partition."""
        return count_partition_rows(df, self.partition_key)

    def read_partitions(self, partitions: pa.Table) -> DataFrame:
        return self.read_days(partitions["event_day"].unique().to_pylist())

    def append_sized(self, df: DataFrame, sizes: pa.Table) -> None:
        """Append ``df`` in a single pass, using partition sizes from ``sizes_of`` for ``df`` or a superset of it."""
        self._add(self.manifest, self._arrange(df, sizes))

    def replace_days(
        self,
        days: DayRange | Collection[date],
        df: DataFrame,
        sizes: pa.Table | None = None,
    ) -> None:
        """Atomically drop the existing rows for a range or collection of ``days`` and append ``df``."""
        manifest = self.manifest
        ranges = [days] if isinstance(days, DayRange) else _to_day_ranges(days)
        self._drop(manifest, ranges, self._write(manifest, self._arrange(df, sizes)))

    def drop_days(self, days: DayRange) -> None:
        """Drop the rows for ``days`` without reading them."""
        manifest = self.manifest
        for tombstone in _parse_tombstones(manifest):
            if tombstone.days.covers(days) and all(
                map(tombstone.applies_to, manifest.batches)
            ):
                return
        self._drop(manifest, [days], [])

    def batches_per_day(self) -> Counter[date]:
        """Count the batches that contain each day, based on partition folder names."""
        tombstones = [
            t for t in _parse_tombstones(self.manifest) if t.days.advertisers is None
        ]
        counts = Counter()
        for batch in self.manifest.batches:
            dropped_ranges = [t.days for t in tombstones if t.applies_to(batch)]
            days = map(date.fromisoformat, self._partitions(batch))
            counts.update(
                day
                for day in days
                if not any(r.first <= day <= r.last for r in dropped_ranges)
            )
        return counts

    def files(self, days: Collection[date]) -> DataFrame:
        """Return the row count (``size``), file count (``files``) and total ``bytes`` per partition of ``days``."""
        df = self._scan_batches(
            self.manifest.batches, _day_partition_glob(days)
        ).filter(self.live_condition)
        metadata = "_metadata" if days else "struct('' AS file_path, 0L AS file_size)"
        stats_df = aggregate_by(
            df,
            [
                *self.partition_key,
                f"{metadata}.file_path AS path",
                f"{metadata}.file_size AS bytes",
            ],
            "count(*) n",
        )
        return aggregate_by(
            stats_df,
            stats_df.columns[:-3],
            "sum(n) AS size",
            "count(*) AS files",
            "sum(bytes) AS bytes",
        )

    def compact(
        self,
        max_batches: int = 0,
        target_bytes: int = TARGET_FILE_BYTES,
        within: DayRange = DayRange(),
    ) -> None:
        """Compact days that span more than ``max_batches`` batches and have a partition with more files than needed."""
        days = [
            day for day, count in self.batches_per_day().items() if count > max_batches
        ]
        if not (days := [day for day in days if within.first <= day <= within.last]):
            return
        stats = (
            self.files(days)
            .selectExpr("*", f"least(files, bytes DIV {target_bytes} + 1) AS needed")
            .toArrow()
        )
        fragmented_days = stats.filter(pc.field("files") > pc.field("needed"))[
            "event_day"
        ].unique()
        sizes = stats.filter(pc.field("event_day").isin(fragmented_days)).drop_columns(
            ["files", "bytes"]
        )
        if days := fragmented_days.to_pylist():
            # The statistics exclude rows from an adopted table, so its sizes must be recomputed.
            known_sizes = (
                None
                if self.manifest.adopted
                else sizes.rename_columns({"needed": "files"})
            )
            self.replace_days(days, self.read_days(days), known_sizes)

    def rewritten_since(self, version: int) -> str | None:
        dropped_ranges = (
            t.days for t in _parse_tombstones(self.manifest) if t.version > version
        )
        date_predicate = " OR ".join(
            DayRange(r.first, r.last).condition for r in dropped_ranges
        )
        return super().rewritten_since(version) or date_predicate or None

    def _drop(
        self, manifest: Manifest, ranges: list[DayRange], new_batches: list[str]
    ) -> None:
        self._listed.clear()
        tombstones = [
            t
            for t in _parse_tombstones(manifest)
            if not any(r.covers(t.days) for r in ranges)
        ]
        tombstones += [DayRangeTombstone(manifest.version + 1, r) for r in ranges]
        live_batches = [
            batch
            for batch in manifest.batches
            if self._dropped_folders(batch, tombstones) != [batch]
        ]
        self._commit(
            manifest,
            batches=live_batches + new_batches,
            drops=[t.to_json() for t in tombstones],
        )
        self._remove_own_obsolete()

    def _scan(self, manifest: Manifest, within: str = "") -> DataFrame:
        return super()._scan(manifest, within).filter(_live_rows_predicate(manifest))

    def _scan_adopted(self, manifest: Manifest) -> DataFrame:
        return (
            self.spark.read.schema(self.row_schema)
            .parquet(manifest.adopted)
            .selectExpr("*", *self.derived)
        )

    def _arrange(self, df: DataFrame, sizes: pa.Table | None = None) -> DataFrame:
        df = df.to(StructType.fromDDL(self.row_schema))
        day_expr, *subpartition_exprs = self.derived
        balanced_df = repartition_by_day(
            df.selectExpr("*", day_expr), self.sizes_of(df) if sizes is None else sizes
        )
        return balanced_df.selectExpr("*", *subpartition_exprs).sortWithinPartitions(
            *self.partition_by, *self.file_order
        )

    def _obsolete(self) -> list[str]:
        manifest = self.manifest
        dropped_folders = (
            self._dropped_folders(batch, _parse_tombstones(manifest))
            for batch in manifest.batches
        )
        return list(chain(super()._obsolete(), *dropped_folders))

    def _dropped_folders(
        self, batch: str, tombstones: list[DayRangeTombstone]
    ) -> list[str]:
        """Return the topmost fully tombstoned folders in a batch, or the batch itself if no live data remains."""
        ranges = [t.days for t in tombstones if t.applies_to(batch)]
        if not ranges:
            return []
        day_folders = self._partitions(batch)
        dropped_folders = []
        for day, day_folder in day_folders.items():
            advertiser_sets = [
                r.advertisers
                for r in ranges
                if r.first <= date.fromisoformat(day) <= r.last
            ]
            if None in advertiser_sets:
                dropped_folders.append(day_folder)
            elif advertiser_sets:
                folders = self._partitions(day_folder)
                matched = [
                    folder
                    for name, folder in folders.items()
                    if any(name in names for names in advertiser_sets)
                ]
                dropped_folders += (
                    matched if len(matched) < len(folders) else [day_folder]
                )
        return (
            [batch]
            if dropped_folders == list(day_folders.values())
            else dropped_folders
        )

    def _partitions(self, name: str) -> dict[str, str]:
        """Map partition values to direct subfolders. Listings of other runs' folders are cached until the next drop."""
        if name not in self._listed or self.folder.owns(name):
            self._listed[name] = self.folder.children(name)
        return {
            child.partition("=")[2]: f"{name}/{child}"
            for child in self._listed[name]
            if "=" in child
        }


class EventTable(DayPartitionedTable):
    """Impressions and clicks, partitioned by day and then by advertiser table.

    Files are sorted by ``user_id`` so that a single-user lookup can skip most Parquet data.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STANDARD.sourced_schema, STANDARD.time_column)
        self.schema += ", advertiser STRING"
        self.partition_by.append("advertiser")
        self.derived.append(f"{safe_folder_name('adv_table')} AS advertiser")
        self.partition_key.append("adv_table")
        self.file_order.insert(0, "user_id")

    @staticmethod
    def in_tables(adv_tables: Sequence[str]) -> str:
        """Build a partition pruning predicate for the given advertiser tables."""
        partition_values = ", ".join(
            safe_folder_name(literal(name)) for name in adv_tables
        )
        return f"advertiser IN ({partition_values})" if partition_values else "false"

    def read_partitions(self, partitions: pa.Table) -> DataFrame:
        """Read the given (``event_day``, ``adv_table``) partitions, or whole days above ``MAX_LISTED_PARTITIONS``."""
        df = super().read_partitions(partitions)
        if (
            not self.manifest.batches
            or not 0 < len(partitions) <= MAX_LISTED_PARTITIONS
        ):
            return df
        hash_expr = "xxhash64(event_day, {})".format
        hashes = (
            self.spark.createDataFrame(partitions)
            .selectExpr(hash_expr(safe_folder_name("adv_table")))
            .toArrow()[0]
        )
        return df.filter(
            f"{hash_expr('advertiser')} IN ({', '.join(map(str, hashes.to_pylist()))})"
        )


class TimeOrderedTable(Table):
    """Conversions, whose key has no time column. Files are sorted by time, so date filters skip most row groups."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        super().__init__(spark, path, feed.sourced_schema)
        self.feed = feed

    def _arrange(self, df: DataFrame) -> DataFrame:
        return super()._arrange(df).sortWithinPartitions(self.feed.time_column)


def _parse_tombstones(manifest: Manifest) -> list[DayRangeTombstone]:
    return [DayRangeTombstone.from_json(data) for data in manifest.drops]


def _day_partition_glob(days: Collection[date]) -> str:
    return f"event_day={{{','.join(map(str, days))}}}"


def _live_rows_predicate(manifest: Manifest) -> str:
    predicates = (
        f"(batch >= '{format_version(t.version)}' OR NOT {t.days.condition})"
        for t in _parse_tombstones(manifest)
    )
    return " AND ".join(predicates) or "true"


def _to_day_ranges(days: Collection[date]) -> list[DayRange]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(days)), lambda item: item[1].toordinal() - item[0]
        )
    )
    return [DayRange(run[0][1], run[-1][1]) for run in runs]
