"""Parquet tables with atomic writes.

Each write goes to a new ``batch=...`` folder and becomes visible once a manifest references it, so a job that
fails mid-write leaves the table unchanged. Files are never overwritten. An unreferenced folder is deleted only
if this run wrote it; the others are reported by ``obsolete_folders`` for the storage owner to delete.
Each table supports a single writer; if two writes overlap, the later commit fails.
"""

import dataclasses
import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlog.functions.text import quote_identifier
from adlog.operators.dedup import deduplicate
from adlog.session import compact_listing
from adlog.storage.folders import Folder, escape_glob_path

MANIFESTS_DIR = "_manifests"
WRITE_OPTIONS = {
    "maxRecordsPerFile": 10_000_000,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


@dataclass(frozen=True)
class Manifest:
    """Metadata describing one version of a table.

    ``adopted`` is an external Parquet table treated as the oldest batch, ``drops`` lists the logically deleted
    date ranges, and ``replaced_at`` is the last version that replaced all rows. ``follows`` is the last
    processed source offset: either an upstream table version or a streaming batch ID.
    ``released`` is a previously adopted table that is no longer read.
    """

    version: int = 0
    schema: str = ""
    adopted: str | None = None
    batches: list[str] = field(default_factory=list)
    drops: list[dict] = field(default_factory=list)
    replaced_at: int = 0
    follows: int | None = None
    released: str | None = None


def format_version(version: int) -> str:
    """Zero-pad a version so it sorts lexicographically. Used as the prefix of manifest and batch names."""
    return f"{version:09d}"


class Table:
    """A Parquet table with a fixed schema. Reading a table that does not exist yet returns no rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self._manifest: Manifest | None = None
        self._scanned: tuple[int, DataFrame] | None = None

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def row_type(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return [quote_identifier(name) for name in self.row_type.names]

    @property
    def manifest(self) -> Manifest:
        cached = self._manifest
        if cached is None or self.folder.exists(_manifest_name(cached.version + 1)):
            names = [
                name
                for name in self.folder.children(MANIFESTS_DIR)
                if name.endswith(".json")
            ]
            metadata = (
                json.loads(self.folder.read_text(f"{MANIFESTS_DIR}/{names[-1]}"))
                if names
                else {}
            )
            if metadata.get("batches") and metadata["schema"].count(
                "event_day"
            ) < self.schema.count("event_day"):
                raise ValueError(
                    f"{self.path} is not stored by day; copy its rows into a new warehouse"
                )
            self._manifest = Manifest(**metadata)
        return self._manifest

    @property
    def version(self) -> int:
        return self.manifest.version

    def create(self, adopt: str | None = None, follows: int | None = None) -> None:
        """Create the table if it does not exist.

        ``adopt`` is the path of an external Parquet table that supplies the initial rows. Its files are read
        in place, without being copied or modified.
        """
        if self.version == 0:
            self._commit(
                Manifest(), adopted=adopt and self._adoptable(adopt), follows=follows
            )

    def read(self) -> DataFrame:
        return self.read_with_batch().selectExpr(*self.columns)

    def read_with_batch(self) -> DataFrame:
        """Return all rows with a ``batch`` column that sorts in write order."""
        manifest = self.manifest
        if self._scanned is None or self._scanned[0] != manifest.version:
            self._scanned = (manifest.version, self._scan(manifest))
        return self._scanned[1]

    def read_marking_new(self, version: int) -> DataFrame:
        """Return all rows with an ``is_new`` flag marking those written after ``version``."""
        return self.read_with_batch().selectExpr(
            *self.columns, f"batch > '{format_version(version + 1)}' AS is_new"
        )

    def added_since(self, version: int) -> DataFrame:
        """Return the rows written after ``version`` without scanning older batches."""
        manifest = self.manifest
        new_batches = [
            name
            for name in manifest.batches
            if name > f"batch={format_version(version + 1)}"
        ]
        return self._scan(
            dataclasses.replace(manifest, adopted=None, batches=new_batches)
        ).selectExpr(*self.columns)

    def ever_held_since(self, version: int | None) -> DataFrame:
        """Return rows from files newer than ``version`` (all files if None), including logically deleted rows."""
        new_batches = [
            name
            for name in self.manifest.batches
            if name > f"batch={format_version((version or 0) + 1)}"
        ]
        adopted_path = self.manifest.adopted if version is None else None
        return self._scan(
            Manifest(adopted=adopted_path, batches=new_batches)
        ).selectExpr(*self.columns)

    def rewritten_since(self, version: int) -> str | None:
        """Return a SQL predicate covering all rows removed or rewritten after ``version``, or None if none were."""
        return "true" if self.manifest.replaced_at > version else None

    def append(self, df: DataFrame, follows: int | None = None) -> None:
        """Append ``df``. The source offset ``follows``, if given, is committed atomically with the rows."""
        self._add(self.manifest, self._arrange(df), follows)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append the rows whose key is not already in the table.

        The set of existing keys keeps growing, so this uses a sort-merge join to avoid a broadcast via the driver.
        """
        self.append(
            df.join(self.read().select(*key).hint("merge"), list(key), "left_anti")
        )

    def replace(self, df: DataFrame, follows: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        base = self.manifest
        new_batches = self._write(base, self._arrange(df))
        self._commit(
            base,
            adopted=None,
            batches=new_batches,
            drops=[],
            replaced_at=base.version + 1,
            follows=follows,
        )
        self._remove_own_obsolete()

    def compact(self, max_batches: int = 1) -> None:
        """Merge the newest batches if the table has more than ``max_batches``.

        Leading batches that are larger than all later ones combined are left as is, where the limit allows.
        """
        base = self.manifest
        if len(base.batches) <= max_batches:
            return
        sizes = list(map(self.folder.size_of, base.batches))
        start = next(
            i
            for i, size in enumerate(sizes)
            if i + 1 >= max_batches or size <= sum(sizes[i + 1 :])
        )
        df = (
            self._scan(Manifest(batches=base.batches[start:]))
            .selectExpr(*self.columns)
            .hint("rebalance")
        )
        new_batches = self._write(base, self._arrange(df))
        self._commit(
            base,
            batches=base.batches[:start] + new_batches,
            replaced_at=base.version + 1,
        )
        self._remove_own_obsolete()

    def end_adoption(self) -> None:
        """Copy the adopted table's live rows into this table and stop reading from it."""
        base = self.manifest
        if base.adopted:
            adopted_df = self._scan(dataclasses.replace(base, batches=[])).selectExpr(
                *self.columns
            )
            new_batches = self._write(base, self._arrange(adopted_df))
            self._commit(
                base,
                adopted=None,
                batches=base.batches + new_batches,
                replaced_at=base.version + 1,
            )

    def current_folders(self) -> list[str]:
        """Return the paths of the active batches, for exporting to another system."""
        return [self.folder / name for name in self.manifest.batches]

    def pattern_of(self, batches: list[str]) -> str:
        """Return a glob matching ``batches``. Raise if one is missing, since Spark would silently skip it."""
        if missing := set(batches) - set(self.folder.children() if batches else []):
            raise FileNotFoundError(f"{self.folder / min(missing)} is missing")
        return f"{escape_glob_path(self.folder.uri)}/{{{','.join(batches)}}}"

    def obsolete_folders(self) -> list[str]:
        """Return unreferenced folders: batches left by earlier runs and any released external table."""
        released_path = self.manifest.released
        external_paths = (
            [released_path]
            if released_path and Folder(self.spark, released_path).exists()
            else []
        )
        return [*(self.folder / name for name in self._obsolete()), *external_paths]

    def _adoptable(self, path: str) -> str:
        source = Folder(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(f"there is no table to adopt at {source.uri}")
        if (source / "").startswith(self.folder / "") or (self.folder / "").startswith(
            source / ""
        ):
            raise ValueError(
                f"{source.uri} overlaps the table's own folder, so its rows would count twice"
            )
        return source.uri

    def _scan(self, manifest: Manifest, partition_glob: str = "") -> DataFrame:
        """Read the manifest's data. ``partition_glob`` limits file listing to matching folders in each batch."""
        df = self._scan_batches(manifest.batches, partition_glob)
        if manifest.adopted:
            adopted_df = self._scan_adopted(manifest).selectExpr(
                "*", f"'{format_version(0)}' AS batch"
            )
            df = df.unionByName(adopted_df)
        return df

    def _scan_batches(self, batches: list[str], partition_glob: str) -> DataFrame:
        schema = f"{self.schema}, batch STRING"
        pattern = f"{self.pattern_of(batches)}/{partition_glob}"
        if not batches or partition_glob and not self.folder.matches(pattern):
            return create_empty_df(self.spark, schema)
        with compact_listing(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.folder.uri)
                .parquet(pattern)
            )

    def _scan_adopted(self, manifest: Manifest) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(manifest.adopted)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema before writing."""
        return df.to(self.row_type)

    def _add(
        self, base: Manifest, prepared_df: DataFrame, follows: int | None = None
    ) -> None:
        new_batches = self._write(base, prepared_df)
        if new_batches or follows is not None:
            self._commit(base, batches=base.batches + new_batches, follows=follows)

    def _write(self, base: Manifest, prepared_df: DataFrame) -> list[str]:
        """Write a batch to a unique folder. Return its name in a list, or an empty list if it has no rows."""
        name = self.folder.new_name(f"batch={format_version(base.version + 1)}")
        prepared_df.write.options(**WRITE_OPTIONS).partitionBy(
            self.partition_by
        ).parquet(self.folder / name)
        if self.folder.holds_rows(name):
            return [name]
        self.folder.remove_own(name)
        return []

    def _commit(self, base: Manifest, follows: int | None = None, **changes) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already committed it."""
        follows = base.follows if follows is None else follows
        manifest = dataclasses.replace(
            base,
            version=base.version + 1,
            schema=self.schema,
            follows=follows,
            **changes,
        )
        if base.adopted and not manifest.adopted:
            manifest = dataclasses.replace(manifest, released=base.adopted)
        self.folder.publish_text(
            _manifest_name(manifest.version), json.dumps(dataclasses.asdict(manifest))
        )
        self._manifest = manifest

    def _obsolete(self) -> list[str]:
        """List superseded and orphaned batches. Skip those newer than the manifest, which may be in progress."""
        manifest = self.manifest
        next_batch_prefix = f"batch={format_version(manifest.version + 1)}"
        candidates = [
            name
            for name in self.folder.children()
            if "batch=" < name < next_batch_prefix
        ]
        return [name for name in candidates if name not in manifest.batches]

    def _remove_own_obsolete(self) -> None:
        for name in filter(self.folder.owns, self._obsolete()):
            self.folder.remove_own(name)


class KeyedTable(Table):
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key."""

    MAX_BATCHES = 16

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        df = self.read_with_batch()
        if len(self.manifest.batches) > 1:
            df = deduplicate(df, self.key, ["batch DESC"])
        return df.selectExpr(*self.columns)

    def upsert(self, df: DataFrame, follows: int | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Compact the table once it exceeds ``MAX_BATCHES``."""
        self.append(df, follows)
        self.compact(self.MAX_BATCHES)

    def compact(self, max_batches: int = 1) -> None:
        if len(self.manifest.batches) > max_batches:
            self.replace(self.read())


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(empty_relation_sql(schema))


def empty_relation_sql(schema: str) -> str:
    return f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS_DIR}/{format_version(version)}.json"
