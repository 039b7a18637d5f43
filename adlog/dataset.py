"""Query input: a folder that contains either a snapshot or a warehouse.

A snapshot has one Parquet table per entry in ``SCHEMAS``, stored as ``<name>.parquet``. Besides the stored tables it
contains the raw input: delivered files, extracted lines and a listing of the landing folder. A warehouse has only
the stored tables, which is all that the reports and models need.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlog.feeds import EVENT_FEEDS, MATCH, SOURCE_COLUMNS, Feed
from adlog.functions.times import in_date_range
from adlog.operators.lookups import infer_schemas, lookup_rows, split_lines
from adlog.operators.records import filter_accepted, parse_records
from adlog.operators.routing import get_current_advertisers, route_events
from adlog.plans.loading import possible_repeats
from adlog.sources.text_files import LINES_SCHEMA, TextFiles
from adlog.storage.events import PARTITION_COLUMNS, DayRange, DayPartitionedTable
from adlog.storage.folders import Folder
from adlog.storage.scratch import create_result_folder
from adlog.storage.tables import MANIFESTS_DIR
from adlog.storage.warehouse import ADVERTISERS_SCHEMA, LEDGER_SCHEMA, Warehouse

INTERNAL_COLUMNS = (*PARTITION_COLUMNS, *SOURCE_COLUMNS)

SCHEMAS = {
    "deliveries": "file_name STRING, posted_at TIMESTAMP_NTZ, content BINARY",
    "disk_listing": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "handled_files": LEDGER_SCHEMA,
    "advertisers": ADVERTISERS_SCHEMA,
    "erasure_requests": "request_id BIGINT, user_id STRING, requested_at TIMESTAMP_NTZ",
    "line_corrections": "fix_no BIGINT, feed STRING, file_name STRING, line_no BIGINT, line STRING",
    "column_defaults": "fix_no BIGINT, feed STRING, file_name STRING, column_name STRING, value STRING",
    "match_lines": LINES_SCHEMA,
    **{feed.lines_table: LINES_SCHEMA for feed in EVENT_FEEDS},
    **{feed.store_table: feed.schema for feed in EVENT_FEEDS},
}


class Dataset:
    """Read-only access to the tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        is_warehouse = Folder(self.spark, self.folder).exists(
            f"handled_files/{MANIFESTS_DIR}"
        )
        return Warehouse(self.spark, self.folder) if is_warehouse else None

    def table(self, name: str) -> DataFrame:
        if self.warehouse and name in self.warehouse.core_tables:
            return self.warehouse.core_tables[name].read().drop(*INTERNAL_COLUMNS)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    @cached_property
    def standard(self) -> DataFrame:
        return self.table("standard_store")

    @cached_property
    def conversions(self) -> DataFrame:
        return self.table("conversion_store")

    @cached_property
    def rich(self) -> DataFrame:
        return self.table("rich_store")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("handled_files")

    def standard_on(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Return impressions and clicks from ``first`` through ``last``, using partition pruning in a warehouse."""
        if self.warehouse:
            events = (
                self.warehouse.standard.read()
                .filter(DayRange(first, last).condition)
                .drop(*INTERNAL_COLUMNS)
            )
        else:
            events = self.standard
        return events.filter(in_date_range("event_date", first, last))

    def facts(self, feed: Feed) -> DataFrame:
        return self.table(feed.store_table)

    def advertisers(self) -> DataFrame:
        """Return the full Advertisers lookup, with ``row_no`` increasing in load order."""
        if self.warehouse:
            return self.warehouse.advertisers().selectExpr(
                "bigint(row_number() OVER (ORDER BY load_order)) AS row_no",
                "advertiser_id",
                "advertiser_name",
            )
        return self.table("advertisers")

    def dictionary(self) -> DataFrame:
        """Return the current name and table for each advertiser id."""
        return (
            self.warehouse.dictionary()
            if self.warehouse
            else get_current_advertisers(self.advertisers())
        )

    def files(self, feed: str) -> TextFiles:
        """Return all extracted files for a feed."""
        return TextFiles.from_lines(self.table(f"{feed.lower()}_lines"))

    def pending_files(self, feed: str) -> TextFiles:
        """Return the extracted files that the feed's next load would process."""
        return self.files(feed).loadable_as(feed).not_in(self.ledger)

    def pending_records(self, feed: Feed, files: TextFiles | None = None) -> DataFrame:
        """Return valid, typed records from the pending files, routing Standard records to advertiser tables."""
        records = filter_accepted(
            parse_records(files or self.pending_files(feed.name), feed)
        )
        return (
            route_events(records, self.dictionary()) if feed.per_advertiser else records
        )

    def possible_repeats(self, feed: Feed, events: DataFrame) -> DataFrame:
        """Return the stored rows that a load would deduplicate ``events`` against."""
        table = (self.warehouse or self.trial_warehouse(feed.store_table)).facts(feed)
        return possible_repeats(
            table,
            feed,
            events,
            table.sizes_of(events) if isinstance(table, DayPartitionedTable) else None,
        )

    def lookup_rows(self) -> DataFrame:
        """Return all lookup rows from a warehouse's tables or a snapshot's pending files."""
        if self.warehouse:
            return self.warehouse.lookups.rows()
        files = self.pending_files(MATCH).pinned()
        return lookup_rows(split_lines(files), infer_schemas(files))

    def trial_warehouse(self, *table_names: str) -> Warehouse:
        """Create a scratch warehouse seeded with the given snapshot tables, without copying their data."""
        root = create_result_folder(self.spark, "warehouse")
        warehouse = Warehouse(
            self.spark, root, database=root.rpartition("/")[2].replace("-", "_")
        )
        return warehouse.create(adopt={name: self._path(name) for name in table_names})

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
