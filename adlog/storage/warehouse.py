"""The warehouse: all tables maintained by the jobs, stored under one root folder."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from adlog.feeds import CONVERSION, RICH, Feed
from adlog.operators.routing import get_current_advertisers
from adlog.storage.events import DayPartitionedTable, EventTable, TimeOrderedTable
from adlog.storage.lookups import LookupStore
from adlog.storage.tables import KeyedTable, Table

LEDGER_SCHEMA = "file_name STRING, ts TIMESTAMP_NTZ"
ADVERTISERS_SCHEMA = (
    "row_no BIGINT, advertiser_id STRING, advertiser_name STRING, source_file STRING"
)


class Warehouse:
    """Fact tables, lookup tables, the ledger of processed files and the jobs' auxiliary tables.

    ``database`` is the Spark catalog database that the tables are published to.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self.database = database
        self.spark = spark
        self.root = str(root)
        self.standard = EventTable(spark, f"{root}/standard_store")
        self.conversions = TimeOrderedTable(
            spark, f"{root}/conversion_store", CONVERSION
        )
        self.rich = DayPartitionedTable(
            spark, f"{root}/rich_store", RICH.sourced_schema, RICH.time_column
        )
        self.ledger = Table(spark, f"{root}/handled_files", LEDGER_SCHEMA)
        self.inherited_advertisers = Table(
            spark, f"{root}/advertisers", ADVERTISERS_SCHEMA
        )
        self.lookups = LookupStore(spark, self.root)
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            "feed STRING, archive_name STRING, file_name STRING, line_no BIGINT, reason STRING, line STRING, "
            "header STRING",
        )
        self.erased_users = Table(spark, f"{root}/erased_users", "user_id STRING")
        self.advertiser_tables = Table(
            spark, f"{root}/advertiser_tables", "adv_table STRING"
        )
        self.corrupt_archives = Table(
            spark, f"{root}/corrupt_archives", "file_name STRING, error STRING"
        )
        self.unpacked = Table(
            spark,
            f"{root}/unpacked_lines",
            "archive_name STRING, file_name STRING, line_no BIGINT, feed STRING, line STRING",
            partition_by=["feed"],
        )
        self.to_delete = Table(
            spark,
            f"{root}/to_delete",
            "path STRING, reason STRING, file_date DATE, size_bytes BIGINT",
        )
        self.daily_counts = KeyedTable(
            spark,
            f"{root}/daily_counts",
            "adv_table STRING, event_day DATE, event_type_id TINYINT, events BIGINT",
            key=["adv_table", "event_day", "event_type_id"],
        )

    @classmethod
    def open(cls, spark: SparkSession, warehouse: Self | str) -> Self:
        """Return ``warehouse`` if it is already an instance; otherwise open the warehouse at that path."""
        return warehouse if isinstance(warehouse, cls) else cls(spark, warehouse)

    def reopened(self) -> Self:
        """Return a fresh instance, as a later run would open. It owns no existing folders, so it deletes none."""
        return type(self)(self.spark, self.root, self.database)

    @property
    def core_tables(self) -> dict[str, Table]:
        """The tables required in every warehouse, keyed by name."""
        return {
            "standard_store": self.standard,
            "conversion_store": self.conversions,
            "rich_store": self.rich,
            "handled_files": self.ledger,
            "advertisers": self.inherited_advertisers,
        }

    def create(self, adopt: dict[str, str] | None = None) -> Self:
        """Create any missing core tables. ``adopt`` maps table names to Parquet paths holding their initial rows."""
        adopt = adopt or {}
        if unknown_tables := sorted(adopt.keys() - self.core_tables.keys()):
            raise ValueError(
                f"cannot adopt {', '.join(unknown_tables)}; the tables are {', '.join(self.core_tables)}"
            )
        for name, table in self.core_tables.items():
            table.create(adopt=adopt.get(name))
        self.quarantine.create()
        return self

    def facts(self, feed: Feed) -> Table:
        return self.core_tables[feed.store_table]

    def advertisers(self) -> DataFrame:
        """Return the Advertisers lookup. ``load_order`` sorts inherited rows before those loaded from files."""
        inherited_df = self.inherited_advertisers.read().selectExpr(
            "advertiser_id",
            "advertiser_name",
            "'' AS batch",
            "'' AS file_name",
            "row_no AS line_no",
        )
        loaded_df = self.lookups.rows("Advertisers").selectExpr(
            "cells[0] AS advertiser_id",
            "get(cells, 1) AS advertiser_name",
            "batch",
            "file_name",
            "line_no",
        )
        return inherited_df.unionByName(loaded_df).selectExpr(
            "advertiser_id",
            "advertiser_name",
            "struct(batch, file_name, line_no) AS load_order",
        )

    def dictionary(self) -> DataFrame:
        """Return the current name and table for each advertiser ID."""
        return get_current_advertisers(self.advertisers(), order="load_order")

    @property
    def tables(self) -> list[Table]:
        """All tables except the raw lookups, whose batches define row order and must not be rewritten."""
        aux_tables = [
            self.quarantine,
            self.corrupt_archives,
            self.unpacked,
            self.to_delete,
            self.erased_users,
        ]
        return [
            *self.core_tables.values(),
            *aux_tables,
            self.advertiser_tables,
            self.daily_counts,
            self.lookups.current,
        ]

    def obsolete_folders(self) -> list[str]:
        """Return folders from earlier runs that are no longer referenced by any table."""
        return [path for table in self.tables for path in table.obsolete_folders()]
