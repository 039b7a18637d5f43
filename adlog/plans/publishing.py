"""Register warehouse tables in the Spark catalog for all sessions and, with a metastore, for later processes.

No data is copied. The currently active batches are registered as external tables, and the published names are
views over those tables. A process with an empty catalog can recreate the same views by publishing again.

| View | Contents |
| --- | --- |
| ``MM_Standard`` | The eleven event columns of all advertiser tables |
| ``MM_Events`` | The same plus ``adv_table`` and ``event_day``; filtering on ``event_day`` prunes partitions |
| ``Std_<name>`` | One advertiser table, with ``event_day`` |
| ``MM_Conversion``, ``MM_Rich`` | The other fact tables, the latter with ``event_day`` |
| ``Match_<table>`` | One lookup table |
| ``lookup_names`` | The current ``name`` for each ``table_name`` and ``lookup_id`` |
| ``exclude_list`` | The ledger of processed files |
"""

import hashlib
import re
from collections import Counter
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adlog.feeds import CONVERSION, RICH, STANDARD
from adlog.functions.text import quote_identifier, literal
from adlog.operators.aggregates import stack, aggregate_by
from adlog.session import compact_listing, run_concurrently
from adlog.storage.events import DayPartitionedTable, EventTable
from adlog.storage.folders import Folder
from adlog.storage.lookups import LookupTable
from adlog.storage.tables import Table, empty_relation_sql
from adlog.storage.warehouse import Warehouse

ALL_EVENTS = "MM_Events"
LEDGER = "exclude_list"
LOOKUP_NAMES = "lookup_names"
ADVERTISERS = "Advertisers"

FILES_PREFIX = "adlog_files_"
MAX_NAME_LENGTH = 100


class PublishedTable(NamedTuple):
    kind: str
    table_name: str
    sql_name: str


def publish(warehouse: Warehouse, remember: bool = True) -> list[PublishedTable]:
    """Create or refresh the view for each table in the warehouse's database.

    If ``remember`` is true, persist the list of advertiser tables so that later calls only scan new rows to extend it.
    """
    spark = warehouse.spark
    catalog = _Catalog(warehouse)
    # List the day partitions before creating any views, because a view would capture the temporary listing config.
    with compact_listing(spark):
        run_concurrently(
            spark,
            [
                partial(catalog.list_files, table)
                for table in (warehouse.standard, warehouse.rich)
            ],
        )
    jobs = [
        partial(publish_fn, catalog, warehouse)
        for publish_fn in (_publish_facts, _publish_lookups)
    ]
    published = run_concurrently(
        spark, [*jobs, partial(_publish_events, catalog, warehouse, remember)]
    )
    catalog.drop_unused_files()
    return [entry for entries in published for entry in entries]


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a read-only query against the published views. Other statement types are rejected, and no data is written."""
    warehouse.spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    publish(warehouse, remember=False)
    return create_sql_session(warehouse).sql(statement)


def create_sql_session(warehouse: Warehouse) -> SparkSession:
    """Create a session with the same configuration and the warehouse's database as its current database."""
    session = warehouse.spark.newSession()
    conf = warehouse.spark.conf
    for key, value in conf.getAll.items():
        if conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(quote_identifier(warehouse.database))
    return session


def build_sql_names(names: Collection[str], prefix: str) -> dict[str, str]:
    """Map names to catalog identifiers starting with ``prefix``. Invalid or colliding names get a hash suffix."""
    name_counts = Counter(name.lower() for name in names)

    def to_identifier(name: str) -> str:
        sanitized = (
            prefix
            + re.sub(r"\W", "_", name.removeprefix(prefix), flags=re.ASCII)[
                :MAX_NAME_LENGTH
            ]
        )
        return (
            sanitized
            if sanitized == name and name_counts[name.lower()] == 1
            else f"{sanitized}_{_short_hash(name)}"
        )

    return {name: to_identifier(name) for name in sorted(names)}


class _Catalog:
    """Manages the views and external tables of one database during a single publish run."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._database = quote_identifier(warehouse.database)
        if not self._spark.catalog.databaseExists(self._database):
            location = Folder(self._spark, warehouse.root) / "catalog"
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {literal(location)}"
            )
        self.existing = {
            row.tableName.lower()
            for row in self._spark.sql(f"SHOW TABLES IN {self._database}").collect()
        }
        self._in_use: set[str] = set()

    def qualified(self, name: str) -> str:
        return f"{self._database}.{name}"

    def view(self, name: str, query: str) -> str:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.qualified(name)

    def rows_of(self, table: Table) -> str:
        """Return a subquery that selects the table's live rows, including the ``batch`` column."""
        manifest = table.manifest
        columns = ", ".join(table.columns)
        is_day_partitioned = isinstance(table, DayPartitionedTable)
        selects = []
        if manifest.batches:
            options = f"path {literal(table.pattern_of(manifest.batches))}, basePath {literal(table.folder.uri)}"
            selects.append(
                f"SELECT {columns}, batch FROM {self._files(f'{table.schema}, batch STRING', options)}"
            )
        if manifest.adopted:
            source = self._files(
                table.row_schema if is_day_partitioned else table.schema,
                f"path {literal(manifest.adopted)}",
            )
            selects.append(
                f"SELECT {', '.join(['*', *(table.derived if is_day_partitioned else [])])}, '0' AS batch FROM {source}"
            )
        union_sql = " UNION ALL ".join(selects) or empty_relation_sql(
            f"{table.schema}, batch STRING"
        )
        return f"(SELECT * FROM ({union_sql}) WHERE {table.live_condition if is_day_partitioned else 'true'})"

    def list_files(self, table: Table) -> None:
        """Register the table's files and warm the session's file listing cache without reading any rows."""
        self._spark.sql(f"SELECT * FROM {self.rows_of(table)}")

    def drop_unused_files(self) -> None:
        """Drop unused external tables left by earlier publish runs. Their data files are not deleted."""
        for name in self.existing - self._in_use:
            if name.startswith(FILES_PREFIX):
                self._spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _files(self, schema: str, options: str) -> str:
        """Register an external table. Sessions cache file listings per table, so each file set gets its own name."""
        name = FILES_PREFIX + _short_hash(schema + options)
        self._in_use.add(name)
        if name not in self.existing:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema}) USING parquet OPTIONS ({options})"
            )
        return self.qualified(name)


def _publish_events(
    catalog: _Catalog, warehouse: Warehouse, remember: bool
) -> list[PublishedTable]:
    columns = ", ".join(STANDARD.columns)
    events_view = catalog.view(
        ALL_EVENTS,
        f"SELECT * EXCEPT (batch) FROM {catalog.rows_of(warehouse.standard)}",
    )
    standard_view = catalog.view(
        STANDARD.view_name,
        f"SELECT {columns} FROM {events_view} WHERE contains(adv_table, 'Std')",
    )

    # Advertiser views do not reference files directly, so existing ones never need a refresh.
    view_names = build_sql_names(_list_advertiser_tables(warehouse, remember), "Std_")
    missing = {
        table: name
        for table, name in view_names.items()
        if name.lower() not in catalog.existing
    }
    query_prefix = f"SELECT {columns}, event_day FROM {events_view} WHERE "
    run_concurrently(
        warehouse.spark,
        [
            partial(catalog.view, missing[t], query_prefix + EventTable.in_tables([t]))
            for t in missing
        ],
    )
    advertiser_views = (
        PublishedTable("advertiser", table, catalog.qualified(name))
        for table, name in view_names.items()
    )
    return [
        PublishedTable("view", STANDARD.view_name, standard_view),
        *advertiser_views,
    ]


def _list_advertiser_tables(warehouse: Warehouse, remember: bool) -> list[str]:
    """List the advertiser tables that have ever contained rows, plus the target tables of current advertisers."""
    registry = warehouse.advertiser_tables
    version = warehouse.standard.version
    sources = {
        "known": registry.read(),
        "found": warehouse.standard.ever_held_since(registry.manifest.follows),
        "listed": warehouse.dictionary(),
    }
    tagged = stack(
        df.selectExpr("adv_table", f"true AS {source}")
        for source, df in sources.items()
    )
    table_names = aggregate_by(
        tagged, ["adv_table"], "count(found) > 0 AND count(known) = 0 AS is_new"
    ).toArrow()
    if remember and registry.manifest.follows != version:
        registry.append(
            warehouse.spark.createDataFrame(table_names).filter("is_new").coalesce(1),
            follows=version,
        )
    return table_names["adv_table"].to_pylist()


def _publish_facts(catalog: _Catalog, warehouse: Warehouse) -> list[PublishedTable]:
    tables = [
        ("fact", feed.view_name, warehouse.facts(feed)) for feed in (CONVERSION, RICH)
    ]
    return [
        PublishedTable(
            kind,
            name,
            catalog.view(
                name, f"SELECT * EXCEPT (batch) FROM {catalog.rows_of(table)}"
            ),
        )
        for kind, name, table in [*tables, ("ledger", LEDGER, warehouse.ledger)]
    ]


def _publish_lookups(catalog: _Catalog, warehouse: Warehouse) -> list[PublishedTable]:
    lookups = warehouse.lookups.tables()
    subqueries = {name: catalog.rows_of(table) for name, table in lookups.items()}
    queries = {
        name: f"SELECT * FROM {subquery}" for name, subquery in subqueries.items()
    }
    inherited_subquery = catalog.rows_of(warehouse.inherited_advertisers)
    inherited_sql = f"SELECT {_inherited_advertisers_sql(lookups.get(ADVERTISERS))} FROM {inherited_subquery}"
    queries[ADVERTISERS] = (
        f"{queries[ADVERTISERS]} UNION ALL {inherited_sql}"
        if ADVERTISERS in queries
        else inherited_sql
    )

    name_queries = [
        f"({empty_relation_sql('table_name STRING, lookup_id STRING, name STRING')})"
    ]
    for name, table in lookups.items():
        key, value, *_ = *table.cell_columns, "NULL"
        latest_expr = (
            f"max_by(string({value}), struct(batch, source_file, source_line))"
        )
        name_queries.append(
            f"SELECT {literal(name)}, string({key}), {latest_expr} FROM {subqueries[name]} GROUP BY {key}"
        )
    catalog.view(LOOKUP_NAMES, " UNION ALL ".join(name_queries))

    view_names = build_sql_names([f"Match_{name}" for name in queries], "Match_")
    return [
        PublishedTable("lookup", name, catalog.view(view_names[f"Match_{name}"], query))
        for name, query in queries.items()
    ]


def _inherited_advertisers_sql(lookup: LookupTable | None) -> str:
    """Build a SELECT list that aligns inherited advertisers with the schema of the loaded lookup table."""
    columns = ["advertiser_id", "advertiser_name"]
    if lookup:
        padded = columns + ["NULL"] * len(lookup.cell_types)
        columns = [
            f"try_cast({column} AS {data_type})"
            for column, data_type in zip(padded, lookup.cell_types)
        ]
    return ", ".join([*columns, "source_file", "row_no AS source_line", "'0' AS batch"])


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
