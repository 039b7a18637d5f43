"""Command-line interface for running warehouse jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import all_queries
from adlog.dataset import SCHEMAS
from adlog.defaults import KEEP_DAYS
from adlog.feeds import EVENT_FEEDS, FEED_NAMES
from adlog.plans import corrections, publishing, upkeep
from adlog.plans.daily import run_daily, sync_deliveries
from adlog.plans.loading import load_folder, refresh_current_lookups
from adlog.plans.retention import run_cleanup
from adlog.session import build_session
from adlog.sources.archives import new_deliveries, verify_archives
from adlog.sources.landing import list_files_recursively, list_entries
from adlog.storage.events import TARGET_FILE_BYTES
from adlog.storage.scratch import Scratch
from adlog.storage.tables import create_empty_df
from adlog.storage.warehouse import Warehouse
from adlog.streaming.ingest import follow_landing
from adlog.streaming.sinks import Progress

OPTIONS = {
    "warehouse": {"required": True, "help": "the warehouse folder"},
    "landing": {
        "required": True,
        "help": "the folder that holds the delivered archives",
    },
    "folder": {
        "required": True,
        "help": "a folder of unpacked CSV files; for repairs also a landing folder",
    },
    "deliveries": {
        "required": True,
        "help": "a Parquet table of file_name and content",
    },
    "feed": {"required": True, "choices": FEED_NAMES},
    "date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day of the run",
    },
    "first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day of the range",
    },
    "last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last day of the range",
    },
    "keep-days": {
        "type": int,
        "default": KEEP_DAYS,
        "help": "the length of the retention period",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "a fixed day for the run, in place of the clock's",
    },
    "database": {
        "default": "default",
        "help": "where the tables are published in Spark's catalog",
    },
    "target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of file to aim for",
    },
    "statement": {"required": True, "help": "a SQL query over the published names"},
    "requests": {"required": True, "help": "a Parquet table with a user_id column"},
    "corrections": {
        "help": "a Parquet table of fix_no, feed, file_name, line_no and line"
    },
    "defaults": {
        "help": "a Parquet table of fix_no, feed, file_name, column_name and value"
    },
    "withdraw": {
        "required": True,
        "nargs": "+",
        "metavar": "NAME",
        "help": "the files or archives to take back",
    },
    "interval": {"help": "keep running and look again this often, such as '5 minutes'"},
    "adopt": {
        "action": "append",
        "default": [],
        "metavar": "TABLE=PATH",
        "help": "start from a Parquet table",
    },
    "name": {"required": True, "help": "one of the names that the list command shows"},
    "data": {"required": True, "help": "a snapshot or warehouse folder"},
    "set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "help": "a parameter of the query",
    },
    "output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
}
PARAMETER_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse, either empty or from existing Parquet tables."""
    _open_warehouse(spark, args).create(adopt=_parse_assignments(args.adopt))


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy unprocessed deliveries into the landing folder."""
    sync_deliveries(
        _read_table_or_empty(spark, "deliveries", args.deliveries),
        _open_warehouse(spark, args).ledger.read(),
        args.landing,
    )


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new files from the landing folder, then expire old data."""
    run_daily(
        spark, args.landing, _open_warehouse(spark, args), args.date, args.keep_days
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load files as they appear in the landing folder, and expire old data once a day."""
    warehouse = _open_warehouse(spark, args).create()
    stream_config = Progress(f"{warehouse.root}/landing_progress", args.interval)
    follow_landing(
        warehouse,
        args.landing,
        stream_config,
        lambda: args.today or date.today(),
        args.keep_days,
    ).awaitTermination()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one feed's new CSV files from a folder."""
    load_folder(
        _open_warehouse(spark, args),
        args.feed,
        args.folder,
        datetime.combine(args.date, time()),
    )


def cleanup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop expired day partitions, and list the files and folders that can be deleted."""
    warehouse = _open_warehouse(spark, args)
    entries = list_entries(spark, args.landing)
    flagged_archives = entries.join(
        warehouse.corrupt_archives.read(), "file_name", "left_semi"
    )
    confirmed_corrupt = verify_archives(
        new_deliveries(flagged_archives, warehouse.ledger.read())
    ).filter("status = 'corrupt'")
    corrupt_files = entries.join(confirmed_corrupt, "file_name", "left_semi")
    run_cleanup(
        spark,
        warehouse,
        args.date,
        args.keep_days,
        list_files_recursively(entries),
        corrupt_files,
    )


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload a date range from a landing folder or a folder of Standard files."""
    upkeep.reload_folder(
        _open_warehouse(spark, args), args.folder, args.first, args.last
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move events into their advertisers' current tables."""
    upkeep.merge_advertiser_tables(_open_warehouse(spark, args)).groupBy(
        "outcome"
    ).count().show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact fragmented partitions in a date range into fewer files."""
    upkeep.compact_days(
        _open_warehouse(spark, args), args.first, args.last, args.target_bytes
    )


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy adopted fact tables into the warehouse's own layout, and list their old paths for deletion."""
    upkeep.migrate(_open_warehouse(spark, args))


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the fact rows of the listed users, and exclude those users from future loads."""
    corrections.erase_users(
        _open_warehouse(spark, args), spark.read.parquet(args.requests)
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess quarantined records, applying line corrections and defaults for missing columns."""
    correction_tables = _read_table_or_empty(
        spark, "line_corrections", args.corrections
    ), _read_table_or_empty(spark, "column_defaults", args.defaults)
    corrections.replay_quarantine(
        _open_warehouse(spark, args), *correction_tables
    ).groupBy("feed", "outcome").count().show()


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the rows loaded from withdrawn files so that corrected files can be loaded."""
    warehouse = _open_warehouse(spark, args)
    file_names = spark.createDataFrame(zip(args.withdraw), "file_name STRING")
    with Scratch(spark) as scratch:
        files_by_feed = {
            feed.name: upkeep.read_raw_files(
                warehouse, scratch, args.landing, feed.name
            )
            for feed in EVENT_FEEDS
        }
        corrections.roll_back(warehouse, files_by_feed, file_names).groupBy(
            "table_name"
        ).count().show()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the daily counts and the current lookup rows."""
    warehouse = _open_warehouse(spark, args)
    upkeep.refresh_daily_counts(warehouse)
    refresh_current_lookups(warehouse)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register every table in the Spark catalog and print the registered names."""
    for entry in publishing.publish(_open_warehouse(spark, args)):
        print(f"{entry.kind:12} {entry.sql_name:60} {entry.table_name}")


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse's published tables and views."""
    _write_or_show(
        publishing.run_sql(_open_warehouse(spark, args), args.statement), args.output
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    function = all_queries().get(args.name)
    if function is None:
        raise SystemExit(f"there is no query named {args.name}")
    parameters = inspect.signature(function).parameters
    raw_kwargs = _parse_assignments(args.set)
    if unknown := sorted(set(raw_kwargs) - set(parameters)):
        raise SystemExit(f"{args.name} has no parameter {', '.join(unknown)}")
    parsed_kwargs = {
        name: PARAMETER_TYPES.get(parameters[name].annotation, str)(value)
        for name, value in raw_kwargs.items()
    }
    _write_or_show(function(spark, args.data, **parsed_kwargs), args.output)


WAREHOUSE_OPTIONS = ("warehouse", "database")
COMMANDS = {
    create: (*WAREHOUSE_OPTIONS, "adopt"),
    sync: (*WAREHOUSE_OPTIONS, "deliveries", "landing"),
    daily: (*WAREHOUSE_OPTIONS, "landing", "date", "keep-days"),
    stream: (*WAREHOUSE_OPTIONS, "landing", "today", "interval", "keep-days"),
    load: (*WAREHOUSE_OPTIONS, "feed", "folder", "date"),
    cleanup: (*WAREHOUSE_OPTIONS, "landing", "date", "keep-days"),
    reload: (*WAREHOUSE_OPTIONS, "folder", "first", "last"),
    merge: WAREHOUSE_OPTIONS,
    compact: (*WAREHOUSE_OPTIONS, "first", "last", "target-bytes"),
    migrate: WAREHOUSE_OPTIONS,
    erase: (*WAREHOUSE_OPTIONS, "requests"),
    replay: (*WAREHOUSE_OPTIONS, "corrections", "defaults"),
    rollback: (*WAREHOUSE_OPTIONS, "landing", "withdraw"),
    refresh: WAREHOUSE_OPTIONS,
    publish: WAREHOUSE_OPTIONS,
    sql: (*WAREHOUSE_OPTIONS, "statement", "output"),
    query: ("name", "data", "set", "output"),
}
# Republish after these commands, or the catalog entries would point to stale files.
REPUBLISHING_COMMANDS = (
    load,
    cleanup,
    reload,
    merge,
    compact,
    migrate,
    erase,
    replay,
    rollback,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="adlog", description="Load, keep and analyse ad-server logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(run=None)
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=_docstring_summary(command)
        )
        subparser.set_defaults(run=command)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    if args.run is None:
        for name, function in all_queries().items():
            print(f"{name:30} {_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("adlog").setLevel(logging.INFO)
    spark = build_session()
    args.run(spark, args)
    if args.run in REPUBLISHING_COMMANDS:
        publishing.publish(_open_warehouse(spark, args))


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _read_table_or_empty(spark: SparkSession, name: str, path: str | None) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path)
        if path
        else create_empty_df(spark, SCHEMAS[name])
    )


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
