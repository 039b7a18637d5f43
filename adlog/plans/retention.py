"""Data retention: drop expired Standard days and list expired raw files for deletion. No other data expires."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adlog.defaults import KEEP_DAYS
from adlog.functions.names import file_date
from adlog.functions.text import literal_list
from adlog.functions.times import date_literal
from adlog.operators.aggregates import stack
from adlog.storage.events import DayRange
from adlog.storage.warehouse import Warehouse

MAX_BATCHES = 12


def get_expired_days(run_date: date, keep_days: int = KEEP_DAYS) -> DayRange:
    """Return the range of days whose end (the following midnight) is strictly before the retention cutoff."""
    return DayRange(last=run_date - timedelta(days=keep_days + 2))


def find_expired_files(
    listing: DataFrame, run_date: date, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Return files whose filename date is strictly before the cutoff, loaded or not. Undated files never expire."""
    dated_files = listing.selectExpr(
        "path", f"{file_date('path')} AS file_date", "size_bytes"
    )
    return dated_files.filter(
        f"file_date < {date_literal(run_date - timedelta(days=keep_days))}"
    )


def run_cleanup(
    spark: SparkSession,
    warehouse: Warehouse | str,
    run_date: date,
    keep_days: int = KEEP_DAYS,
    raw_files: DataFrame | None = None,
    corrupt_files: DataFrame | None = None,
) -> None:
    """Drop expired Standard days, compact fragmented tables, and rewrite the ``to_delete`` table.

    ``to_delete`` lists the expired ``raw_files``, the ``corrupt_files`` that block fetching a valid copy, and
    folders from earlier runs that no table references any more. Both DataFrames must have ``path`` and
    ``size_bytes`` columns. The storage owner is responsible for deleting the listed paths.
    """
    warehouse = Warehouse.open(spark, warehouse)
    warehouse.standard.drop_days(get_expired_days(run_date, keep_days))
    compact_fragmented_tables(warehouse)
    files_by_reason = {
        "expired": (
            None
            if raw_files is None
            else find_expired_files(raw_files, run_date, keep_days)
        ),
        "corrupt": (
            None
            if corrupt_files is None
            else corrupt_files.select("path", "size_bytes")
        ),
    }
    refresh_deletion_list(
        warehouse,
        {reason: df for reason, df in files_by_reason.items() if df is not None},
    )


def compact_fragmented_tables(warehouse: Warehouse) -> None:
    """Compact to at most ``MAX_BATCHES`` batches per day partition, or per table if not partitioned by day."""
    for table in warehouse.tables:
        table.compact(MAX_BATCHES)


def refresh_deletion_list(
    warehouse: Warehouse, files_by_reason: Mapping[str, DataFrame] | None = None
) -> None:
    """Replace the ``to_delete`` entries for obsolete folders and for the given reasons, preserving all others."""
    folders = warehouse.spark.createDataFrame(
        pa.table({"path": pa.array(warehouse.obsolete_folders(), pa.string())})
    )
    updates = {"obsolete": folders, **(files_by_reason or {})}
    retained_entries = warehouse.to_delete.read().filter(
        f"reason NOT IN ({literal_list(updates)})"
    )
    new_entries = (
        df.selectExpr("*", f"'{reason}' AS reason") for reason, df in updates.items()
    )
    warehouse.to_delete.replace(
        stack([retained_entries, *new_entries]).hint("rebalance")
    )


@contextmanager
def listing_replaced_files(warehouse: Warehouse) -> Iterator[None]:
    """Add obsolete folders to the deletion list if the wrapped operation changed any table."""
    initial_versions = [table.version for table in warehouse.tables]
    yield
    if initial_versions != [table.version for table in warehouse.tables]:
        refresh_deletion_list(warehouse)
