"""Daily pipeline that ingests delivered archives and updates the warehouse."""

import logging
import math
from collections.abc import Callable, Iterator
from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from adlog.defaults import KEEP_DAYS
from adlog.feeds import FEED_NAMES
from adlog.functions.names import is_archive
from adlog.plans.loading import (
    load_files,
    load_folder,
    record_processed_files,
    record_corrupt_archives,
)
from adlog.plans.publishing import publish
from adlog.plans.retention import run_cleanup
from adlog.sources.archives import new_deliveries, unpack_archives
from adlog.sources.landing import list_files_recursively, land_files, list_entries
from adlog.sources.text_files import unhandled
from adlog.storage.folders import Folder
from adlog.storage.scratch import Scratch, checkpoint
from adlog.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVES_PER_LOAD = 10_000
MAX_LOADS_PER_RUN = 4

ROWS_STORED = "rows stored"
FILES_RECORDED = "files recorded"
OLD_DATA_EXPIRED = "old data expired"


def sync_deliveries(
    deliveries: DataFrame, ledger: DataFrame, landing: str
) -> DataFrame:
    """Copy unprocessed deliveries to the landing folder and return their sizes."""
    return land_files(new_deliveries(deliveries, ledger), landing)


def run_daily(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | str,
    run_date: date,
    keep_days: int = KEEP_DAYS,
    on_progress: Callable[[str], None] = log.info,
) -> Warehouse:
    """Load new files from the landing folder, expire old data and publish the tables.

    Archives are read from the top level of the landing folder. Files already extracted into its ``Match``,
    ``Standard``, ``Conversion`` and ``Rich`` subfolders are loaded first. A corrupt archive is skipped entirely and
    not recorded in the ledger, so a valid copy is loaded when it arrives.
    """
    warehouse = Warehouse.open(spark, warehouse).create()
    entries = load_landing(
        warehouse, landing, datetime.combine(run_date, time()), on_progress
    )
    still_corrupt = unhandled(
        warehouse.corrupt_archives.read(), warehouse.ledger.read()
    )
    corrupt_files = entries.join(still_corrupt, "file_name", "left_semi")
    run_cleanup(
        spark,
        warehouse,
        run_date,
        keep_days,
        list_files_recursively(entries),
        corrupt_files,
    )
    on_progress(OLD_DATA_EXPIRED)
    publish(warehouse)
    return warehouse


def load_landing(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    on_progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Load new files from the feed subfolders, then new archives, and return the landing folder's entries."""
    landing_folder = Folder(warehouse.spark, landing)
    for feed in filter(landing_folder.has_folder, FEED_NAMES):
        load_folder(warehouse, feed, landing_folder / feed, run_time)

    entries = list_entries(warehouse.spark, landing)
    for archives in iter_new_archive_batches(warehouse, entries):
        with Scratch(warehouse.spark) as scratch:
            unpacked = unpack_archives(archives, scratch)
            members = unpacked.once_per_name()
            loaded_files = load_files(
                warehouse, {feed: members.files(feed) for feed in FEED_NAMES}, scratch
            )
            record_corrupt_archives(warehouse, unpacked)
            on_progress(ROWS_STORED)
            record_processed_files(
                warehouse, loaded_files.union(unpacked.sound), run_time
            )
            on_progress(FILES_RECORDED)
    return entries


def iter_new_archive_batches(
    warehouse: Warehouse, entries: DataFrame
) -> Iterator[DataFrame]:
    """Yield all archives that are not yet in the ledger, in batches ordered by file name.

    Each batch is checked against the ledger and the stored rows, so the batch size grows as needed to stay within
    ``MAX_LOADS_PER_RUN`` batches. Only the first file name of each batch is collected to the driver.
    """
    pending = new_deliveries(
        entries.filter(f"NOT is_folder AND {is_archive('file_name')}"),
        warehouse.ledger.read(),
    )
    pending = checkpoint(pending)
    pending_count = pending.count()
    name_col = pending["file_name"]
    batch_size = max(ARCHIVES_PER_LOAD, math.ceil(pending_count / MAX_LOADS_PER_RUN))
    if pending_count > batch_size:
        indexed_names = pending.select(name_col).orderBy(name_col).rdd.zipWithIndex()
        batch_starts = [
            row.file_name
            for row, _ in indexed_names.filter(
                lambda pair: pair[1] % batch_size == 0
            ).collect()
        ]
        for start, next_start in pairwise(batch_starts):
            yield pending.filter((name_col >= start) & (name_col < next_start))
        yield pending.filter(name_col >= batch_starts[-1])
    elif pending_count:
        yield pending


def extract_archives(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> None:
    """Extract the lines of new, valid archives to one folder per feed without loading, then record the archives."""
    with Scratch(warehouse.spark) as scratch:
        unpacked = unpack_archives(
            new_deliveries(deliveries, warehouse.ledger.read()), scratch
        )
        already_extracted = (
            warehouse.unpacked.read().selectExpr("archive_name AS file_name").distinct()
        )
        warehouse.unpacked.append(
            unpacked.lines_of(unpacked.sound.subtract(already_extracted))
        )
        record_corrupt_archives(warehouse, unpacked)
        record_processed_files(warehouse, unpacked.sound, run_time)
